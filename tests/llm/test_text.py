"""Hashes of spans, on texts whose polynomials modulo a power of two are equal."""

import base64
import os

import numpy as np

from offerlens.llm import quality
from offerlens.llm.byte_bpe import BytePairEncoder
from offerlens.llm.repeated_words import repeated_passages_of
from offerlens.llm.text import same_spans, span_hashes

# The Thue-Morse word and its mirror image: two different words of 1,024 letters.
TURNS = [k.bit_count() % 2 for k in range(1024)]
ONE, OTHER = "".join("ab"[t] for t in TURNS), "".join("ba"[t] for t in TURNS)


def test_mirrored_words_are_told_apart():
    for size in (1024, 128):
        data = np.frombuffer((ONE[:size] + OTHER[:size] + ONE[:size]).encode(), np.uint8)
        edges = np.arange(4) * size
        hashes = span_hashes(data, edges[:-1], edges[1:])
        assert hashes[0] == hashes[2] != hashes[1]
        assert same_spans(data, edges[:-1], edges[1:])[0].tolist() == [0, 1, 0]


def test_equal_hashes_do_not_make_spans_equal(monkeypatch):
    monkeypatch.setattr("offerlens.llm.text.Spans.hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    texts = ["", "a", "b", "a", "abcdefgh", "abcdefghi", "abcdefgh", ONE, OTHER, ONE]
    data = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    codes, firsts = same_spans(data, ends - [len(t) for t in texts], ends)
    for code, text in zip(codes, texts):
        assert texts[firsts[code]] == text


def test_tokens_of_mirrored_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = BytePairEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, file)})
    texts = [f"{ONE} {OTHER}", ONE, OTHER]
    assert encoder.decode(encoder.encode(texts)) == [t.encode() for t in texts]


def test_mirrored_lines_differ():
    assert quality.Lines([f"{ONE}\n{OTHER}\n{ONE}".encode()]).n_dup_lines.tolist() == [1]


def test_mirrored_passages_stay(spark):
    spaced = [" ".join(x) for x in (ONE, OTHER)]
    df = spark.createDataFrame([(k, t) for k, t in enumerate([*spaced, f"{ONE} {OTHER} " * 10])], "doc_id long, text string")
    words = [t.split() for t in (*spaced, f"{ONE} {OTHER} " * 10)]
    window, seen, want = 600, set(), []
    for own in words:
        gone = set()
        for k in range(len(own) - window + 1):
            piece = tuple(own[k:k + window])
            if piece in seen:
                gone.update(range(k, k + window))
            seen.add(piece)
        want.append(len(gone))
    got = {r.id: r.n_removed for r in repeated_passages_of(df, window=window).collect()}
    assert [got[k] for k in range(3)] == want
