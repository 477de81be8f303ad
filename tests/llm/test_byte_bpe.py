"""Byte-level BPE against the tiktoken library and as an exact round trip."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from offerlens.llm.byte_bpe import BytePairEncoder, encode, encode_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(count: int) -> list[str]:
    """Random strings, made up for the test, of signs that the split pattern treats differently."""
    rng = random.Random(5)
    parts = ["'", "'s", "'ll", "'re", " ", "  ", "\n", "\t", " ", "　", "a", "st", "Ver", "é", "中文", "12", "½", "٣", "!", "--", "́",
             "😀", "d", "m", "l", "e", "v", "r", "\x1c", "​", "straße", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(count)]


def test_ids_equal_the_library(ranks, library):
    texts = ["", *made_up_texts(6000), "x" * 5000, "the " * 3000, "'" * 70, "thshreon" * 40]
    mine = BytePairEncoder(ranks)
    got = mine.encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode_ordinary(text), repr(text)
        assert mine.decode([ids]) == [text.encode()]


def test_every_character_has_its_class(ranks, library):
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000][::7]
    texts = [f"a{chr(c)}1 {chr(c)}!" for c in points]
    different = [hex(c) for c, t, ids in zip(points, texts, BytePairEncoder(ranks).encode(texts))
                 if np.frombuffer(ids, np.uint32).tolist() != library.encode_ordinary(t)]
    assert not different, (len(different), different[:20])


def test_table_with_odd_rows(spark, library):
    rows = [(1, None, "x"), (2, "", "x"), (2, "It's  ok\n", "x"), (None, "It's  ok\n", None), (3, "word " * 50_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encode_documents(df).collect()}
    want = set()
    for key, text, _ in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        want.add((key, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == want
    widths = {r.id: sum(r.widths) for r in encode(df).collect() if r.id == 3}
    assert widths == {3: 250_000}
    assert encode_documents(df.limit(0)).count() == 0


def test_pipeline_decodes_its_ids(spark):
    rows = [(1, "naïve  text\n"), (2, None), (None, "x")]
    got = corpus_pipeline.encode(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in got} == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in rows}
