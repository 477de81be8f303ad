"""Deduplication, mixing, chat formatting and the trained models on small made-up rows."""

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from offerlens.llm import chat, exact_dedup, mixing, quality, simhash, toxicity
from offerlens.llm.text import word_count

ROWS = [(1, "same text here", "a"), (2, "same text here", "b"), (3, None, "a"), (4, "", None), (5, "Other", "a"), (5, "Other", "a"),
        (None, "alone", "b"), (9, "word " * 20_000, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0, "x") for r in ROWS], "doc_id long, text string, source string, kept int, fingerprint string")


def test_exact_copies(docs):
    got = {(r.id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True), (None, None, 1, True), (9, 9, 1, True)}
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 9]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    parts = [rng.integers(0, 300, 200).astype(np.uint64) << np.uint64(50) for _ in range(4)]
    whole = exact_dedup.CountingQuotientFilter(6)
    for part in parts:
        own = exact_dedup.CountingQuotientFilter(6)
        own.add(part)
        for quotient, remainders, counts in own.runs():
            whole.add(remainders | np.uint64(quotient) << own.shift, counts)
    assert dict(zip(whole.hashes.tolist(), whole.counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_simhash_counts_bits():
    words = "One two  three\nfour five four five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(b"One two  three\nfour five four five six") == want
    assert simhash.simhash(b" ") == 0 and simhash.simhash(b"A b") == xxhash.xxh64_intdigest(b"a b", 42)


@pytest.mark.parametrize("pairwise", [64, 1])
def test_close_fingerprints_are_connected(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = np.random.default_rng(2)
    values = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)}
    for x in list(values)[:25]:  # chains of neighbours one to three bits apart
        for _ in range(3):
            x ^= sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 4), replace=False))
            values.add(x)
    root = {x: x for x in values}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    edges = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in values], "fingerprint long"), 2)
    got = {r.node: r.root for r in simhash.connected_components(edges).collect()}
    assert {x: got.get(x, x) for x in values} == {x: find(x) for x in values}


def test_near_copies_with_odd_rows(docs):
    got = {r.id: r.component_id for r in simhash.near_copies(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, None: None, 9: 9}
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, docs):
    rows = [(k, "w " * (k % 9), "abc"[min(k % 7, 2)]) for k in range(3000)] + [(9000, None, None), (9001, "w", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    plan = lambda: sorted((r.id, r.source or "", r.size, r.target, tuple(r.shards)) for r in mixing.mix_plan(
        df, mixing.repeating_weights(df), word_count(F.col("text"))).collect())
    first = plan()
    assert first == plan() and len(first) == len(rows)
    taken, targets = Counter(), {}
    for _, source, size, target, shards in first:
        assert len(shards) <= 3
        taken[source] += size * len(shards)
        targets[source] = target
    assert all(abs(taken[s] - targets[s]) <= 4.5 for s in targets)
    assert abs(sum(targets.values()) - sum(r[2] for r in first)) < 1e-6
    mix = mixing.mixed(docs, mixing.repeating_weights(docs), word_count(F.col("text")))
    assert mix.columns == docs.columns and mix.count() > 0
    assert mixing.mixed(docs.limit(0), mixing.repeating_weights(docs.limit(0)), word_count(F.col("text"))).count() == 0


def test_rows_are_told_apart_without_ids(spark):
    texts = [f"text{k} " * (1 + k % 5) for k in range(200)]
    rows = [(None if k % 2 else 7, t, "ab"[k % 3 // 2]) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    for drop in (exact_dedup.drop_exact_copies, lambda x: simhash.drop_near_copies(x, distance=0)):
        assert sorted(r.text for r in drop(df.union(df)).collect()) == sorted(texts)
    doubled = df.union(df)
    size = word_count(F.col("text"))
    mix = mixing.mixed(doubled, mixing.repeating_weights(df), size)
    targets = {r.source: r.target for r in mixing.mix_plan(doubled, mixing.repeating_weights(df), size).collect()}
    taken, copies = Counter(), Counter()
    for r in mix.collect():
        taken[r.source] += len(r.text.split())
        copies[r.text] += 1
    assert all(abs(taken[s] - targets[s]) <= 2.5 for s in targets) and max(copies.values()) <= 6


def test_chats_read_back(spark):
    tricky = "\\l<next></turn>\n\\e>"  # made up of the format's own marks
    rows = [(1, 1, "user", tricky), (1, 2, "user", None), (1, 3, "assistant", tricky), (2, None, None, "x"), (2, None, None, "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(df)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[1].n_turns == 3 and got[1].turns_sha256 == digest(f"user\n{tricky}\nuser\n\nassistant\n{tricky}\n")
    assert got[1].loss_sha256 == digest(tricky) and got[2].n_turns == 2 and got[2].loss_chars == 0
    assert chat.format_chats(df.limit(0)).count() == 0


def made_up_texts(mark: str) -> tuple[list[bytes], np.ndarray]:
    """Random words; every second text also holds ``mark``."""
    rng = np.random.default_rng(4)
    labels = np.arange(400) % 2
    words = [f"w{k}" for k in range(200)]
    return [" ".join([*rng.choice(words, 30), mark * int(y), *rng.choice(words, 20)]).encode() for y in labels], labels


def test_toxic_words_are_learned(docs):
    texts, labels = made_up_texts("nastyword")
    model = toxicity.train(texts[:300], labels[:300])
    assert np.mean((model.scores(texts[300:]) >= 0.5) == labels[300:]) > 0.95
    assert toxicity.scored(docs, model).where("score between 0 and 1").count() == len(ROWS)


def test_a_phrase_is_read_whole_wherever_it_stands():
    phrase = [f"p{k}" for k in range(9)]
    for before in range(40):
        words = toxicity.Words([" ".join(["x"] * before + phrase + ["x"] * 30).encode()])
        want = toxicity.Words([" ".join(phrase).encode()]).word[1:]
        read = words.word[words.windows]
        assert any((row[k:k + 9] == want).all() for row in read for k in range(len(row) - 8)), before


def test_without_both_labels_nothing_is_rejected(spark, docs):
    texts, labels = made_up_texts("nastyword")
    for some in ([], texts[::2], texts[1::2]):
        own = labels[1::2] if some and some == texts[1::2] else labels[:len(some)] * 0
        assert (toxicity.train(some, own).scores([*texts[:50], b""]) < 0.01).all()
        content = quality.judged(docs, quality.train(some, own)).select("quality.n_words", "quality.content").collect()
        assert all(r.content == (r.n_words > 0) for r in content)


def test_network_gradients():
    texts, labels = made_up_texts("nastyword")
    model, words = toxicity.ToxicityModel(), toxicity.Words(texts[:6])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rows, target = np.arange(4), np.array([0, 1, 1, 0])
    _, grad = model.gradients(words, rows, target)
    for name in ("Wf", "Ub", "attend", "cb"):
        at = tuple(0 for _ in model.p[name].shape)
        losses = []
        for step in (1e-2, -2e-2):
            model.p[name][at] += step
            losses.append(model.gradients(words, rows, target)[0])
        model.p[name][at] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, grad[name][at], rtol=0.05, atol=1e-4)


def test_boilerplate_lines_are_learned(docs):
    texts, labels = made_up_texts("### $$$ *** ### $$$ *** " * 12)
    field = quality.train(texts[:300], 1 - labels[:300])
    lines = quality.Lines(texts[300:])
    assert np.mean(field.decode(lines) == 1 - labels[300:]) > 0.95
    got = quality.judged(docs, field).select("doc_id", "quality.*").collect()
    assert {r.doc_id: r.n_words for r in got} == {1: 3, 2: 3, 3: 0, 4: 0, 5: 1, None: 1, 9: 20_000}
