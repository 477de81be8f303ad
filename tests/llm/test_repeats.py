"""Removal of repeated passages and strings against plain brute force."""

import random
from collections import defaultdict

import pytest

from offerlens.llm import repeats
from offerlens.llm.repeated_bytes import repeated_strings_of
from offerlens.llm.repeated_words import repeated_passages_of


def made_up_rows(rng: random.Random, size: int) -> list[tuple]:
    """Random texts, made up for the test, that share passages, repeat themselves or are odd."""
    word = lambda: "".join(rng.choices("abé", k=rng.randint(1, 3)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 30))) for _ in range(6)]
    rows = [(None, "a b c d e f g h"), (1, None), (2, ""), (3, "x " * 60), (4, " \n\t"), (5, "x y " * 30), (5, "x y " * 30), (6, "short")]
    for i in range(size):
        parts = [rng.choice([passages[rng.randrange(6)], word(), word() + "\n"]) for _ in range(rng.randint(1, 8))]
        rows.append((10 + i, " ".join(parts)))
    rng.shuffle(rows)
    return rows


def brute(rows: list[tuple], read, window: int, keep_first: bool) -> dict:
    texts = {-1 if key is None else key: read(text or "") for key, text in rows}
    places = defaultdict(list)
    for key in sorted(texts):
        for i in range(len(texts[key]) - window + 1):
            places[tuple(texts[key][i:i + window])].append((key, i))
    gone = defaultdict(set)
    for found in places.values():
        for key, i in found[1:] if keep_first else found * (len(found) > 1):
            gone[key].update(range(i, i + window))
    return {key: [v for i, v in enumerate(values) if i not in gone[key]] for key, values in texts.items()}


@pytest.mark.parametrize("crowd", [repeats.CROWD, 5])
def test_words_against_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (crowd,))
    rows = made_up_rows(random.Random(crowd), 60)
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, kept string").repartition(5)
    want = brute(rows, str.split, 7, keep_first=True)
    got = repeated_passages_of(df, window=7).collect()
    assert len(got) == len(rows)
    for r in got:
        kept = want[-1 if r.id is None else r.id]
        assert r.kept == " ".join(kept) and r.n_words - r.n_removed == len(kept)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("crowd", [repeats.CROWD, 5])
def test_bytes_against_brute_force(spark, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (crowd,))
    rows = made_up_rows(random.Random(crowd + 1), 60)
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, kept string").repartition(5)
    want = brute(rows, str.encode, 40, keep_first)
    got = repeated_strings_of(df, length=40, keep_first=keep_first).collect()
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r.kept) == bytes(want[-1 if r.id is None else r.id])
        assert r.n_bytes - r.n_removed == len(r.kept)


def test_texts_that_share_an_id(spark):
    """Made-up texts without an id or with one id: only what truly repeats goes, once for each further place."""
    rng = random.Random(3)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = words(12)
    own = [words(1 + 4 * (k % 2)) if k < 8 else words(4 * k) for k in range(20)]
    rows = [(None if k % 2 else 7, f"{text}{'ABCDEFGH'[k]} {shared} {'ABCDEFGH'[k]}{text}" if k < 8 else text) for k, text in enumerate(own)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeated_passages_of(df, window=7).collect()
    assert sorted(r.n_removed for r in got) == [0] * 13 + [12] * 7
    for keep_first in (False, True):
        got = repeated_strings_of(df, length=40, keep_first=keep_first).collect()
        removed = sorted(r.n_removed for r in got if r.n_removed)
        assert removed == [len(shared) + 2] * (7 if keep_first else 8)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages_of(df).count() == 0
    assert repeated_strings_of(df).count() == 0
