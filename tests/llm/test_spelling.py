"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from offerlens.llm import spelling


def edits_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, longer = sorted((a, b), key=len)
    return len(longer) == len(short) + 1 and any(longer[:k] + longer[k + 1:] == short for k in range(len(longer)))


def groups(words: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in words if edits_apart(a, b)] for a in words}
    form = {}
    for a, n in words.items():
        best = min(near[a], key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 2 * n:
            form[a] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}


@pytest.mark.parametrize("parts", [3, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, parts):
    monkeypatch.setattr(spelling, "PARTS", parts)
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 3, 4, 8, 16, 40]) for _ in range(300)}
    chain = "lengthen" + "x" * 70  # steps of one letter, each twice as frequent
    words |= {chain[:8 + k]: 2 ** (20 - k) for k in range(20)} | {"word" * 5_000: 3, "word" * 5_000 + "s": 9}
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_groups(df).collect()}
    want = groups({w: n for w, n in words.items() if len(w) < 100})
    long, longer = "word" * 5_000, "word" * 5_000 + "s"
    assert got.pop(long) == (longer, longer, 3, 1, 9) and got.pop(longer) == (None, longer, 9, 1, None)
    assert got == want
    assert got[chain[:27]][1] == "lengthen"
    assert spelling.spelling_groups(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_groups(df, ratio=1)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    rows = [("Étés étés ÉTÉS", 1), ("étés-house HOUSE house's", 2), (None, 3), ("", 4), ("apples " * 30_000, 5), ("apple a1b2apple", 6)]
    df = spark.createDataFrame(rows, "text string, n int").repartition(2)
    got = {r.word: r.n for r in spelling.word_counts(df, length=4).collect()}
    assert got == {"house": 3, "apples": 30_000}
    got = {r.word: r.n for r in spelling.word_counts(df, length=4, times=2).collect()}
    assert got == {"house": 3, "apples": 30_000, "apple": 2, "étés": 2}
    assert spelling.word_counts(df.limit(0)).count() == 0
