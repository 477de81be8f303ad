"""Groups of spelling variants: each word's more frequent neighbour at one edit, and where such steps lead.

A word's letters, counted, are a set of (letter, occurrence) pairs. One edit
changes at most two members of that set. So if the pairs are dealt into parts,
two near words agree on all but two parts, and one of the signatures that leave
out two parts is the same for both (PartEnum). An edit also leaves one half of a
word as it was, which every signature carries too. Words meet on equal
signatures, and only those at one edit are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import saved, slices

RUN = re.compile("[a-zÀ-ÿ]+")
PARTS = 3
HELD_WORDS = 200_000


def word_counts(df: DataFrame, text_col: str = "text", length: int = 5, times: int = 3) -> DataFrame:
    """Words of at least ``length`` letters that occur ``times`` or more in all texts: ``word``, ``n``.

    A word is a run of ASCII and Latin-1 letters; only A to Z are lower-cased.
    Null texts have no words. Tasks count before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            kept = {word: n for word, n in counts.items() if len(word) >= length}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                for text in part:
                    counts.update(RUN.findall(text.lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (df.select(text_col).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def signatures(word: str) -> list[tuple[str, bool]]:
    """The word's signatures; each says whether it stands for a word with one letter more.

    Two words at one edit share a signature that isn't marked for both.
    """
    parts, before, occurrence = [""] * PARTS, "", 0
    for letter in sorted(word):
        occurrence = occurrence + 1 if letter == before else 0
        parts[(ord(letter) + occurrence) % PARTS] += letter
        before = letter
    size = len(word)
    half, longer_half = size // 2, (size + 1) // 2
    halves = [(f"{size}<{word[:half]}", False), (f"{size}>{word[half:]}", False),
              (f"{size + 1}<{word[:longer_half]}", True), (f"{size + 1}>{word[longer_half - 1:]}", True)]
    kept = [" ".join([str(left_out), *(part for k, part in enumerate(parts) if k not in left_out)])
            for left_out in combinations(range(PARTS), 2)]
    return [(f"{key} {letters}", longer) for key, longer in halves for letters in kept]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) that one inserted, deleted or replaced letter turns into each other.

    Each pair comes once: ``a``, ``a_n``, ``b``, ``b_n``. Signatures meet as
    64-bit hashes; a chance meeting fails the check of the words themselves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, longer, word, n) for word, n in zip(*(column.to_pylist() for column in batch.columns))
                    for key, longer in signatures(word)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 4, (pa.string(), pa.bool_(), pa.string(), pa.int64()))], ["key", "longer", "word", "n"])

    signed = words.select("word", "n").mapInArrow(run, "key string, longer boolean, word string, n long").withColumn("key", F.xxhash64("key"))
    signed = saved(signed)
    left = signed.where("not longer").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = signed.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    return (left.join(right, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "a_n", "b", "b_n").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """Where the steps of ``forms`` (word, form) end for each of its words: ``word``, ``root``.

    Every round doubles the steps taken. Forms must not lead in a circle.
    """
    ends = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if further.join(ends, "root", "left_semi").isEmpty():
            return ends
        ends = saved(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_groups(words: DataFrame, ratio: float = 2) -> DataFrame:
    """Every row of ``words`` (word, n; no word twice) with its group: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (ties: the first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``ratio``
    must be above 1, so that forms never lead in a circle. ``root`` is reached by
    following forms to the last; a word without a form is its own root.
    ``n_near`` counts the near words. An empty table gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = saved(words.select("word", "n"))
    pairs = near_words(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = (pairs.select(F.inline(both)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    near_n = -F.col("best.order")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(near_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), near_n.alias("form_n"))).alias("best"))
        .select("word", "n", "n_near", "best.*"))
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
