"""Helpers shared by the text operators: bounded slices of Arrow text and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import checkpoint_dir

# Words are runs of characters other than the six ASCII white-space characters,
# which is exactly how bytes.split() cuts.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back from there.

    A lost executor then costs a re-read instead of the whole chain before it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def content_hash(df: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash of all values of a row; maps and variants, which Spark can't hash, are left out."""
    return F.xxhash64(F.lit(seed), *[name for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind])


def without_copies(df: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` without the rows that ``decide`` drops, and without repeats of a whole row; all columns stay.

    ``decide`` gets the rows with a column ``_mark``, 128 bits of each row's
    content, and returns the marks to drop. So rows that share an id, or have
    none, are told apart.
    """
    marked = df.withColumn("_mark", F.struct(content_hash(df).alias("a"), content_hash(df, 1).alias("b")))
    return marked.join(decide(marked).select("_mark"), "_mark", "left_anti").dropDuplicates(["_mark"]).select(*df.columns)


def slices(texts: pa.Array, limit: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (null: empty), in lists of about ``limit`` bytes.

    A longer text makes a list of its own, so memory follows the longest text
    and not the number of rows in an Arrow batch.
    """
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = texts.slice(start, stop - start).cast(pa.large_binary())
        yield [x or b"" for x in part.to_pylist()]
        start = stop


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, sizes: dict[int, int], longest: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels to train on: for each value of ``label``, up to so many rows, drawn by hash.

    Texts of more than ``longest`` bytes are left out, so the sample's size has
    a fixed bound. ``docs`` and ``labels`` meet on doc_id.
    """
    drawn = [labels.where(F.col(label) == value).select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
             for value, size in sizes.items()]
    ids = reduce(DataFrame.union, drawn)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= longest)
            .join(F.broadcast(ids), "doc_id").select("doc_id", label, "text").collect())
    rows.sort()
    return [r.text.encode() for r in rows], np.array([r[label] for r in rows], np.int64)


def word_count(text):
    """Number of words in a text column; null counts as none. Runs in the JVM."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, laid end to end: for each code, the run that ``starts`` and ``sizes`` give it."""
    length = sizes[codes].astype(np.int64)
    return values[np.repeat(starts[codes] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in an array of text bytes."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A polynomial hash of 64 bits of each span; spans may overlap, and cost the same at any length.

    Prefix sums give every span's hash at once. Powers of the inverse of the
    odd ``base`` undo the shift by a span's start. Polynomials modulo a power of
    two have regular collisions among spans of over a thousand values: hash
    these by their windows, or with ``span_hashes``.
    """
    inverse = np.full(len(values) + 1, pow(base, -1, 1 << 64), np.uint64)
    powers = np.full(len(values) + 1, base, np.uint64)
    inverse[0] = powers[0] = 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    return mixed_bits((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts])


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A reversible mix, after which all bits of a 64-bit hash depend on each other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Spans:
    """Spans of an array, read eight bytes at a time; long ones are read whole."""

    LONG = 256

    def __init__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = np.append(np.ascontiguousarray(values).view(np.uint8), np.zeros(8, np.uint8))
        self.starts, self.sizes = starts * values.itemsize, (ends - starts) * values.itemsize
        self.eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def whole(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.starts[k] + self.sizes[k]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span."""
        out = mixed_bits(self.sizes.astype(np.uint64) + np.uint64(1))
        rows, at = np.flatnonzero((self.sizes > 0) & (self.sizes <= self.LONG)), 0
        while len(rows):
            left = self.sizes[rows] - at
            unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            out[rows] = mixed_bits(out[rows] ^ (self.eights[self.starts[rows] + at] << unused))
            rows, at = rows[left > 8], at + 8
        for k in np.flatnonzero(self.sizes > self.LONG).tolist():
            out[k] = int.from_bytes(blake2b(self.whole(k), digest_size=8).digest(), "little")
        return out

    def equal(self, others: np.ndarray) -> np.ndarray:
        """Whether each span holds the same bytes as the one that ``others`` names for it."""
        out = self.sizes == self.sizes[others]
        rows, at = np.flatnonzero(out & (self.sizes > 0) & (self.sizes <= self.LONG) & (others != np.arange(len(others)))), 0
        while len(rows):
            left = self.sizes[rows] - at
            unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            out[rows] &= (self.eights[self.starts[rows] + at] ^ self.eights[self.starts[others[rows]] + at]) << unused == 0
            rows, at = rows[left > 8], at + 8
        for k in np.flatnonzero(out & (self.sizes > self.LONG) & (others != np.arange(len(others)))).tolist():
            out[k] = self.whole(k) == self.whole(others[k])
        return out


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, such as a word or a line; it doesn't depend on where the span lies."""
    return Spans(values, starts, ends).hashes()


def same_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each span and the first span of each code; spans of one code are equal."""
    spans = Spans(values, starts, ends)
    codes, distinct = pd.factorize(spans.hashes())
    firsts = np.empty(len(distinct), np.int64)
    firsts[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    apart = np.flatnonzero(~spans.equal(firsts[codes]))
    codes[apart] = len(distinct) + np.arange(len(apart))
    return codes, np.append(firsts, apart)
