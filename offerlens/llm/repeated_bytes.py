"""Removal of repeated byte strings, found with suffix arrays.

Suffixes are sorted by their first bytes, up to the length that counts, and
those that agree so far by position. The neighbours of a suffix in this order
are then its previous and next places: they give the longest earlier match,
and the longest later one, as far as the threshold can tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.repeats import covered, repeated_windows, with_id, with_spans
from offerlens.llm.text import documents, slices

ANCHOR_BYTES = 32


def prefix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix of ``data`` among all, by its first ``depth`` bytes (zeros beyond the end)."""
    ranks, size = data.astype(np.uint64), 1
    bits = 8
    while size < depth:
        ways = max(2, min(64 // bits, depth // size))
        step = size if ways * size <= depth else depth - size
        padded = np.append(ranks, np.zeros(ways * size, np.uint64))
        key = np.zeros(len(ranks), np.uint64)
        for k in range(ways):
            key = key << np.uint64(bits) | padded[k * step:k * step + len(ranks)]
        distinct, ranks = np.unique(key, return_inverse=True)
        ranks = ranks.astype(np.uint64)
        size += (ways - 1) * step
        bits = max(1, int(len(distinct) - 1).bit_length())
    return ranks


def other_places(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes at ``starts``, in rising order: whether ``depth`` bytes match an earlier one, and a later one."""
    ranks = prefix_ranks(data, depth)[starts]
    order = np.argsort(ranks, kind="stable")
    same = ranks[order][1:] == ranks[order][:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(x) for x in texts], dtype=np.int64))


def repeated_strings_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                        keep_first: bool = False) -> DataFrame:
    """Texts without the bytes of strings that occur more than once.

    A string is ``length`` bytes of one text in UTF-8. By default all its
    places are removed; with ``keep_first`` the first one stays, that of the
    smallest id and position. Returns ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the other bytes in order,
    as binary, since a cut may fall inside a character. Strings are judged on
    the texts as given, overlaps included. Null and empty texts have no bytes;
    rows that repeat both id and text are taken for one, so they don't remove
    each other; different texts may share an id or have none, and come in a
    fixed order then; a null id counts as the smallest; other columns are left
    out; an empty table gives no rows. Ids are integers.
    """

    def resolve(contents: list[tuple[int, np.ndarray]]) -> list[np.ndarray]:
        if not contents:
            return []
        sizes = np.array([len(x) for _, x in contents])
        windows = sizes - length + 1
        first = np.cumsum(sizes) - sizes
        starts = np.repeat(first - (np.cumsum(windows) - windows), windows) + np.arange(int(windows.sum()))
        earlier, later = other_places(np.concatenate([x for _, x in contents]), starts, length)
        return np.split(earlier if keep_first else earlier | later, np.cumsum(windows)[:-1])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                spans, rows = batch.column(2).slice(at, len(part)).to_pylist(), []
                for text, own in zip(part, spans):
                    if own:
                        gone = covered(len(text), own, length)
                        runs = int(np.count_nonzero(np.diff(np.append(False, gone).astype(np.int8)) == 1))
                        rows.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
                    else:
                        rows.append((len(text), 0, 0, text))
                *counts, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])
                at += len(part)

    texts = with_id(df, id_col, text_col)
    windows = repeated_windows(texts, _bytes, resolve, length, min(ANCHOR_BYTES, length), keep_first)
    out = with_spans(texts, windows).select("id", "text", "spans").mapInArrow(
        keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id")))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes or more that occur anywhere else."""
    return repeated_strings_of(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
