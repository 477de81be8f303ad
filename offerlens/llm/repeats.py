"""Finding windows of a fixed length that occur more than once in a corpus.

Comparing all windows would move many times the corpus. Instead every window
gets an anchor, the smallest hash among its short pieces. Equal windows have
equal anchors, so only texts that share an anchor need to meet, and
neighbouring windows mostly share theirs: they form a run. Runs that are equal
as a whole are settled by their hash. Runs that share an anchor but differ are
compared by an exact method that the caller gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import mixed_bits, saved, slices, window_hashes

# An anchor in more rows than this is cut into single windows, which spread over many tasks.
CROWD = 50_000
SAMPLED_ROWS = 5_000

# Values of all texts laid end to end, and the edges between the texts.
Read = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
# Contents of one or more anchors (anchor, values), in order: for each, whether each of its windows is repeated.
Resolve = Callable[[list[tuple[int, np.ndarray]]], list[np.ndarray]]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    out, size = values, 1
    while 2 * size <= width:
        out, size = np.minimum(out[:-size], out[size:]), 2 * size
    return np.minimum(out[:len(values) - width + 1], out[width - size:]) if size < width else out


class Runs:
    """Runs of neighbouring windows with one anchor, over some texts."""

    def __init__(self, values: np.ndarray, edges: np.ndarray, window: int, piece: int, crowded: np.ndarray):
        count = len(values) - window + 1
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        if count < 1:
            self.anchor = self.content = np.zeros(0, np.uint64)
            self.text = self.start = self.windows = np.zeros(0, np.int64)
            self.again = np.zeros(0, bool)
            return
        at = np.arange(len(values) - piece + 1)
        anchors = _least(window_hashes(values, at, at + piece), window - piece + 1)
        inside = text[:count] == text[window - 1:]
        hashes = window_hashes(values, np.arange(count), np.arange(count) + window)
        alone = np.isin(anchors, crowded)
        anchors = np.where(alone, mixed_bits(hashes), anchors)
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (text[1:count] != text[:count - 1]) | (inside[1:] != inside[:-1]) | alone[1:])
        first = np.flatnonzero(new)
        last = np.append(first[1:], count)
        repeated = pd.Series(mixed_bits(hashes + np.cumsum(new).astype(np.uint64))).duplicated().to_numpy()
        again = np.add.reduceat(repeated, first, dtype=np.int64) > 0
        nth = np.arange(count) - np.repeat(first, last - first)
        content = np.add.reduceat(mixed_bits(hashes + nth.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)), first)
        keep = inside[first]
        first, last, self.again = first[keep], last[keep], again[keep]
        self.anchor, self.content = anchors[first], content[keep]
        self.text, self.windows = text[first], last - first
        self.start = first - edges[self.text]


def repeated_windows(df: DataFrame, read: Read, resolve: Resolve, window: int, piece: int, keep_first: bool,
                     crowd: int = CROWD) -> DataFrame:
    """Every repeated window of ``df`` (id, key, text): id, key, start and windows, a run of so many of them.

    With ``keep_first``, a window counts as repeated if its values also start
    earlier: in a smaller id (if equal, a smaller key), or before it in the
    same text. Otherwise all its places count. Id and key together name a
    text; rows that repeat both are taken for one. The result
    covers all windows; nothing is sampled but the guess which anchors are
    crowded, which decides how rows are spread and not what is found.
    """

    def runs(crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, keys, at = *(batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)), 0
                for part in slices(batch.column(2), 2_000_000):
                    found = Runs(*read(part), window, piece, crowded)
                    own = slice(at, at + len(part))
                    at += len(part)
                    yield _settled(found, ids[own], keys[own], keep_first)
        return find

    schema = "anchor long, content long, id long, key long, start int, windows int, again boolean, many boolean, done boolean"
    rows = df.count()
    share = min(1.0, SAMPLED_ROWS / max(rows, 1))
    sampled = df.where(F.pmod(F.xxhash64("id", "key", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    crowded = np.zeros(0, np.uint64)
    if rows > crowd:
        common = (sampled.mapInArrow(runs(crowded), schema).groupBy("anchor").agg(F.count_distinct("id", "key").alias("n"))
                  .where(F.col("n") > max(3, crowd * share)).orderBy(F.desc("n"), "anchor").limit(1000).collect())
        crowded = np.array([r.anchor for r in common], np.int64).view(np.uint64)

    place = F.struct("id", "key", "start")
    anchor, content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    judged = (df.mapInArrow(runs(crowded), schema)
              .withColumn("mixed", F.min("content").over(anchor) != F.max("content").over(anchor))
              .withColumn("first", F.min(place).over(content))
              .withColumn("gone", F.col("done") | (place != F.col("first") if keep_first else
                                                   F.max("many").over(content) | (F.max(place).over(content) != F.col("first"))))
              .withColumn("open", ~F.col("done") & (place == F.col("first")) & (F.col("mixed") | F.col("again")))
              .where("gone or open").select("anchor", "id", "key", "start", "windows", "gone", "open"))
    judged = saved(judged)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts, wanted = batch.columns
            at = 0
            for part in slices(texts, 2_000_000):
                values, edges = read(part)
                out = [(r["anchor"], ids[at + k].as_py(), keys[at + k].as_py(), r["start"],
                        values[edges[k] + r["start"]:edges[k] + r["start"] + r["windows"] + window - 1].tobytes())
                       for k in range(len(part)) for r in wanted[at + k].as_py()]
                at += len(part)
                yield _batch(out, {"anchor": pa.int64(), "id": pa.int64(), "key": pa.int64(), "start": pa.int32(), "data": pa.binary()})

    wanted = (judged.where("open").select("id", "key", "anchor", "start", "windows").distinct().groupBy("id", "key")
              .agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("wanted")))
    contents = df.join(wanted, ["id", "key"]).select("id", "key", "text", "wanted")
    dtype = read([b""])[0].dtype

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(group: list[dict]) -> pa.RecordBatch:
            found = resolve([(r["anchor"], np.frombuffer(r["data"], dtype)) for r in group])
            out = []
            for r, flags in zip(group, found):
                steps = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
                out += [(r["id"], r["key"], r["start"] + a, b - a) for a, b in zip(steps[::2].tolist(), steps[1::2].tolist())]
            return _batch(out, {"id": pa.int64(), "key": pa.int64(), "start": pa.int32(), "windows": pa.int32()})

        group, size, before = [], 0, None
        for batch in batches:
            for r in batch.to_pylist():
                if (r["anchor"], r["id"], r["key"], r["start"]) == before:
                    continue
                before = (r["anchor"], r["id"], r["key"], r["start"])
                if size > 1_000_000 and r["anchor"] != group[-1]["anchor"]:
                    yield settle(group)
                    group, size = [], 0
                group.append(r)
                size += len(r["data"])
        yield settle(group)

    compared = (contents.mapInArrow(cut, "anchor long, id long, key long, start int, data binary")
                .repartition("anchor").sortWithinPartitions("anchor", "id", "key", "start", "data")
                .mapInArrow(compare, "id long, key long, start int, windows int"))
    return judged.where("gone").select("id", "key", "start", "windows").union(compared)


def _batch(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def _settled(found: Runs, ids: np.ndarray, keys: np.ndarray, keep_first: bool) -> pa.RecordBatch:
    """Runs as rows. Of equal runs only the first goes on to meet other tasks' runs; the rest is settled here.

    So a passage that a third of all texts share crosses the shuffle once per
    slice. Settled rows get keys of their own, which spread them evenly.
    """
    rows = pd.DataFrame({"anchor": found.anchor.view(np.int64), "content": found.content.view(np.int64), "id": ids[found.text],
                         "key": keys[found.text], "start": found.start.astype(np.int32), "windows": found.windows.astype(np.int32),
                         "again": found.again})
    # Texts in order of id and key; equal ones share a number.
    order = np.lexsort((keys, ids))
    number = np.zeros(len(ids), np.int64)
    number[order[1:]] = np.cumsum((np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0))
    rows["text"] = number[found.text]
    rows = rows.sort_values(["text", "start"], kind="stable").drop_duplicates(["text", "start", "content"]).drop(columns="text")
    same = ["anchor", "content"]
    rows["many"] = rows.duplicated(same, keep=False)
    rows["done"] = rows.duplicated(same)
    named = (rows["id"] + rows["key"]).to_numpy().view(np.uint64)
    own = mixed_bits(named + rows["start"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for name in same:
        rows[name] = np.where(rows["done"], own.view(np.int64), rows[name])
    return pa.RecordBatch.from_pandas(rows, preserve_index=False)


def with_spans(df: DataFrame, windows: DataFrame) -> DataFrame:
    """``df`` (id, key, text) with ``spans``: the runs of repeated windows of each text, null if it has none."""
    spans = windows.groupBy("id", "key").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    return df.join(spans, ["id", "key"], "left")


def covered(length: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Whether each of ``length`` values lies in one of the windows."""
    steps = np.zeros(length + 1, np.int64)
    for s in spans or ():
        steps[min(s["start"], length)] += 1
        steps[min(s["start"] + s["windows"] + window - 1, length)] -= 1
    return np.cumsum(steps[:length]) > 0


def with_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, key and text of ``df`` under plain names; a null id counts as the smallest one.

    The key is a hash of the text, which tells texts of one id apart.
    """
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    return df.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))
