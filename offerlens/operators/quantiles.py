"""Exact quantiles from sorted value counts, without a task or a driver that holds every value.

Values are counted, the counts are sorted over range partitions and written to
the checkpoint folder, and the total of each partition tells which of them hold
the wanted ranks. Only the values at those ranks reach the driver. A quantile
is interpolated linearly between the two order statistics around position
(n - 1) p.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import checkpointed


def value_counts(rows: DataFrame) -> DataFrame:
    """How often each group of ``rows`` (columns ``c``, the group, and ``v``, a double) holds each value: c, v, n and r.

    The counts are sorted over range partitions, numbered by ``r``, and written
    to the checkpoint folder, so any number of statistics can be read from them.
    NaN counts as null.
    """
    counts = rows.select("c", F.when(~F.isnan("v"), F.col("v")).alias("v")).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    return checkpointed(counts.repartitionByRange("c", "v").withColumn("r", F.spark_partition_id()))


def counted_at_ranks(counts: DataFrame, ranks: Callable[[int], Iterable[int]]) -> tuple[dict, dict]:
    """The values at given ranks of each group of ``value_counts``.

    ``ranks`` takes a group's number of values and gives the wanted ranks,
    from 0. Nulls are skipped; a group without other values is left out.
    Returns the sizes by group and the values by (group, rank). There may be
    any number of values, but the groups should be few, as for columns or model
    versions.
    """
    ranged = counts.where(F.col("v").isNotNull())
    totals = sorted((t.c, t.r, t.n) for t in ranged.groupBy("c", "r").agg(F.sum("n").alias("n")).collect())
    sizes: dict = {}
    for c, _, n in totals:
        sizes[c] = sizes.get(c, 0) + n
    hits, parts = [], set()
    upto = F.col("upto")
    for c, size in sizes.items():
        for rank in set(ranks(size)):
            before = 0
            for r, n in ((r, n) for own, r, n in totals if own == c):
                if rank < before + n:
                    at = rank - before
                    hits.append(F.when((F.col("c") == c) & (F.col("r") == r) & (upto > at) & (upto - F.col("n") <= at), F.lit(rank)))
                    parts.add(r)
                    break
                before += n
    if not hits:
        return sizes, {}
    found = (ranged.where(F.col("r").isin(sorted(parts))).withColumn("upto", F.sum("n").over(Window.partitionBy("c", "r").orderBy("v")))
             .select("c", "v", F.array_compact(F.array(*hits)).alias("ranks")).where(F.size("ranks") > 0))
    return sizes, {(row.c, rank): row.v for row in found.collect() for rank in row.ranks}


def values_at_ranks(rows: DataFrame, ranks: Callable[[int], Iterable[int]]) -> tuple[dict, dict]:
    """``counted_at_ranks`` of rows (c, v) that aren't counted yet."""
    return counted_at_ranks(value_counts(rows), ranks)


def around(size: int, p: float) -> tuple[int, int]:
    """The two ranks, from 0, between which the quantile ``p`` of so many values lies."""
    return math.floor((size - 1) * p), math.ceil((size - 1) * p)


def between(a: float, b: float, size: int, p: float) -> float:
    """The quantile ``p`` of so many values, from those at its two ranks."""
    position = (size - 1) * p
    return a if a == b else a + (b - a) * (position - math.floor(position))


def as_rows(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Each named column expression's values as rows (c, v)."""
    values = df.select(*[c.cast("double").alias(f"v{k}") for k, c in enumerate(columns.values())])
    return values.select(F.inline(F.array(*[F.struct(F.lit(n).alias("c"), F.col(f"v{k}").alias("v")) for k, n in enumerate(columns)])))


def median_and_filled_quantiles(values: DataFrame, probs: Iterable[float]) -> tuple[float | None, list[float | None]]:
    """The exact median of a column, and its quantiles once gaps are filled with that median.

    ``values`` has that one column. The filled gaps all lie at the median's
    place in the order, so one sorted count gives both: ranks behind that place
    move by the number of gaps.
    """
    probs, (name,) = list(probs), values.columns
    gaps = values.where(F.col(name).isNull() | F.isnan(F.col(name).cast("double"))).count()

    def own(rank: int, size: int) -> int | None:
        """The rank among the given values of one among all; None for a filled gap."""
        middle = size // 2
        return rank if rank < middle else None if rank < middle + gaps else rank - gaps

    def ranks(size: int) -> list[int]:
        filled = [own(rank, size) for p in probs for rank in around(size + gaps, p)]
        return [*around(size, 0.5), *(rank for rank in filled if rank is not None)]

    sizes, found = values_at_ranks(as_rows(values, {name: F.col(name)}), ranks)
    if name not in sizes:
        return None, [None] * len(probs)
    size = sizes[name]
    median = between(*(found[name, rank] for rank in around(size, 0.5)), size, 0.5)
    at = lambda rank: median if own(rank, size) is None else found[name, own(rank, size)]
    return median, [between(*map(at, around(size + gaps, p)), size + gaps, p) for p in probs]


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs, extra: list[Column] | None = None):
    """Exact linearly interpolated quantiles of each named column expression, nulls and NaN skipped.

    Returns ``{(name, p): value}`` (None for a column with no values); with
    ``extra`` aggregates over ``df``, returns ``(quantiles, extra_row)``.
    """
    probs = [float(p) for p in probs]
    sizes, found = values_at_ranks(as_rows(df, columns), lambda n: [rank for p in probs for rank in around(n, p)])
    out = {(name, p): between(*(found[name, rank] for rank in around(sizes[name], p)), sizes[name], p) if name in sizes else None
           for name in columns for p in probs}
    return (out, df.agg(*extra).first()) if extra is not None else out
