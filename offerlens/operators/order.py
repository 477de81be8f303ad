"""Order-dependent operators without a single-partition window.

A global rank is computed from range partitions: rows are range-partitioned
and sorted on the order keys, the result is checkpointed to the shared
checkpoint folder (so partition contents are fixed), each partition's row
count is collected (one number per partition) and turned into offsets. The
same layout gives running maxima over the row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators.joins import bounded_broadcast
from offerlens.session import checkpointed

ROWS_PER_RANGE = 500_000


def _ranged(df: DataFrame, order_cols: list[str], n_rows: int | None = None) -> DataFrame:
    """``df`` sorted over range partitions, with each row's partition number as ``_range``."""
    if n_rows is None:
        n_rows = df.count()
    parts = max(1, math.ceil(n_rows / ROWS_PER_RANGE))
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    return checkpointed(ranged.withColumn("_range", F.spark_partition_id()))


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank", n_rows: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must identify rows uniquely, so the rank does not depend on
    partitioning.
    """
    ranged = _ranged(df, order_cols, n_rows)
    spark = df.sparkSession
    tagged = ranged.withColumnRenamed("_range", "_pid").withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    out = tagged.join(bounded_broadcast(off_df), "_pid")
    return out.withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1).drop("_pid", "_pos", "_offset")


def cut_off(df: DataFrame, order_cols: list[str], n: int | None) -> DataFrame:
    """Keep the first ``n`` rows in key order; a negative ``n`` drops the last |n|.

    Rows are cut by their global rank, whatever the size of ``n``.
    """
    if n is None:
        return df
    if n == 0:
        return df.limit(0)
    m = df.count()
    keep = n if n > 0 else m + n
    return global_rank(df, order_cols, "_rank", m).where(F.col("_rank") <= keep).drop("_rank")


def split_sizes(m: int, holdout: float = 0.2, eval_share: float = 0.5) -> tuple[int, int, int]:
    """Exact (train, test, eval) sizes: h = ceil(holdout m), eval = ceil(eval_share h)."""
    h = math.ceil(Fraction(str(holdout)) * m)
    e = math.ceil(Fraction(str(eval_share)) * h)
    return m - h, h - e, e


def split_rows(df: DataFrame, key_cols: list[str], holdout: float = 0.2, eval_share: float = 0.5,
               seed: int = 67, split_col: str = "split") -> DataFrame:
    """Seeded, unstratified train/test/eval split of exact size.

    Rows are ordered by a seeded hash of their key (ties by the key) and cut by
    rank, so the split depends only on the seed and the rows, never on
    partitioning.
    """
    m = df.count()
    train, test, ev = split_sizes(m, holdout, eval_share)
    if m == 0:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *key_cols))
    ranked = global_rank(hashed, ["_h", *key_cols], "_rank", m)
    r = F.col("_rank")
    name = F.when(r <= train, "train").when(r <= train + ev, "eval").otherwise("test")
    return ranked.withColumn(split_col, name).drop("_h", "_rank")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "seen",
                       n_rows: int | None = None) -> DataFrame:
    """Add the largest non-null ``value_col`` among rows earlier in ``order_col`` order.

    Null for the first row. Each range partition computes its running maximum
    with a vectorised pass, seeded with the maximum of all earlier partitions
    (one number per partition, collected). ``n_rows``, if given, sizes the
    range partitions (an upper bound such as the raw table's row count will do).
    """
    ranged = _ranged(df, [order_col], n_rows)
    part_max = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.max(value_col)).collect()}
    carry, acc = {}, None
    for pid in sorted(part_max):
        carry[pid] = acc
        if part_max[pid] is not None:
            acc = part_max[pid] if acc is None else max(acc, part_max[pid])
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.LongType())])
    # One carry-in per range partition: shipped once per executor, not inside every task.
    carry_bc = df.sparkSession.sparkContext.broadcast(carry)

    def running(batches):
        import numpy as np
        import pandas as pd
        prev, current = None, None
        for pdf in batches:
            if len(pdf) and current is None:
                current = pdf["_range"].iloc[0]
                prev = carry_bc.value.get(current)
            pdf = pdf.drop(columns="_range")
            vals = pdf[value_col].astype("float64").to_numpy()
            filled = np.where(np.isnan(vals), -np.inf, vals)
            run = np.maximum.accumulate(filled) if len(filled) else filled
            before = np.concatenate([[-np.inf], run[:-1]]) if len(run) else run
            if prev is not None:
                before = np.maximum(before, float(prev))
            seen = pd.Series(before).replace(-np.inf, np.nan)
            pdf[out_col] = seen.astype("Int64")
            if len(run):
                last = run[-1]
                if last != -np.inf:
                    prev = last if prev is None else max(prev, last)
            yield pdf

    return ranged.mapInPandas(running, schema)
