"""Global statistics and profiling aggregates.

Fits run as one aggregate job whose single result row is brought to the
driver; only bounded results (a few numbers per column) are collected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.joins import bounded_broadcast
from offerlens.operators.quantiles import around, as_rows, between, counted_at_ranks, value_counts
from offerlens.session import checkpointed


def collect_one(df: DataFrame, *aggs: Column) -> dict:
    """Run one global aggregate and return its single row as a dict."""
    return df.agg(*aggs).first().asDict()


def summary_stats(df: DataFrame, cols: list[str], with_nulls: bool = False) -> DataFrame:
    """One row per column: n, (nulls), mean, min, max, sample std, adjusted skew, exact median.

    ``df`` is read once, to count each column's values; all statistics follow
    from the counts. Only a few numbers per column reach the driver. Nulls and
    NaN are skipped, and counted as nulls.
    """
    counts = value_counts(as_rows(df, {c: F.col(c) for c in cols}))
    v, n = F.col("v"), F.col("n")
    first = {r.c: r for r in counts.groupBy("c").agg(
        F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
        F.sum(v * n).alias("sum"), F.min("v").alias("min"), F.max("v").alias("max")).collect()}
    means = {c: r["sum"] / r["n"] for c, r in first.items() if r["n"]}
    away = v - F.coalesce(*[F.when(F.col("c") == c, F.lit(m)) for c, m in means.items()], F.lit(None).cast("double"))
    moments = {r.c: r for r in counts.where(v.isNotNull()).groupBy("c").agg(
        F.sum(n * away * away).alias("second"), F.sum(n * away * away * away).alias("third")).collect()}
    _, middle = counted_at_ranks(counts, lambda size: around(size, 0.5))
    out = []
    for c in cols:
        size, nulls = (first[c]["n"], first[c]["nulls"]) if c in first else (0, 0)
        row = [c, size, *([nulls] if with_nulls else [])]
        if not size:
            out.append((*row, *[None] * 6))
            continue
        second, third = moments[c].second, moments[c].third
        skew = None
        if size >= 3:
            skew = 0.0 if first[c]["min"] == first[c]["max"] else third / size / (second / size) ** 1.5 * math.sqrt(size * (size - 1)) / (size - 2)
        median = between(*(middle[c, rank] for rank in around(size, 0.5)), size, 0.5)
        out.append((*row, means[c], first[c]["min"], first[c]["max"], math.sqrt(second / (size - 1)) if size > 1 else None, skew, median))
    schema = ("column_name string, n long, " + ("nulls long, " if with_nulls else "")
              + "mean double, min double, max double, std double, skew double, median double")
    return df.sparkSession.createDataFrame(out, schema)


def histogram(df: DataFrame, cols: list[str], bins: int = 30, group_cols: list[str] | None = None,
              extra_cells: dict | None = None) -> DataFrame:
    """Equal-width histogram of each column, per group, empty bins included.

    Bins 1..``bins`` split [min, max]; v goes to floor(bins (v - min) / (max - min)) + 1
    and the maximum to the last bin. A constant column uses [v - 0.5, v + 0.5].
    ``extra_cells`` maps a column to the values it must show for every bin
    (for example a label with both classes). The per-group ranges are one
    aggregate pass, written to the checkpoint folder and joined back to the
    rows, so ``df`` is read twice.
    """
    group_cols = list(group_cols or [])
    extra_cells = dict(extra_cells or {})
    keep = group_cols + list(extra_cells)
    long = (df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(keep, cols, "column_name", "v").where(F.col("v").isNotNull()))
    keys = group_cols + ["column_name"]
    ranges = long.groupBy(*keys).agg(F.min("v").alias("_mn"), F.max("v").alias("_mx"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("_mx") > F.col("_mn"), F.col("_mn")).otherwise(F.col("_mn") - 0.5).alias("_lo"),
        F.when(F.col("_mx") > F.col("_mn"), F.col("_mx")).otherwise(F.col("_mx") + 0.5).alias("_hi"),
    )
    ranges = bounded_broadcast(checkpointed(ranges))
    binned = long.join(ranges, keys)
    bin_expr = F.least(
        F.floor(F.lit(float(bins)) * (F.col("v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).cast("int") + 1,
        F.lit(bins))
    counts = binned.groupBy(*keys, *extra_cells, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    for name, values in extra_cells.items():
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = grid.select(*keys, *extra_cells, "bin",
                       (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                       (F.col("_lo") + F.col("bin") * width).alias("hi"))
    out = grid.join(counts, keys + list(extra_cells) + ["bin"], "left")
    return out.select(*keys, "bin", *extra_cells, "lo", "hi",
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def flag_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """How often each 0/1 flag is set, ordered by count and then name."""
    sums = df.agg(*[F.sum(F.when(F.col(c) == 1, 1).otherwise(0)).cast("long").alias(c) for c in cols])
    return (sums.unpivot([], cols, "flag", "n").orderBy("n", "flag"))


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]], shift: float | None = None) -> dict:
    """Pearson r for each (a, b) pair over rows where both are present.

    One aggregate pass groups rows by their null pattern (which of the
    columns are present; at most 2^k patterns, in practice a handful) and
    takes, per pattern, the count, min, max, shifted sums and shifted
    cross-products of every column. Each pair then combines the patterns in
    which both of its columns are present. Values are shifted by one row's
    values (or by ``shift`` when the caller knows where the data lies, such
    as 0 for scaled columns), which keeps the sums well conditioned; min and
    max decide exactly when a
    column is constant over the pair's rows, which gives null, as do fewer
    than two rows. r is clipped to [-1, 1] against rounding.
    """
    cols = list(dict.fromkeys([c for pair in pairs for c in pair]))
    idx = {c: i for i, c in enumerate(cols)}
    x = {c: F.col(c).cast("double") for c in cols}
    if shift is None:
        probe = df.select(*[x[c].alias(c) for c in cols]).limit(1).collect()
        shifts = {c: (probe[0][c] if probe and probe[0][c] is not None else 0.0) for c in cols}
    else:
        shifts = {c: float(shift) for c in cols}
    d = {c: x[c] - F.lit(shifts[c]) for c in cols}
    mask = sum(F.col(c).isNotNull().cast("long") * (1 << idx[c]) for c in cols)
    needed = sorted({tuple(sorted((idx[a], idx[b]))) for a, b in pairs} | {(i, i) for i in idx.values()})
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        i = idx[c]
        aggs += [F.min(x[c]).alias(f"lo{i}"), F.max(x[c]).alias(f"hi{i}"), F.sum(d[c]).alias(f"s{i}")]
    for i, j in needed:
        aggs.append(F.sum(d[cols[i]] * d[cols[j]]).alias(f"p{i}_{j}"))
    groups = df.groupBy(mask.alias("mask")).agg(*aggs).collect()
    out = {}
    for a, b in pairs:
        i, j = sorted((idx[a], idx[b]))
        rows = [g for g in groups if (g["mask"] >> i) & 1 and (g["mask"] >> j) & 1]
        n = sum(g["n"] for g in rows)
        if n < 2:
            out[(a, b)] = None
            continue
        const_i = min(g[f"lo{i}"] for g in rows) == max(g[f"hi{i}"] for g in rows)
        const_j = min(g[f"lo{j}"] for g in rows) == max(g[f"hi{j}"] for g in rows)
        if const_i or const_j:
            out[(a, b)] = None
            continue
        if i == j:
            out[(a, b)] = 1.0
            continue
        si, sj = sum(g[f"s{i}"] for g in rows), sum(g[f"s{j}"] for g in rows)
        sii, sjj = sum(g[f"p{i}_{i}"] for g in rows), sum(g[f"p{j}_{j}"] for g in rows)
        sij = sum(g[f"p{i}_{j}"] for g in rows)
        sxx, syy, sxy = sii - si * si / n, sjj - sj * sj / n, sij - si * sj / n
        out[(a, b)] = None if sxx <= 0 or syy <= 0 else max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    return out


def correlation_matrix(df: DataFrame, cols: list[str], shift: float | None = None) -> DataFrame:
    """Pearson r for every ordered pair of columns, a = b included.

    One triangle of pairs is computed (see ``pair_correlations``) and mirrored.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    r = pair_correlations(df, pairs, shift)
    rows = []
    for (a, b), v in r.items():
        rows.append((a, b, v))
        if a != b:
            rows.append((b, a, v))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table; counts run distributed."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
