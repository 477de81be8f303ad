"""Cleaning operators. Each fits its statistics with one aggregate and then
applies a column expression, so a fit on one table can be applied to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.scalar import clip, coerce_numeric, keyed_normal
from offerlens.operators.quantiles import exact_quantiles
from offerlens.operators.stats import collect_one


def coerce_column(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Cast text to double; unparseable or non-finite values become null."""
    return df.withColumn(out or col, coerce_numeric(col))


def project_columns(df: DataFrame, keep=None, drop=None, dtype=None) -> DataFrame:
    """Keep or drop columns by name, or keep those of a Spark type."""
    cols = list(df.columns)
    if keep is not None:
        cols = [c for c in cols if c in set(keep)]
    if drop is not None:
        cols = [c for c in cols if c not in set(drop)]
    if dtype is not None:
        types = {f.name: f.dataType for f in df.schema.fields}
        cols = [c for c in cols if isinstance(types[c], dtype)]
    return df.select(*cols)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls column by column with constants."""
    return df.fillna(values)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any listed) column."""
    return df.dropna(how="any", subset=subset)


def flags_to_double(df: DataFrame) -> DataFrame:
    """Cast every boolean column to 0.0/1.0; nulls stay null."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, T.BooleanType)
                       else F.col(f.name) for f in df.schema.fields])


def derive_label(df: DataFrame, count_col: str = "offers_completed", label: str = "completed",
                 drop: tuple = ("offers_completed", "completion_rate")) -> DataFrame:
    """Label 1.0 where the count is positive, then drop the count and its rate."""
    out = df.withColumn(label, (F.col(count_col) > 0).cast("double"))
    return out.drop(*[c for c in drop if c in out.columns])


def fit_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values (mean of the two middle values)."""
    return exact_quantiles(df, {col: F.col(col)}, [0.5])[(col, 0.5)]


def impute_median(df: DataFrame, col: str, median: float | None = None) -> DataFrame:
    """Fill nulls with the exact median."""
    if median is None:
        median = fit_median(df, col)
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(median).cast("double")))


def fit_mean_std(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = collect_one(df, F.avg(col).alias("m"), F.stddev_samp(col).alias("s"))
    return row["m"], row["s"]


def gaussian_draw(mean: float, std: float, key: str, seed: int, purpose: str, lo=None, hi=None):
    """A clipped normal draw N(mean, std) keyed by ``key``; repeatable at any partitioning."""
    return clip(F.lit(mean) + F.lit(std) * keyed_normal(seed, purpose, key), lo, hi)


def impute_gaussian(df: DataFrame, col: str, key: str = "row_id", lo: float = 18, hi: float = 100,
                    seed: int = 67, stats: tuple | None = None) -> DataFrame:
    """Fill each null with a clipped draw from N(mean, sample std) of the column."""
    mean, std = stats or fit_mean_std(df, col)
    if mean is None:
        return df
    draw = gaussian_draw(mean, std or 0.0, key, seed, f"fill:{col}", lo, hi)
    return df.withColumn(col, F.coalesce(F.col(col), draw))


def resample_outliers(df: DataFrame, col: str, key: str = "row_id", above: float = 100, lo: float = 18,
                      hi: float = 100, seed: int = 67, stats: tuple | None = None) -> DataFrame:
    """Replace values above ``above`` with clipped draws from the column's current
    mean and sample std (outliers included); other values stay."""
    mean, std = stats or fit_mean_std(df, col)
    if mean is None:
        return df
    draw = gaussian_draw(mean, std or 0.0, key, seed, f"outlier:{col}", lo, hi)
    return df.withColumn(col, F.when(F.col(col) > above, draw).otherwise(F.col(col)))


def clip_column(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Clamp to [lo, hi], keeping nulls."""
    return df.withColumn(col, clip(col, lo, hi))


def fit_quantiles(df: DataFrame, col: str, probs=(0.01, 0.99)) -> list[float]:
    """Exact quantiles with linear interpolation between order statistics."""
    q = exact_quantiles(df, {col: F.col(col)}, probs)
    return [q[(col, p)] for p in probs]


def winsorize(df: DataFrame, col: str, lower: float = 0.01, upper: float = 0.99, bounds=None) -> DataFrame:
    """Clamp to the column's interpolated ``lower`` and ``upper`` quantiles."""
    lo, hi = bounds or fit_quantiles(df, col, (lower, upper))
    return clip_column(df, col, lo, hi)
