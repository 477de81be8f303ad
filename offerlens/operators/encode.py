"""Scaling and encoding: min-max scaling and one-hot / multi-hot flags."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.scalar import list_literal_elements
from offerlens.operators.stats import collect_one


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    """Min and max of each column in one aggregate pass."""
    row = collect_one(df, *[F.min(c).cast("double").alias(f"lo_{i}") for i, c in enumerate(cols)],
                      *[F.max(c).cast("double").alias(f"hi_{i}") for i, c in enumerate(cols)])
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def minmax_expr(c, lo, hi) -> Column:
    """(x - min) / (max - min); 0 for a constant column; null stays null."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi > lo:
        return (x - F.lit(lo)) / F.lit(hi - lo)
    return F.when(x.isNotNull(), F.lit(0.0))


def minmax_scale(df: DataFrame, cols: list[str], stats: dict | None = None) -> DataFrame:
    """Scale each column to [0, 1] with statistics fitted on ``df`` (or given)."""
    stats = stats or fit_minmax(df, cols)
    return df.withColumns({c: minmax_expr(c, *stats[c]) for c in cols})


def flag_names(prefix: str, values: list) -> dict:
    """A column name for each value; values that differ only in signs or spacing get numbers."""
    names, taken = {}, set()
    for v in values:
        name = base = f"{prefix}_" + re.sub(r"[^0-9A-Za-z]+", "_", str(v)).strip("_")
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        names[v] = name
    return names


def categories_of(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values. Each becomes a column, so all of them are wanted here."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, col: str, categories=None, prefix: str | None = None, keep_source: bool = False,
            null_name: str | None = None) -> DataFrame:
    """Replace ``col`` with ``<prefix>_<value>`` 0.0/1.0 flags, one per category.

    Values are compared exactly; null sets no flag unless ``null_name`` names
    a flag for it.
    """
    cats = list(categories) if categories is not None else categories_of(df, col)
    prefix = prefix or col
    flags = {name: F.col(col).eqNullSafe(F.lit(v)).cast("double") for v, name in flag_names(prefix, cats).items()}
    if null_name is not None:
        flags[f"{prefix}_{null_name}"] = F.col(col).isNull().cast("double")
    out = df.withColumns(flags)
    return out if keep_source else out.drop(col)


def multi_hot(df: DataFrame, col: str, categories=None, mode: str = "elements", prefix: str | None = None,
              keep_source: bool = False) -> DataFrame:
    """Encode a list-literal column as flags.

    ``elements`` parses the literal and sets one flag per element it holds
    (order and spacing do not matter); ``whole`` encodes each distinct literal
    as one category.
    """
    prefix = prefix or col
    if mode == "whole":
        return one_hot(df, col, categories, prefix, keep_source)
    elems = list_literal_elements(col)
    if categories is None:
        categories = categories_of(df.select(F.explode(elems).alias("e")), "e")
    out = df.withColumns({name: F.array_contains(elems, F.lit(v)).cast("double")
                          for v, name in flag_names(prefix, categories).items()})
    return out if keep_source else out.drop(col)
