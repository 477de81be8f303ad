"""Evaluation of scored rows: log loss, accuracy, class report and confusion matrix.

All take a DataFrame with a logit, a 0/1 label and a 0/1 prediction and
optional grouping columns; every metric is an aggregate, so nothing is
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASS_NAMES = ("not completed", "completed")


def bce(z: Column, y: Column) -> Column:
    """Binary cross-entropy of label y given logit z, without overflow."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def predict_from_logit(z: Column) -> Column:
    """1.0 when the logit is strictly above 0, else 0.0."""
    return F.when(z > 0, 1.0).otherwise(0.0)


def log_loss(scored: DataFrame, group_cols=(), logit="logit", label="completed") -> DataFrame:
    """Mean binary cross-entropy per group, with the row count."""
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(bce(F.col(logit), F.col(label))).alias("log_loss"))


def accuracy(scored: DataFrame, group_cols=(), label="completed", prediction="prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, per group."""
    hit = (F.col(prediction) == F.col(label)).cast("long")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(hit).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("n"))


def _cells(scored: DataFrame, group_cols, label, prediction) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*group_cols).agg(
        F.sum(((y == 1) & (p == 1)).cast("long")).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("long")).alias("tn"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def class_report(scored: DataFrame, group_cols=(), label="completed", prediction="prediction",
                 names=CLASS_NAMES) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    A zero denominator gives 0. The accuracy row carries f1 = accuracy, null
    precision and recall, and support = all rows.
    """
    group_cols = list(group_cols)
    c = _cells(scored, group_cols, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    c = c.select(*group_cols, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 (tn + fp).alias("s0"), (tp + fn).alias("s1"), n.alias("n"), (tp + tn).alias("hits"))
    f0 = _div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = _div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    c = c.withColumn("f0", f0).withColumn("f1", f1)
    acc = _div(F.col("hits"), F.col("n"))

    def w(a: str, b: str) -> Column:
        return _div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f, support):
        return F.struct(F.lit(name).alias("name"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    nul = F.lit(None).cast("double")
    rows = F.array(
        row(names[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row(names[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", nul, nul, acc, F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return c.select(*group_cols, F.inline(rows))


def confusion_matrix(scored: DataFrame, group_cols=(), label="completed", prediction="prediction",
                     names=CLASS_NAMES) -> DataFrame:
    """Actual-by-predicted counts, negative class first, empty cells included."""
    group_cols = list(group_cols)
    c = _cells(scored, group_cols, label, prediction)
    cells = F.array(*[F.struct(F.lit(names[a]).alias("actual"), F.lit(names[p]).alias("predicted"),
                               F.col(col).alias("n"))
                      for a, p, col in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*group_cols, F.inline(cells))
