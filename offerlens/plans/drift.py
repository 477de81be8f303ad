"""How far the logits of each model version have moved since its first week."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.operators.joins import bounded_broadcast
from offerlens.operators.quantiles import values_at_ranks
from offerlens.session import checkpointed
from offerlens.sources.tables import read_table

CELLS = 10


def score_drift_by_version_from(history: DataFrame) -> DataFrame:
    """Population stability index per model version and week (Monday, UTC), against the version's first week.

    The first week's logits are cut into ten cells of about equal size. Half a
    logit is added to every cell, so that empty ones can be compared.
    """
    day = F.floor(F.unix_micros("logged_at") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    rows = history.where(F.col("logit").isNotNull() & ~F.isnan("logit")).select("log_id", "model_version", "logit", monday.alias("week")).distinct()
    rows = checkpointed(rows.drop("log_id"))
    first = bounded_broadcast(rows.groupBy("model_version").agg(F.min("week").alias("week")))
    start = rows.join(first, ["model_version", "week"]).select(F.col("model_version").alias("c"), F.col("logit").alias("v"))
    sizes, found = values_at_ranks(start, lambda n: [math.ceil(k * n / CELLS) - 1 for k in range(1, CELLS)])
    edges = [(v, [found[v, math.ceil(k * n / CELLS) - 1] for k in range(1, CELLS)]) for v, n in sizes.items()]
    versions = history.sparkSession.createDataFrame(edges, "model_version string, edges array<double>")
    cell = F.size(F.filter("edges", lambda edge: edge < F.col("logit")))
    counts = rows.join(bounded_broadcast(versions), "model_version").withColumn("cell", cell).groupBy("model_version", "week").agg(
        F.count(F.lit(1)).alias("scores"), F.array(*[F.count_if(F.col("cell") == k) for k in range(CELLS)]).alias("cells"))
    shares = counts.withColumn("shares", F.transform("cells", lambda n: (n + 0.5) / (F.col("scores") + CELLS / 2)))
    # A row per week and version: this window holds one version's weeks.
    was = F.first("shares").over(Window.partitionBy("model_version").orderBy("week"))
    terms = F.zip_with("shares", "was", lambda now, then: (now - then) * F.ln(now / then))
    return shares.withColumn("was", was).select("model_version", "week", "scores", F.aggregate(terms, F.lit(0.0), lambda a, b: a + b).alias("psi"))


def score_drift_by_version(spark: SparkSession, folder: str) -> DataFrame:
    return score_drift_by_version_from(read_table(spark, folder, "score_history"))


# Equivalent SQL (DuckDB), used by the tests to check the job, over view ``score_history``.
SCORE_DRIFT_BY_VERSION_SQL = """
WITH s AS (SELECT DISTINCT log_id, model_version, logit, CAST(date_trunc('week', timezone('UTC', logged_at)) AS DATE) AS week
           FROM score_history WHERE logit IS NOT NULL AND NOT isnan(logit)),
f AS (SELECT * FROM s QUALIFY week = min(week) OVER (PARTITION BY model_version)),
r AS (SELECT model_version, logit, row_number() OVER (PARTITION BY model_version ORDER BY logit) AS rank,
             count(*) OVER (PARTITION BY model_version) AS n FROM f),
edges AS (SELECT r.model_version, r.logit AS edge FROM r JOIN range(1, 10) k(k) ON r.rank = (k.k * r.n + 9) // 10),
placed AS (SELECT s.log_id, s.model_version, s.week, 1 + count(e.edge) AS cell
           FROM s LEFT JOIN edges e ON e.model_version = s.model_version AND e.edge < s.logit GROUP BY ALL),
weeks AS (SELECT model_version, week, count(*) AS scores FROM placed GROUP BY ALL),
share AS (SELECT w.model_version, w.week, w.scores, c.c AS cell, (count(p.log_id) + 0.5) / (w.scores + 5) AS share
          FROM weeks w CROSS JOIN range(1, 11) c(c)
          LEFT JOIN placed p ON p.model_version = w.model_version AND p.week = w.week AND p.cell = c.c GROUP BY w.model_version, w.week, w.scores, c.c),
paired AS (SELECT *, first_value(share) OVER (PARTITION BY model_version, cell ORDER BY week) AS was FROM share)
SELECT model_version, week, scores, sum((share - was) * ln(share / was)) AS psi FROM paired GROUP BY ALL"""
