"""Which score was in force for a customer at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.sources.tables import read_table

KEYS = ["model_version", "person"]


def score_validity_from(history: DataFrame) -> DataFrame:
    """Each usable score with the time from which and until which it was in force.

    A score holds until the same version scores the customer again; the last
    one has no end. Of scores logged at the same instant the largest log_id
    counts. Missing and NaN logits leave the earlier score in force. Rows are
    shuffled once, by version and customer.
    """
    usable = history.where("logit is not null and not isnan(logit)").select(*KEYS, "log_id", "logit", "logged_at").repartition(*KEYS)
    held = usable.groupBy(*KEYS, F.col("logged_at").alias("valid_from")).agg(F.max(F.struct("log_id", "logit")).alias("score"))
    until = F.lead("valid_from").over(Window.partitionBy(*KEYS).orderBy("valid_from"))
    return held.select(*KEYS, "score.*", "valid_from", until.alias("valid_until"))


def scores_at(validity: DataFrame, asked: DataFrame, at: str = "at") -> DataFrame:
    """``asked`` (rows with a ``person`` and a time ``at``) with every version's score in force then; none gives no row."""
    then = F.col(at)
    return asked.join(validity, "person").where((then >= F.col("valid_from")) & (F.col("valid_until").isNull() | (then < F.col("valid_until"))))


def score_validity(spark: SparkSession, folder: str) -> DataFrame:
    return score_validity_from(read_table(spark, folder, "score_history"))


# Equivalent SQL (DuckDB), used by the tests to check the job.
SCORE_VALIDITY_SQL = """
WITH s AS (SELECT model_version, person, logged_at, max(log_id) AS log_id FROM score_history WHERE logit IS NOT NULL AND NOT isnan(logit) GROUP BY ALL)
SELECT s.model_version, s.person, s.log_id, any_value(h.logit) AS logit, s.logged_at AS valid_from,
       (SELECT min(n.logged_at) FROM s n WHERE n.model_version = s.model_version AND n.person = s.person AND n.logged_at > s.logged_at) AS valid_until
FROM s JOIN score_history h USING (log_id) GROUP BY ALL"""
