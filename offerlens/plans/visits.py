"""Customer visits: what customers do in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.plans.events import cents, is_event, parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.sources.tables import read_table

GAP_HOURS = 12


def customer_visits_from(transcript: DataFrame, gap: int = GAP_HOURS) -> DataFrame:
    """Each customer's visits: views, completions and purchases with at most ``gap`` hours from one to the next.

    Receiving an offer is nothing that a customer does, so it neither starts
    nor prolongs a visit. Events without a person or a time are left out.
    Events are summed up per customer and hour first, so a shared account with
    much of the log brings no more rows to the merge than there are hours.
    """
    acts = (parsed_events(transcript, "person", "event", "time", "amount")
            .where("person is not null and time is not null and event in ('offer viewed', 'offer completed', 'transaction')"))
    hours = acts.groupBy("person", "time").agg(
        F.sum(is_event("offer viewed")).alias("viewed"), F.sum(is_event("offer completed")).alias("completed"),
        F.sum(is_event("transaction")).alias("purchases"), F.sum(cents(F.col("amount"))).alias("spend"))
    # A session ends before its last event's time plus the gap; one more second lets events exactly a gap apart meet.
    session = F.session_window(F.timestamp_seconds(F.col("time") * 3600), f"{gap * 3600 + 1} seconds")
    return hours.groupBy("person", session).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), *[F.sum(c).alias(c) for c in ("viewed", "completed", "purchases")],
        F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("spend")).drop("session_window")


def customer_visits(spark: SparkSession, folder: str) -> DataFrame:
    return customer_visits_from(read_table(spark, folder, "transcript"))


# Equivalent SQL (DuckDB), used by the tests to check the job.
CUSTOMER_VISITS_SQL = "WITH " + EVENTS_CTE + f""",
acts AS (SELECT *, time - lag(time) OVER (PARTITION BY person ORDER BY time, row_id) <= {GAP_HOURS} AS goes_on
         FROM ev WHERE person IS NOT NULL AND time IS NOT NULL AND event IN ('offer viewed', 'offer completed', 'transaction')),
numbered AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY person ORDER BY time, row_id) AS visit FROM acts)
SELECT person, min(time) AS first_time, max(time) AS last_time, count(*) FILTER (WHERE event = 'offer viewed') AS viewed,
       count(*) FILTER (WHERE event = 'offer completed') AS completed, count(*) FILTER (WHERE event = 'transaction') AS purchases,
       CAST(COALESCE(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS spend
FROM numbered GROUP BY person, visit"""
