"""How the share of received offers that are completed grows with the hours since receipt.

Offers still open when the log ends can't be judged yet. Leaving them out, or
counting them as never completed, would bend the curve. The Kaplan-Meier
estimate counts each offer as long as it was watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.events import any_offer_key, parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.sources.tables import read_table


def offer_completion_curves_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per offer and hours since receipt: receipts still open, those completed just then, and the share completed by then.

    A receipt is watched until the offer runs out or the log ends. Events of one
    customer, offer and hour are summed up first, so even a customer with much
    of the log has one short list of hours per offer.
    """
    last = transcript.where(F.col("person").isNotNull()).agg(F.max("time")).first()[0]
    offers = bounded_broadcast(portfolio.where(F.col("offer_type") != "informational").select(F.col("id").alias("offer_id"), "duration"))
    events = (parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt")
              .where(F.col("event").isin("offer received", "offer completed")).dropna(subset=["person", "time"])
              .withColumn("offer_id", any_offer_key()).join(offers, "offer_id"))
    hours = events.groupBy("person", "offer_id", "duration", "time").agg(
        F.count_if(F.col("event") == "offer received").alias("receipts"),
        F.max(F.when(F.col("event") == "offer completed", F.col("time"))).alias("done"))
    later = Window.partitionBy("person", "offer_id").orderBy("time").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    watched = F.least(24 * F.col("duration"), F.lit(last) - F.col("time"))
    wait = F.min("done").over(later) - F.col("time")
    ended = (hours.withColumn("wait", wait).where("receipts > 0")
             .select("offer_id", "receipts", (F.col("wait") <= watched).alias("used"), F.least("wait", watched).cast("int").alias("hours"))
             .groupBy("offer_id", "hours").agg(F.sum("receipts").alias("ended"), F.sum(F.when(F.col("used"), F.col("receipts")).otherwise(0)).alias("completed")))
    # One row per offer and hour from here on.
    offer = Window.partitionBy("offer_id").orderBy("hours")
    at_risk = F.sum("ended").over(offer.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    open_share = F.product(1 - F.col("completed") / F.col("at_risk")).over(offer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ended.withColumn("at_risk", at_risk).withColumn("completed_share", 1 - open_share).where("completed > 0")
            .select("offer_id", "hours", "at_risk", "completed", "completed_share"))


def offer_completion_curves(spark: SparkSession, folder: str) -> DataFrame:
    return offer_completion_curves_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


# Equivalent SQL (DuckDB), used by the tests to check the job.
OFFER_COMPLETION_CURVES_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT *, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev WHERE person IS NOT NULL AND time IS NOT NULL),
r AS (SELECT e.row_id, e.offer_id, least(24 * p.duration, (SELECT max(time) FROM e) - e.time) AS w, min(c.time) - e.time AS h
      FROM e JOIN portfolio p ON p.id = e.offer_id AND p.offer_type <> 'informational'
      LEFT JOIN e c ON c.event = 'offer completed' AND c.person = e.person AND c.offer_id = e.offer_id AND c.time >= e.time
      WHERE e.event = 'offer received' GROUP BY e.row_id, e.offer_id, e.time, p.duration),
s AS (SELECT offer_id, CASE WHEN h <= w THEN h ELSE w END AS stop, COALESCE(h <= w, false) AS done FROM r),
k AS (SELECT d.offer_id, d.stop AS hours, count(*) AS at_risk, count(*) FILTER (s.done AND s.stop = d.stop) AS completed
      FROM (SELECT DISTINCT offer_id, stop FROM s WHERE done) d JOIN s ON s.offer_id = d.offer_id AND s.stop >= d.stop GROUP BY ALL)
SELECT offer_id, CAST(hours AS INTEGER) AS hours, at_risk, completed,
       1 - product(1 - completed / at_risk) OVER (PARTITION BY offer_id ORDER BY hours) AS completed_share FROM k"""
