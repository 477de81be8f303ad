"""Which channel earns a completed offer: the one whose message the customer last opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.plans.events import any_offer_key, parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.session import checkpointed, output_dir
from offerlens.sources.sinks import write_table
from offerlens.sources.tables import read_table


def credit_channels_from(deliveries: DataFrame, transcript: DataFrame, report: str) -> DataFrame:
    """Each completed offer with the message of that offer that its customer had last opened.

    Writes messages sent, messages opened and completions credited per channel
    to ``report``. Completions without an opened message stay, with nulls.
    Messages and completions meet once per customer, offer and hour, so the
    list to search is short even for a customer with much of the log.
    """
    events = parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt").withColumn("offer_id", any_offer_key())
    messages = deliveries.select("message_id", "receipt_id", F.lower(F.trim("channel")).alias("channel"), "opened_at").distinct()
    received = events.where(F.col("event") == "offer received").select(F.col("row_id").alias("receipt_id"), "person", "offer_id")
    opened = (messages.where(F.col("opened_at").isNotNull()).join(received, "receipt_id")
              .groupBy("person", "offer_id", F.col("opened_at").alias("time"))
              .agg(F.min(F.struct("message_id", "channel", "opened_at")).alias("message")))
    done = events.where(F.col("event") == "offer completed").select("row_id", "person", "offer_id", "time")
    hours = done.select("person", "offer_id", "time").dropna().distinct()
    so_far = Window.partitionBy("person", "offer_id").orderBy("time")  # rows of the same hour included
    credited = (opened.withColumn("due", F.lit(False)).unionByName(hours.withColumn("due", F.lit(True)), allowMissingColumns=True)
                .withColumn("message", F.last("message", ignorenulls=True).over(so_far))
                .where(F.col("due") & F.col("message").isNotNull()).select("person", "offer_id", "time", "message.*"))
    out = checkpointed(done.join(credited, ["person", "offer_id", "time"], "left")
                       .select("row_id", "person", "offer_id", "time", "message_id", "channel", "opened_at"))
    sent = messages.groupBy("channel").agg(F.count(F.lit(1)).alias("sent"), F.count("opened_at").alias("opened"))
    earned = out.where("channel is not null").groupBy("channel").agg(F.count(F.lit(1)).alias("completions"))
    write_table(sent.join(earned, "channel", "left").fillna(0, ["completions"]).coalesce(1), report)
    return out


def credit_channels(spark: SparkSession, folder: str) -> DataFrame:
    return credit_channels_from(read_table(spark, folder, "deliveries"), read_table(spark, folder, "transcript"),
                                output_dir(spark, "channel-credit"))


# Equivalent SQL (DuckDB), used by the tests to check the job.
CREDIT_CHANNELS_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT *, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev),
m AS (SELECT DISTINCT d.message_id, lower(trim(d.channel)) AS channel, d.opened_at, r.person, r.offer_id
      FROM deliveries d JOIN e r ON r.row_id = d.receipt_id AND r.event = 'offer received')
SELECT c.row_id, c.person, c.offer_id, c.time, m.message_id, m.channel, m.opened_at
FROM e c LEFT JOIN m ON m.person = c.person AND m.offer_id = c.offer_id AND m.opened_at <= c.time
WHERE c.event = 'offer completed'
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY m.opened_at DESC NULLS LAST, m.message_id) = 1"""
