"""Offer views matched to the purchases that follow them, while both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import parse_payload
from offerlens.plans.events import cents
from offerlens.streaming.common import WATERMARK_HOURS, event_stream

WITHIN_HOURS = 24
MATCHES = "person string, offer_id string, viewed_at int, bought_at int, purchases long, spend decimal(28,2)"


def _hour(window: str) -> Column:
    return (F.unix_seconds(F.col(f"{window}.start")) / 3600).cast("int")


def start_view_purchases(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
                         available_now: bool = True):
    """Append to ``out/matches`` each hour of purchases that follows a customer's view of an offer within a day.

    Views and purchases are two streams of the same log, joined on the customer
    and an interval of time. Both are summed up per customer and hour first, so
    a shared account with much of the log has no more pairs than there are
    hours. A match is written once no event in time can change it; events over
    48 hours behind the latest are left out, and state that no coming event
    can match is dropped.
    """

    def hourly(event: str, *keys: str) -> DataFrame:
        p = parse_payload("value", strict=False)
        rows = event_stream(spark, source, max_files_per_trigger).where(F.col("person").isNotNull() & F.col("time").isNotNull())
        return (rows.select("row_id", "person", F.lower(F.trim("event")).alias("event"), F.timestamp_seconds(F.col("time") * 3600).alias("at"), p.alias("p"))
                .select("row_id", "person", "event", "at", F.coalesce(F.col("p.`offer id`"), F.col("p.offer_id")).alias("offer_id"), F.col("p.amount").alias("amount"))
                # Copies go first: a filter before them would let the watermark wait for the next event of its kind.
                .withWatermark("at", f"{WATERMARK_HOURS} hours").dropDuplicatesWithinWatermark(["row_id"]).where(F.col("event") == event)
                .groupBy(*keys, F.window("at", "1 hour").alias("hour"))
                .agg(F.count(F.lit(1)).alias("purchases"), F.sum(cents(F.col("amount"))).alias("spend")))

    viewed = hourly("offer viewed", "person", "offer_id").select(
        F.col("person").alias("viewer"), "offer_id", F.window_time("hour").alias("view_time"), _hour("hour").alias("viewed_at"))
    bought = hourly("transaction", "person").select("person", F.window_time("hour").alias("buy_time"), _hour("hour").alias("bought_at"), "purchases", "spend")
    matched = viewed.join(bought, F.expr(f"viewer = person and buy_time >= view_time and buy_time <= view_time + interval {WITHIN_HOURS} hours"))
    writer = (matched.select("person", "offer_id", "viewed_at", "bought_at", "purchases", "spend").writeStream.outputMode("append")
              .format("parquet").option("path", f"{out}/matches").option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_view_purchases(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(MATCHES).parquet(f"{out}/matches")
