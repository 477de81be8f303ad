"""Shared pieces of the streaming jobs.

Row-ordered jobs (daily counts, late events, offer funnel, active customers,
ingest) process each micro-batch with ``foreachBatch``:

1. repeated row_ids are removed within the batch and against every earlier
   batch's ids, kept in a written table partitioned by row_id bucket so the
   check reads only the buckets the batch touches;
2. each row's watermark is the largest time of all earlier rows: a carry-in
   from the progress table, combined with the running maximum inside the
   batch (computed range-partitioned, not in one task);
3. every output of batch N is written to partitions tagged with N and
   overwritten if the batch is replayed, and reads only look at batches
   before N. A restart after a failure therefore neither loses nor repeats
   rows.

Batches must arrive in row_id order (the source lists files by row range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import parse_payload
from offerlens.operators.order import running_max_before
from offerlens.sources.sinks import read_or_empty
from offerlens.sources.tables import OFFER_SCORES_SCHEMA, TRANSCRIPT_SCHEMA

ROW_BUCKET = 1_000_000
WATERMARK_HOURS = 48


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The event log as a stream of Parquet files with the declared schema."""
    return (spark.readStream.schema(TRANSCRIPT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def score_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The score log as a stream of Parquet files with the declared schema."""
    return (spark.readStream.schema(OFFER_SCORES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class OrderedBatch:
    """Deduplication and per-row watermarks for one micro-batch of the event log."""

    def __init__(self, state_dir: str):
        self.seen_ids = f"{state_dir.rstrip('/')}/seen_ids"
        self.progress = f"{state_dir.rstrip('/')}/progress"

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of this batch whose row_id was not seen in this or any earlier batch."""
        spark = batch.sparkSession
        rows = batch.distinct()
        bounds = rows.agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).first()
        if bounds["lo"] is None:
            return rows
        earlier = (read_or_empty(spark, self.seen_ids, "row_id long, bucket long, batch_id long")
                   .where(F.col("bucket").between(bounds["lo"] // ROW_BUCKET, bounds["hi"] // ROW_BUCKET))
                   .where(F.col("batch_id") < batch_id).select("row_id"))
        return rows.join(earlier, "row_id", "left_anti")

    def carry(self, spark: SparkSession, batch_id: int):
        """Largest time over all earlier batches."""
        return (read_or_empty(spark, self.progress, "max_time int, batch_id long").where(F.col("batch_id") < batch_id)
                .agg(F.max("max_time")).first()[0])

    def with_seen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add ``seen``: the largest non-null time among all rows with a smaller row_id."""
        spark = rows.sparkSession
        carry = self.carry(spark, batch_id)
        local = running_max_before(rows, "row_id", "time", "seen_local")
        seen = F.col("seen_local") if carry is None else F.greatest(F.col("seen_local"), F.lit(carry))
        return local.withColumn("seen", seen.cast("int")).drop("seen_local")

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Record this batch's ids and largest time (idempotent for a replayed batch)."""
        ids = rows.select("row_id", (F.col("row_id") / ROW_BUCKET).cast("long").alias("bucket"),
                          F.lit(batch_id).alias("batch_id"))
        _overwrite_partitions(ids, self.seen_ids, ["bucket", "batch_id"])
        prog = rows.agg(F.max("time").alias("max_time")).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(prog.coalesce(1), self.progress, ["batch_id"])


def kept_by_watermark(seen_rows: DataFrame, hours: int = WATERMARK_HOURS) -> DataFrame:
    """Rows with a time that is not below (seen - hours); null times are dropped."""
    return seen_rows.where(F.col("time").isNotNull() &
                           (F.col("seen").isNull() | (F.col("time") >= F.col("seen") - hours)))


def typed_events(batch: DataFrame) -> DataFrame:
    """Payload parsed leniently (a malformed payload gives ``ok`` = false) and the
    event name trimmed and lower-cased."""
    p = parse_payload("value", strict=False)
    return batch.select(
        "row_id", "person", F.lower(F.trim(F.col("event"))).alias("event"), "time", "value", p.alias("p"),
    ).select("row_id", "person", "event", "time", "value",
             (F.col("p").isNotNull() & F.col("p._malformed").isNull()).alias("ok"),
             F.coalesce(F.col("p.`offer id`"), F.col("p.offer_id")).alias("offer_id"),
             F.col("p.amount").alias("amount"), F.col("p.reward").alias("reward"))


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
