"""Streaming jobs over the event and score logs.

Each ``start_*`` function starts a query that reads Parquet files from a
source folder and keeps written tables under ``out`` current, with its
checkpoint under ``checkpoint``. Running it again with the same folders
resumes where it stopped. Each ``read_*`` function returns the current
result from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import parse_payload
from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.events import cents
from offerlens.plans.offers import OFFER_TYPES
from offerlens.sources.sinks import read_or_empty
from offerlens.streaming.common import (WATERMARK_HOURS, OrderedBatch, _overwrite_partitions, event_stream,
                                        kept_by_watermark, score_stream, typed_events)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Ingest --------------------------------------------------------------------------------------------

def start_ingest_events(spark: SparkSession, source: str, portfolio: DataFrame, out: str, checkpoint: str,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    """Append typed, deduplicated events to ``out/events``; malformed payloads go to ``out/quarantine``."""
    offers = portfolio.select(F.col("id").alias("offer_id")).distinct().withColumn("known_offer", F.lit(True))
    state = OrderedBatch(f"{out}/_state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = state.new_rows(batch, batch_id).persist()
        typed = typed_events(rows)
        good = typed.where("ok").join(bounded_broadcast(offers), "offer_id", "left").select(
            "row_id", "person", "event", "time", "offer_id", "amount", "reward",
            F.coalesce(F.col("known_offer"), F.lit(False)).alias("known_offer"), F.lit(batch_id).alias("batch_id"))
        bad = typed.where(~F.col("ok")).select("row_id", "value", F.lit(batch_id).alias("batch_id"))
        _overwrite_partitions(good, f"{out}/events", ["batch_id"])
        _overwrite_partitions(bad, f"{out}/quarantine", ["batch_id"])
        state.commit(rows, batch_id)
        rows.unpersist()

    return _start(event_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def read_ingested_events(spark: SparkSession, out: str) -> DataFrame:
    columns = "row_id long, person string, event string, time int, offer_id string, amount double, reward int, known_offer boolean, batch_id int"
    return read_or_empty(spark, f"{out}/events", columns).drop("batch_id")


def read_quarantined_events(spark: SparkSession, out: str) -> DataFrame:
    """The rows whose payload is not a dict literal, as they came."""
    return read_or_empty(spark, f"{out}/quarantine", "row_id long, value string, batch_id int").drop("batch_id")


# Row-ordered counts --------------------------------------------------------------------------------

def _ordered_counts(spark: SparkSession, source: str, out: str, checkpoint: str, shape, max_files_per_trigger: int,
                    available_now: bool):
    state = OrderedBatch(f"{out}/_state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = state.new_rows(batch, batch_id).persist()
        seen = state.with_seen(rows.select("row_id", "person", "event", "time", "value"), batch_id)
        delta = shape(seen).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(delta, f"{out}/deltas", ["batch_id"])
        state.commit(rows, batch_id)
        rows.unpersist()

    return _start(event_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def _daily_delta(seen: DataFrame) -> DataFrame:
    kept = kept_by_watermark(seen)
    return kept.groupBy((F.col("time") / 24).cast("int").alias("day"),
                        F.lower(F.trim(F.col("event"))).alias("event")).agg(F.count(F.lit(1)).alias("n"))


def start_daily_event_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int = 1, available_now: bool = True):
    """Events per campaign day and kind, dropping rows more than 48 hours behind the watermark."""
    return _ordered_counts(spark, source, out, checkpoint, _daily_delta, max_files_per_trigger, available_now)


def read_daily_event_counts(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/deltas", "day int, event string, n long, batch_id int").groupBy("day", "event").agg(F.sum("n").cast("long").alias("n"))


def _late_delta(seen: DataFrame) -> DataFrame:
    late = seen.where(F.col("time").isNotNull() & (F.col("seen") - F.col("time") > 48))
    return late.select("row_id", "person", "time", "seen", (F.col("seen") - F.col("time")).alias("lateness"))


def start_late_events(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
                      available_now: bool = True):
    """Quarantine rows arriving more than 48 hours behind the largest earlier time."""
    return _ordered_counts(spark, source, out, checkpoint, _late_delta, max_files_per_trigger, available_now)


def read_late_events(spark: SparkSession, out: str) -> DataFrame:
    empty = "row_id long, person string, time int, seen int, lateness int, batch_id int"
    return read_or_empty(spark, f"{out}/deltas", empty).drop("batch_id")


def _funnel_delta(seen: DataFrame) -> DataFrame:
    kept = typed_events(kept_by_watermark(seen)).where(F.col("offer_id").isNotNull())
    ev = F.col("event")
    return kept.groupBy("offer_id", (F.col("time") / 24).cast("int").alias("day")).agg(
        F.sum((ev == "offer received").cast("long")).alias("received"),
        F.sum((ev == "offer viewed").cast("long")).alias("viewed"),
        F.sum((ev == "offer completed").cast("long")).alias("completed"))


def start_offer_funnel(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
                       available_now: bool = True):
    """Received, viewed and completed counts per offer and campaign day, with the 48-hour watermark."""
    return _ordered_counts(spark, source, out, checkpoint, _funnel_delta, max_files_per_trigger, available_now)


def read_offer_funnel(spark: SparkSession, out: str, portfolio: DataFrame) -> DataFrame:
    columns = "offer_id string, day int, received long, viewed long, completed long, batch_id int"
    sums = read_or_empty(spark, f"{out}/deltas", columns).groupBy("offer_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("received", "viewed", "completed")])
    types = portfolio.select(F.col("id").alias("offer_id"), "offer_type")
    return sums.join(bounded_broadcast(types), "offer_id", "left").select(
        "offer_id", "day", "offer_type", "received", "viewed", "completed")


def _active_delta(seen: DataFrame) -> DataFrame:
    kept = kept_by_watermark(seen).where(F.col("person").isNotNull())
    return kept.groupBy((F.col("time") / 24).cast("int").alias("day")).agg(
        F.hll_sketch_agg("person", 14).alias("sketch"))


def start_active_customers_approx(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  max_files_per_trigger: int = 1, available_now: bool = True):
    """Per-day HyperLogLog sketches of active persons; sketches of all batches merge at read time."""
    return _ordered_counts(spark, source, out, checkpoint, _active_delta, max_files_per_trigger, available_now)


def read_active_customers_approx(spark: SparkSession, out: str) -> DataFrame:
    merged = read_or_empty(spark, f"{out}/deltas", "day int, sketch binary, batch_id int").groupBy("day").agg(F.hll_union_agg("sketch").alias("s"))
    return merged.select("day", F.hll_sketch_estimate("s").cast("long").alias("customers"))


# Alerts ---------------------------------------------------------------------------------------------

RECEIPTS = "row_id long, person string, offer_id string, time int, expires_at int"


def start_expired_offers(spark: SparkSession, source: str, portfolio: DataFrame, out: str, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True):
    """Append an alert to ``out/alerts`` as soon as a received offer has run out without being completed.

    Receipts and completions wait in tables partitioned by day. A batch moves
    the watermark on, and reads only the receipts that ran out meanwhile and
    the completions of their time. No later event can change them: it would
    lie behind the watermark. So no alert is sent twice or taken back.
    """
    offers = (portfolio.where(F.col("offer_type") != "informational")
              .select(F.col("id").alias("offer_id"), (24 * F.col("duration")).alias("hours")))
    longest = offers.agg(F.max("hours")).first()[0] or 0
    state = OrderedBatch(f"{out}/_state")

    def due(batch_id: int, first: int | None, end: int) -> DataFrame:
        """Unused receipts that ran out from hour ``first`` on and before ``end``."""
        at = F.col("expires_at")
        receipts = (read_or_empty(spark, f"{out}/_receipts", f"{RECEIPTS}, day int, batch_id int")
                    .where((F.col("batch_id") <= batch_id) & (at < end) & (F.col("day") <= end // 24)))
        used = (read_or_empty(spark, f"{out}/_completions", "person string, offer_id string, hour int, day int, batch_id int")
                .where((F.col("batch_id") <= batch_id) & (F.col("day") <= end // 24)))
        if first is not None:
            receipts = receipts.where((at >= first) & (F.col("day") >= first // 24))
            used = used.where(F.col("day") >= (first - longest) // 24)
        receipts, used = receipts.select("row_id", "person", "offer_id", "time", "expires_at"), used.select("person", "offer_id", "hour").distinct()
        return receipts.join(used, (receipts["person"] == used["person"]) & (receipts["offer_id"] == used["offer_id"])
                             & used["hour"].between(receipts["time"], receipts["expires_at"]), "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = state.new_rows(batch, batch_id).persist()
        before, latest = state.carry(spark, batch_id), rows.agg(F.max("time")).first()[0]
        kept = typed_events(kept_by_watermark(state.with_seen(rows.select("row_id", "person", "event", "time", "value"), batch_id)))
        kept = kept.where(F.col("person").isNotNull()).join(bounded_broadcast(offers), "offer_id")
        day, number = lambda hour: F.floor(hour / 24).cast("int").alias("day"), F.lit(batch_id).alias("batch_id")
        ends = F.col("time") + F.col("hours")
        _overwrite_partitions(kept.where("event = 'offer received'").select(
            "row_id", "person", "offer_id", "time", ends.alias("expires_at"), day(ends), number), f"{out}/_receipts", ["day", "batch_id"])
        _overwrite_partitions(kept.where("event = 'offer completed'").select(
            "person", "offer_id", F.col("time").alias("hour"), day(F.col("time")), number).distinct(), f"{out}/_completions", ["day", "batch_id"])
        if latest is not None and (before is None or latest > before):
            first = None if before is None else before - WATERMARK_HOURS
            _overwrite_partitions(due(batch_id, first, latest - WATERMARK_HOURS).withColumn("batch_id", F.lit(batch_id)), f"{out}/alerts", ["batch_id"])
        state.commit(rows, batch_id)
        rows.unpersist()

    return _start(event_stream(spark, source, max_files_per_trigger), handle, checkpoint, available_now)


def read_expired_offers(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/alerts", f"{RECEIPTS}, batch_id int").drop("batch_id")


# Stateful rollups ----------------------------------------------------------------------------------

SNAPSHOT_EVERY = 20  # batches


def _put(changed: DataFrame, path: str, batch_id: int, *keys: str) -> None:
    """Write a batch's changed rows beside those of earlier batches.

    Nothing earlier is touched, so a crash loses nothing, and a batch that
    runs again replaces only its own rows. Now and then the latest row of every
    key is written beside them as a snapshot. Batches up to the last snapshot
    aren't read any more, so reading doesn't slow down as batches add up.
    """
    changed = changed.withColumn("batch_id", F.lit(batch_id))
    _overwrite_partitions(changed, path, ["batch_id"])
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        whole = _latest(changed.sparkSession, path, *keys, schema=changed.schema, upto=batch_id)
        _overwrite_partitions(whole.withColumn("batch_id", F.lit(batch_id)), f"{path}_snapshots", ["batch_id"])


def _latest(spark: SparkSession, path: str, *keys: str, schema=None, upto: int | None = None) -> DataFrame:
    """The row that the latest batch wrote for each key, from the last snapshot and the batches since."""
    rows = read_or_empty(spark, path, schema) if schema else spark.read.parquet(path)
    snapshots = read_or_empty(spark, f"{path}_snapshots", rows.schema)
    if upto is not None:
        rows, snapshots = rows.where(F.col("batch_id") <= upto), snapshots.where(F.col("batch_id") < upto)
    base = snapshots.agg(F.max("batch_id")).first()[0]
    if base is not None:
        rows = rows.where(F.col("batch_id") > base).unionByName(snapshots.where(F.col("batch_id") == base))
    last = F.max_by(F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id")]), "batch_id")
    return rows.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")


def start_customer_rollup(spark: SparkSession, source: str, portfolio: DataFrame, out: str, checkpoint: str,
                          max_files_per_trigger: int = 1, available_now: bool = True):
    """Running per-customer sums in Spark's checkpointed state; changed customers are written to ``out``.

    Repeated row_ids are dropped by the streaming deduplication state, so a
    copy is ignored even after a restart; aggregation combines map-side
    before it reaches the state, so a hot customer does not flood one task.
    """
    offers = portfolio.select(F.col("id").alias("offer_id"), F.col("reward").alias("o_reward"), "difficulty",
                              "duration", "offer_type")
    ev = event_stream(spark, source, max_files_per_trigger).where(F.col("person").isNotNull())
    ev = ev.dropDuplicates(["row_id"])
    p = parse_payload("value", strict=False)
    ev = ev.select("person", "event", "time", p.alias("p")).select(
        "person", "event", "time", F.coalesce(F.col("p.`offer id`"), F.col("p.offer_id")).alias("offer_id"),
        F.col("p.amount").alias("amount"))
    j = ev.join(bounded_broadcast(offers), "offer_id", "left")

    def is_(name: str):
        return (F.col("event") == name).cast("long")

    sums = j.groupBy("person").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(is_("offer received")).alias("received"), F.sum(is_("offer viewed")).alias("viewed"),
        F.sum(is_("offer completed")).alias("completed"), F.sum(is_("transaction")).alias("transactions"),
        F.sum("o_reward").alias("reward_sum"), F.count("o_reward").alias("reward_n"),
        F.sum("difficulty").alias("difficulty_sum"), F.count("difficulty").alias("difficulty_n"),
        F.sum("duration").alias("duration_sum"), F.count("duration").alias("duration_n"),
        *[F.sum(F.coalesce((F.col("offer_type") == t).cast("long"), F.lit(0))).alias(t) for t in OFFER_TYPES],
        F.sum("time").alias("time_sum"), F.count("time").alias("time_n"),
        F.sum(F.when(F.col("event") == "transaction", cents(F.col("amount")))).alias("spend"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _put(batch, f"{out}/rollup", batch_id, "person")

    writer = (sums.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_customer_rollup(spark: SparkSession, out: str) -> DataFrame:
    r = _latest(spark, f"{out}/rollup", "person")

    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return r.select(
        "person", "events", "received", "viewed", "completed", "transactions",
        mean("reward_sum", "reward_n").alias("reward_mean"), mean("difficulty_sum", "difficulty_n").alias("difficulty_mean"),
        mean("duration_sum", "duration_n").alias("duration_mean"), *OFFER_TYPES,
        (F.col("completed") / F.col("events")).alias("completion_rate"),
        (F.col("viewed") / F.col("events")).alias("view_rate"),
        mean("time_sum", "time_n").alias("time_mean"), F.col("spend").cast("double").alias("spend"))


def start_score_monitor(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
                        available_now: bool = True):
    """Per model version and UTC day: records, null logits, mean logit and positive share.

    Deduplication by score_id and the per-day sums live in Spark's
    checkpointed state; no record is dropped for lateness. Changed
    (version, day) rows are written to ``out``.
    """
    s = score_stream(spark, source, max_files_per_trigger).dropDuplicates(["score_id"])
    logit = F.col("logit")
    usable = logit.isNotNull() & ~F.isnan(logit)
    # The UTC calendar day, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    sums = s.groupBy("model_version", utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.sum((~usable).cast("long")).alias("null_logits"),
        F.sum(F.when(usable, logit)).alias("logit_sum"), F.sum(usable.cast("long")).alias("logit_n"),
        F.sum((usable & (logit > 0)).cast("long")).alias("positive"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _put(batch, f"{out}/monitor", batch_id, "model_version", "day")

    writer = (sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_score_monitor(spark: SparkSession, out: str) -> DataFrame:
    m = _latest(spark, f"{out}/monitor", "model_version", "day")
    return m.select("model_version", "day", "records", "null_logits",
                    F.when(F.col("logit_n") > 0, F.col("logit_sum") / F.col("logit_n")).alias("mean_logit"),
                    F.when(F.col("logit_n") > 0, F.col("positive") / F.col("logit_n")).alias("positive_share"))
