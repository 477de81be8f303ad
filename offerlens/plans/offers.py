"""Offer-level jobs: the encoded catalogue, per-offer and per-channel response,
and approximate reach per offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import list_literal_elements, parse_payload
from offerlens.operators.encode import fit_minmax, minmax_expr
from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.events import any_offer_key, is_event, parsed_events
from offerlens.sources.tables import read_table

OFFER_TYPES = ("bogo", "discount", "informational")
CHANNELS = ("web", "email", "mobile", "social")
OFFER_NUMBERS = ["reward", "difficulty", "duration"]


def encode_offers_from(portfolio: DataFrame) -> DataFrame:
    """Scaled reward, difficulty and duration; offer-type and channel flags."""
    stats = fit_minmax(portfolio, OFFER_NUMBERS)
    elems = list_literal_elements("channels")
    return portfolio.select(
        "id",
        *[minmax_expr(c, *stats[c]).alias(c) for c in OFFER_NUMBERS],
        *[F.coalesce((F.col("offer_type") == t).cast("double"), F.lit(0.0)).alias(f"offer_type_{t}")
          for t in OFFER_TYPES],
        *[F.array_contains(elems, F.lit(ch)).cast("double").alias(f"channel_{ch}") for ch in CHANNELS])


def _offer_counts(transcript: DataFrame) -> DataFrame:
    """Per offer id (either payload spelling): stage counts, receivers and reward paid."""
    ev = parsed_events(transcript, "person", "event", "offer_key", "offer_key_alt", "reward").withColumn(
        "offer_id", any_offer_key()).where(F.col("offer_id").isNotNull())
    received = F.col("event") == "offer received"
    return ev.groupBy("offer_id").agg(
        F.sum(is_event("offer received")).alias("received"),
        F.sum(is_event("offer viewed")).alias("viewed"),
        F.sum(is_event("offer completed")).alias("completed"),
        F.count_distinct(F.when(received, F.col("person"))).alias("receivers"),
        F.sum(F.when(F.col("event") == "offer completed", F.col("reward"))).alias("reward_paid"))


def offer_performance_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per offer: received, viewed, completed, distinct receivers, rates and reward paid.

    Counts are aggregated per offer before they meet the catalogue, so the
    join is between two small tables. Offers listed but never seen appear
    with zero counts; retired offers have no type or difficulty.
    """
    counts = _offer_counts(transcript)
    cat = portfolio.select(F.col("id").alias("offer_id"), "offer_type", "difficulty")
    j = counts.join(cat, "offer_id", "full")
    z = F.lit(0).cast("long")
    rec = F.coalesce(F.col("received"), z)
    rate = lambda c: F.when(rec == 0, F.lit(None).cast("double")).otherwise(F.coalesce(F.col(c), z) / rec)
    return j.select(
        "offer_id", "offer_type", "difficulty", rec.alias("received"),
        F.coalesce(F.col("viewed"), z).alias("viewed"), F.coalesce(F.col("completed"), z).alias("completed"),
        F.coalesce(F.col("receivers"), z).alias("receivers"),
        rate("viewed").alias("view_rate"), rate("completed").alias("completion_rate"),
        F.coalesce(F.col("reward_paid"), z).cast("long").alias("reward_paid"))


def channel_performance_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per channel: events of offers listing it; an event counts once per channel of its offer."""
    counts = _offer_counts(transcript)
    channels = portfolio.select(F.col("id").alias("offer_id"),
                                F.explode(F.array_distinct(list_literal_elements("channels"))).alias("channel"))
    j = counts.join(bounded_broadcast(channels), "offer_id")
    per = j.groupBy("channel").agg(F.sum("received").alias("received"), F.sum("viewed").alias("viewed"),
                                   F.sum("completed").alias("completed"))
    grid = per.sparkSession.createDataFrame([(c,) for c in CHANNELS], "channel string")
    z = F.lit(0).cast("long")
    out = grid.join(per, "channel", "left").select(
        "channel", *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("received", "viewed", "completed")])
    return out.withColumn("completion_rate", F.when(F.col("received") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("completed") / F.col("received")))


def approx_distinct_customers_per_offer_from(transcript: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receivers per offer id (payload key 'offer id').

    HyperLogLog++ sketches merge map-side, so no event rows are shuffled and
    repeated rows need no deduplication for a distinct count.
    """
    p = parse_payload("value")
    ev = transcript.where((F.col("event") == "offer received") & F.col("person").isNotNull())
    ev = ev.select("person", p.getField("offer id").alias("offer_id")).where(F.col("offer_id").isNotNull())
    return ev.groupBy("offer_id").agg(F.approx_count_distinct("person", rsd).cast("long").alias("customers"))


def channel_reach_by_segment_from(transcript: DataFrame, portfolio: DataFrame, profile: DataFrame) -> DataFrame:
    """Per channel and gender segment: offers received and completed, and the completion rate.

    Events of catalogue offers are counted per customer and channel first (map-side, so a hot
    customer adds no skew), then each profile record of the customer adds its customer's counts
    to its segment: gender trimmed and upper-cased, ``Unknown`` when missing, ``no profile`` for
    customers without a record.
    """
    ev = parsed_events(transcript, "person", "event", "offer_key", "offer_key_alt").withColumn(
        "offer_id", any_offer_key()).where(F.col("person").isNotNull() & F.col("offer_id").isNotNull())
    channels = portfolio.select(F.col("id").alias("offer_id"),
                                F.explode(F.array_distinct(list_literal_elements("channels"))).alias("channel"))
    per = ev.join(bounded_broadcast(channels), "offer_id").groupBy("person", "channel").agg(
        F.sum(is_event("offer received")).alias("received"), F.sum(is_event("offer completed")).alias("completed"))
    recs = profile.select(F.col("id").alias("person"),
                          F.coalesce(F.upper(F.trim(F.col("gender"))), F.lit("Unknown")).alias("gender"))
    j = per.join(recs, "person", "left").withColumn("gender", F.coalesce(F.col("gender"), F.lit("no profile")))
    out = j.groupBy("channel", "gender").agg(F.sum("received").cast("long").alias("received"),
                                              F.sum("completed").cast("long").alias("completed"))
    return out.withColumn("completion_rate", F.when(F.col("received") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("completed") / F.col("received")))


def channel_reach_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return channel_reach_by_segment_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"),
                                         read_table(spark, folder, "profile"))


def encode_offers(spark: SparkSession, folder: str) -> DataFrame:
    return encode_offers_from(read_table(spark, folder, "portfolio"))


def offer_performance(spark: SparkSession, folder: str) -> DataFrame:
    return offer_performance_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return channel_performance_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def approx_distinct_customers_per_offer(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_per_offer_from(read_table(spark, folder, "transcript"))


# Equivalent SQL (DuckDB), used by the tests to check each job, over views ``portfolio`` and ``transcript``.

EVENTS_CTE = """
ev AS (
  SELECT DISTINCT row_id, person, event, time,
         json_extract_string(replace(value, '''', '"'), '$."offer id"') AS offer_key,
         json_extract_string(replace(value, '''', '"'), '$.offer_id') AS offer_key_alt,
         TRY_CAST(json_extract(replace(value, '''', '"'), '$.amount') AS DOUBLE) AS amount,
         TRY_CAST(json_extract(replace(value, '''', '"'), '$.reward') AS INTEGER) AS reward
  FROM transcript)"""


def _sql_minmax(c: str) -> str:
    return (f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN ({c} - min({c}) OVER ()) / "
            f"(max({c}) OVER () - min({c}) OVER ()) WHEN {c} IS NOT NULL THEN 0.0 END")


ENCODE_OFFERS_SQL = ("SELECT id, " + ", ".join(f"CAST({_sql_minmax(c)} AS DOUBLE) AS {c}" for c in OFFER_NUMBERS)
                     + ", " + ", ".join(f"CAST(offer_type = '{t}' AS DOUBLE) AS offer_type_{t}" for t in OFFER_TYPES)
                     + ", " + ", ".join(f"CAST(regexp_matches(channels, '[''\"]{ch}[''\"]') AS DOUBLE) AS channel_{ch}"
                                        for ch in CHANNELS)
                     + " FROM portfolio")

OFFER_COUNTS_CTE = EVENTS_CTE + """,
oc AS (
  SELECT COALESCE(offer_key, offer_key_alt) AS offer_id,
         CAST(sum(CASE WHEN event = 'offer received' THEN 1 ELSE 0 END) AS BIGINT) AS received,
         CAST(sum(CASE WHEN event = 'offer viewed' THEN 1 ELSE 0 END) AS BIGINT) AS viewed,
         CAST(sum(CASE WHEN event = 'offer completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
         count(DISTINCT CASE WHEN event = 'offer received' THEN person END) AS receivers,
         sum(CASE WHEN event = 'offer completed' THEN reward END) AS reward_paid
  FROM ev WHERE COALESCE(offer_key, offer_key_alt) IS NOT NULL GROUP BY 1)"""

OFFER_PERFORMANCE_SQL = "WITH " + OFFER_COUNTS_CTE + """
SELECT COALESCE(oc.offer_id, p.id) AS offer_id, p.offer_type, p.difficulty,
       COALESCE(received, 0) AS received, COALESCE(viewed, 0) AS viewed, COALESCE(completed, 0) AS completed,
       COALESCE(receivers, 0) AS receivers,
       CASE WHEN COALESCE(received, 0) = 0 THEN NULL ELSE COALESCE(viewed, 0) / received END AS view_rate,
       CASE WHEN COALESCE(received, 0) = 0 THEN NULL ELSE COALESCE(completed, 0) / received END AS completion_rate,
       CAST(COALESCE(reward_paid, 0) AS BIGINT) AS reward_paid
FROM oc FULL OUTER JOIN portfolio p ON oc.offer_id = p.id"""

CHANNEL_PERFORMANCE_SQL = "WITH " + OFFER_COUNTS_CTE + """,
ch AS (SELECT * FROM (VALUES ('web'), ('email'), ('mobile'), ('social')) t(channel)),
per AS (
  SELECT ch.channel, sum(oc.received) AS received, sum(oc.viewed) AS viewed, sum(oc.completed) AS completed
  FROM ch JOIN portfolio p ON regexp_matches(p.channels, '[''"]' || ch.channel || '[''"]')
          JOIN oc ON oc.offer_id = p.id
  GROUP BY ch.channel)
SELECT ch.channel, CAST(COALESCE(received, 0) AS BIGINT) AS received, CAST(COALESCE(viewed, 0) AS BIGINT) AS viewed,
       CAST(COALESCE(completed, 0) AS BIGINT) AS completed,
       CASE WHEN COALESCE(received, 0) = 0 THEN NULL ELSE completed / received END AS completion_rate
FROM ch LEFT JOIN per USING (channel)"""


def offer_pairs(transcript: DataFrame) -> DataFrame:
    """Per (person, offer id): first receipt, view and completion hour (null when absent).

    Distinct events with a person, a time and an offer id under either key; the
    first times combine map-side, so a customer with a huge share of the log
    adds no skew.
    """
    ev = parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt")
    ev = ev.withColumn("offer_id", any_offer_key()).where(
        F.col("person").isNotNull() & F.col("time").isNotNull() & F.col("offer_id").isNotNull())

    def first(name: str):
        return F.min(F.when(F.col("event") == name, F.col("time")))

    return ev.groupBy("person", "offer_id").agg(
        first("offer received").alias("received_at"), first("offer viewed").alias("viewed_at"),
        first("offer completed").alias("completed_at"))


def customer_offer_funnel_from(transcript: DataFrame) -> DataFrame:
    """Per customer and offer: first receipt, view and completion, and whether the offer was
    completed without having been viewed first (a completion that the offer did not cause)."""
    pairs = offer_pairs(transcript)
    done = F.col("completed_at").isNotNull()
    unviewed = done & (F.col("viewed_at").isNull() | (F.col("viewed_at") > F.col("completed_at")))
    return pairs.select("person", "offer_id", "received_at", "viewed_at", "completed_at",
                        unviewed.alias("completed_without_view"))


def offer_response_latency_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """How fast each offer converts: per offer, customer-offer pairs with a receipt, how many were
    viewed and completed at or after the first receipt, completions without a prior view, and the
    exact median hours from first receipt to first view and to first completion.

    Everything is an aggregate: first times per (person, offer) combine map-side, so a customer
    with a huge share of the log adds no skew. The per-offer medians hold one count per distinct
    hour difference, at most the campaign's length in hours.
    """
    pairs = offer_pairs(transcript).where(F.col("received_at").isNotNull())
    viewed = F.col("viewed_at") >= F.col("received_at")
    completed = F.col("completed_at") >= F.col("received_at")
    unviewed = completed & (F.col("viewed_at").isNull() | (F.col("viewed_at") > F.col("completed_at")))
    per = pairs.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(viewed.cast("long")).alias("viewed"),
        F.sum(completed.cast("long")).alias("completed"),
        F.sum(unviewed.cast("long")).alias("completed_unviewed"),
        F.percentile(F.when(viewed, F.col("viewed_at") - F.col("received_at")), F.lit(0.5))
        .alias("median_hours_to_view"),
        F.percentile(F.when(completed, F.col("completed_at") - F.col("received_at")), F.lit(0.5))
        .alias("median_hours_to_complete"))
    types = portfolio.select(F.col("id").alias("offer_id"), "offer_type")
    out = per.join(bounded_broadcast(types), "offer_id", "left")
    z = F.lit(0).cast("long")
    return out.select("offer_id", "offer_type", "pairs", F.coalesce(F.col("viewed"), z).alias("viewed"),
                      F.coalesce(F.col("completed"), z).alias("completed"),
                      F.coalesce(F.col("completed_unviewed"), z).alias("completed_unviewed"),
                      "median_hours_to_view", "median_hours_to_complete")


def customer_offer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return customer_offer_funnel_from(read_table(spark, folder, "transcript"))


def offer_response_latency(spark: SparkSession, folder: str) -> DataFrame:
    return offer_response_latency_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


OFFER_RESPONSE_LATENCY_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT person, event, time, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev
      WHERE person IS NOT NULL AND time IS NOT NULL AND COALESCE(offer_key, offer_key_alt) IS NOT NULL),
pairs AS (
  SELECT person, offer_id,
         min(CASE WHEN event = 'offer received' THEN time END) AS received_at,
         min(CASE WHEN event = 'offer viewed' THEN time END) AS viewed_at,
         min(CASE WHEN event = 'offer completed' THEN time END) AS completed_at
  FROM e GROUP BY person, offer_id HAVING min(CASE WHEN event = 'offer received' THEN time END) IS NOT NULL)
SELECT offer_id, p.offer_type, count(*) AS pairs,
       CAST(COALESCE(sum(CASE WHEN viewed_at >= received_at THEN 1 ELSE 0 END), 0) AS BIGINT) AS viewed,
       CAST(COALESCE(sum(CASE WHEN completed_at >= received_at THEN 1 ELSE 0 END), 0) AS BIGINT) AS completed,
       CAST(COALESCE(sum(CASE WHEN completed_at >= received_at AND (viewed_at IS NULL OR viewed_at > completed_at)
                              THEN 1 ELSE 0 END), 0) AS BIGINT) AS completed_unviewed,
       quantile_cont(CASE WHEN viewed_at >= received_at THEN viewed_at - received_at END, 0.5)
         AS median_hours_to_view,
       quantile_cont(CASE WHEN completed_at >= received_at THEN completed_at - received_at END, 0.5)
         AS median_hours_to_complete
FROM pairs LEFT JOIN portfolio p ON p.id = pairs.offer_id
GROUP BY offer_id, p.offer_type"""

CUSTOMER_OFFER_FUNNEL_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT person, event, time, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev
      WHERE person IS NOT NULL AND time IS NOT NULL AND COALESCE(offer_key, offer_key_alt) IS NOT NULL),
pairs AS (
  SELECT person, offer_id,
         min(CASE WHEN event = 'offer received' THEN time END) AS received_at,
         min(CASE WHEN event = 'offer viewed' THEN time END) AS viewed_at,
         min(CASE WHEN event = 'offer completed' THEN time END) AS completed_at
  FROM e GROUP BY person, offer_id)
SELECT person, offer_id, received_at, viewed_at, completed_at,
       completed_at IS NOT NULL AND (viewed_at IS NULL OR viewed_at > completed_at) AS completed_without_view
FROM pairs"""

CHANNEL_REACH_BY_SEGMENT_SQL = "WITH " + EVENTS_CTE + """,
ch AS (SELECT * FROM (VALUES ('web'), ('email'), ('mobile'), ('social')) t(channel)),
oc AS (SELECT p.id AS offer_id, ch.channel FROM portfolio p JOIN ch ON regexp_matches(p.channels, '[''"]' || ch.channel || '[''"]')),
per AS (
  SELECT ev.person, oc.channel,
         sum(CASE WHEN event = 'offer received' THEN 1 ELSE 0 END) AS received,
         sum(CASE WHEN event = 'offer completed' THEN 1 ELSE 0 END) AS completed
  FROM ev JOIN oc ON oc.offer_id = COALESCE(ev.offer_key, ev.offer_key_alt)
  WHERE ev.person IS NOT NULL GROUP BY ev.person, oc.channel),
recs AS (SELECT id AS person, COALESCE(upper(trim(gender)), 'Unknown') AS gender FROM profile),
j AS (SELECT per.channel, COALESCE(recs.gender, 'no profile') AS gender, per.received, per.completed
      FROM per LEFT JOIN recs USING (person))
SELECT channel, gender, CAST(sum(received) AS BIGINT) AS received, CAST(sum(completed) AS BIGINT) AS completed,
       CASE WHEN sum(received) = 0 THEN NULL ELSE sum(completed) / sum(received) END AS completion_rate
FROM j GROUP BY channel, gender"""
