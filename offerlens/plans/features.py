"""Customer-level jobs: the event rollup, labels and the scaled feature table.

Events are aggregated per person before they meet the profile table, so the
join moves one row per customer instead of every event, and a customer with
a huge share of the log (such as a shared guest account) is reduced by
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.encode import fit_minmax, minmax_expr
from offerlens.operators.joins import attach_demographics, bounded_broadcast
from offerlens.operators.order import cut_off
from offerlens.operators.stats import collect_one, pair_correlations
from offerlens.plans.events import any_offer_key, cents, is_event, parsed_events
from offerlens.plans.offers import EVENTS_CTE, OFFER_TYPES
from offerlens.plans.profiles import CLEANED_PROFILE_CTE, GENDER_FLAGS, cleaned_profile_values
from offerlens.session import checkpointed, output_dir
from offerlens.sources.sinks import write_table
from offerlens.sources.tables import read_table

KEYS = ["person", "profile_row_id"]
EVENT_FEATURES = ["time_mean", "offers_received", "offers_viewed", "transactions", "reward_mean",
                  "difficulty_mean", "duration_mean", "bogo_count", "discount_count", "informational_count",
                  "view_rate"]
PROFILE_FEATURES = ["age", "income", "became_member_on"] + GENDER_FLAGS
FEATURES = EVENT_FEATURES + PROFILE_FEATURES
LABEL = "completed"


def _rate(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def customer_rollup_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per person, before any scaling: event counts by stage, raw offer-attribute
    means over matched offers, offer-type counts, rates, mean time and spend."""
    ev = parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt", "amount").where(
        F.col("person").isNotNull()).withColumn("offer_id", any_offer_key())
    offers = portfolio.select(F.col("id").alias("offer_id"), "reward", "difficulty", "duration", "offer_type")
    j = ev.join(bounded_broadcast(offers), "offer_id", "left")
    n = F.count(F.lit(1))
    agg = j.groupBy("person").agg(
        n.alias("events"),
        F.sum(is_event("offer received")).alias("received"),
        F.sum(is_event("offer viewed")).alias("viewed"),
        F.sum(is_event("offer completed")).alias("completed"),
        F.sum(is_event("transaction")).alias("transactions"),
        F.avg("reward").alias("reward_mean"), F.avg("difficulty").alias("difficulty_mean"),
        F.avg("duration").alias("duration_mean"),
        *[F.sum(F.coalesce((F.col("offer_type") == t).cast("long"), F.lit(0))).alias(t) for t in OFFER_TYPES],
        F.avg("time").alias("time_mean"),
        F.sum(F.when(F.col("event") == "transaction", cents(F.col("amount")))).cast("double").alias("spend"))
    return agg.select(
        "person", "events", "received", "viewed", "completed", "transactions", "reward_mean", "difficulty_mean",
        "duration_mean", *OFFER_TYPES, _rate(F.col("completed"), F.col("events")).alias("completion_rate"),
        _rate(F.col("viewed"), F.col("events")).alias("view_rate"), "time_mean", "spend")


def label_customers_from(transcript: DataFrame) -> DataFrame:
    """Per person with events: completed offers (exact name) and the 0/1 label."""
    ev = parsed_events(transcript, "person", "event").where(F.col("person").isNotNull())
    agg = ev.groupBy("person").agg(F.sum(is_event("offer completed")).alias("offers_completed"))
    return agg.withColumn(LABEL, (F.col("offers_completed") > 0).cast("double"))


def unscaled_customer_rows(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame, seed: int = 67,
                           dated_only: bool = True) -> DataFrame:
    """One row per (person, profile record) before the final scaling.

    Events keep only the 'offer id' payload key; unmatched offers take the
    catalogue minimum of each attribute and no type. Events without a person
    or time are dropped, and so are profile records without a membership date
    unless ``dated_only`` is off (their date is then null).
    """
    ev = parsed_events(transcript, "person", "event", "time", "offer_key").where(
        F.col("person").isNotNull() & F.col("time").isNotNull())
    mins = collect_one(portfolio, F.min("reward").alias("r"), F.min("difficulty").alias("d"),
                       F.min("duration").alias("u"))
    offers = portfolio.select(F.col("id").alias("offer_key"), F.col("reward").alias("o_reward"), "difficulty",
                              "duration", "offer_type")
    j = ev.join(bounded_broadcast(offers), "offer_key", "left")
    per_person = j.groupBy("person").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("time").alias("time_mean"),
        F.sum(is_event("offer received")).alias("offers_received"),
        F.sum(is_event("offer viewed")).alias("offers_viewed"),
        F.sum(is_event("transaction")).alias("transactions"),
        F.sum(is_event("offer completed")).alias("offers_completed"),
        F.avg(F.coalesce(F.col("o_reward"), F.lit(mins["r"]))).alias("reward_mean"),
        F.avg(F.coalesce(F.col("difficulty"), F.lit(mins["d"]))).alias("difficulty_mean"),
        F.avg(F.coalesce(F.col("duration"), F.lit(mins["u"]))).alias("duration_mean"),
        *[F.sum(F.coalesce((F.col("offer_type") == t).cast("long"), F.lit(0))).alias(f"{t}_count")
          for t in OFFER_TYPES])
    per_person = per_person.withColumn("view_rate", _rate(F.col("offers_viewed"), F.col("_n")))
    prof = cleaned_profile_values(profile, seed=seed)
    if dated_only:
        prof = prof.where(F.col("member_day").isNotNull())
    prof = prof.select("id", F.col("row_id").alias("profile_row_id"), "age", "income",
                       F.col("member_day").cast("double").alias("became_member_on"), *GENDER_FLAGS)
    rows = attach_demographics(per_person, prof, how="inner")
    return rows.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in FEATURES],
                       (F.col("offers_completed") > 0).cast("double").alias(LABEL))


def customer_features_from(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame, seed: int = 67) -> DataFrame:
    """The labelled customer table: 18 features min-max scaled over its own rows.

    The unscaled rows are checkpointed to the shared folder first, so fitting
    the scaler and applying it read the rows once instead of recomputing the
    event aggregation.
    """
    rows = checkpointed(unscaled_customer_rows(profile, portfolio, transcript, seed))
    stats = fit_minmax(rows, FEATURES)
    return rows.select(*KEYS, *[minmax_expr(c, *stats[c]).alias(c) for c in FEATURES], LABEL)


def customer_feature_correlations_from(features: DataFrame) -> DataFrame:
    """Pearson r of each feature (age excepted) with the label; null for a constant column."""
    cols = [c for c in FEATURES if c != "age"]
    r = pair_correlations(features, [(c, LABEL) for c in cols], shift=0.0)
    return features.sparkSession.createDataFrame([(c, r[(c, LABEL)]) for c in cols], "feature string, r double")


def completion_summary_from(transcript: DataFrame, features: DataFrame) -> DataFrame:
    """Logged completions and the share of featured customers who completed an offer."""
    events = parsed_events(transcript, "event").agg(F.sum(is_event("offer completed")).alias("completed_events"))
    feats = features.agg(F.count(F.lit(1)).alias("customers"),
                         F.sum((F.col(LABEL) == 1).cast("long")).alias("positive"))
    feats = feats.select("customers", F.coalesce(F.col("positive"), F.lit(0)).cast("long").alias("positive"))
    out = events.crossJoin(feats)
    return out.select(F.coalesce(F.col("completed_events"), F.lit(0)).cast("long").alias("completed_events"),
                      "customers", "positive",
                      F.when(F.col("customers") == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("positive") / F.col("customers")).alias("positive_share"))


def _tables(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "profile"), read_table(spark, folder, "portfolio"),
            read_table(spark, folder, "transcript"))


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rollup_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def label_customers(spark: SparkSession, folder: str) -> DataFrame:
    return label_customers_from(read_table(spark, folder, "transcript"))


def customer_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the feature table from the tables in ``folder``, write it, and return the written table."""
    table = customer_features_from(*_tables(spark, folder))
    return write_table(table, out or output_dir(spark, "customer_features"))


def customer_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return customer_feature_correlations_from(customer_features_from(*_tables(spark, folder)))


def completion_summary(spark: SparkSession, folder: str) -> DataFrame:
    profile, portfolio, transcript = _tables(spark, folder)
    return completion_summary_from(transcript, customer_features_from(profile, portfolio, transcript))


def cut_off_customers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` feature rows by (person, profile_row_id); negative n drops the last |n|."""
    feats = customer_features_from(*_tables(spark, folder))
    return cut_off(feats.select(*KEYS), KEYS, n)


# Equivalent SQL (DuckDB), used by the tests to check each job, over views ``profile``, ``portfolio`` and ``transcript``.

def _sum_event(name: str) -> str:
    return f"CAST(sum(CASE WHEN event = '{name}' THEN 1 ELSE 0 END) AS BIGINT)"


CUSTOMER_ROLLUP_SQL = "WITH " + EVENTS_CTE + """,
j AS (SELECT ev.*, p.reward AS o_reward, p.difficulty, p.duration, p.offer_type
      FROM ev LEFT JOIN portfolio p ON COALESCE(ev.offer_key, ev.offer_key_alt) = p.id
      WHERE ev.person IS NOT NULL)
SELECT person, count(*) AS events, """ + f"""{_sum_event('offer received')} AS received,
       {_sum_event('offer viewed')} AS viewed, {_sum_event('offer completed')} AS completed,
       {_sum_event('transaction')} AS transactions,
       avg(o_reward) AS reward_mean, avg(difficulty) AS difficulty_mean, avg(duration) AS duration_mean,
       CAST(sum(CASE WHEN offer_type = 'bogo' THEN 1 ELSE 0 END) AS BIGINT) AS bogo,
       CAST(sum(CASE WHEN offer_type = 'discount' THEN 1 ELSE 0 END) AS BIGINT) AS discount,
       CAST(sum(CASE WHEN offer_type = 'informational' THEN 1 ELSE 0 END) AS BIGINT) AS informational,
       {_sum_event('offer completed')} / count(*) AS completion_rate,
       {_sum_event('offer viewed')} / count(*) AS view_rate,
       avg(time) AS time_mean,
       CAST(sum(CASE WHEN event = 'transaction' THEN CAST(amount AS DECIMAL(18,2)) END) AS DOUBLE) AS spend
FROM j GROUP BY person"""

LABEL_CUSTOMERS_SQL = "WITH " + EVENTS_CTE + f"""
SELECT person, {_sum_event('offer completed')} AS offers_completed,
       CASE WHEN sum(CASE WHEN event = 'offer completed' THEN 1 ELSE 0 END) > 0 THEN 1.0 ELSE 0.0 END AS completed
FROM ev WHERE person IS NOT NULL GROUP BY person"""

UNSCALED_CUSTOMER_ROWS_CTE = CLEANED_PROFILE_CTE + ",\n" + EVENTS_CTE + """,
fj AS (SELECT ev.*, p.reward AS o_reward, p.difficulty, p.duration, p.offer_type
       FROM ev LEFT JOIN portfolio p ON ev.offer_key = p.id
       WHERE ev.person IS NOT NULL AND ev.time IS NOT NULL),
per AS (
  SELECT person, avg(time) AS time_mean, """ + f"""{_sum_event('offer received')} AS offers_received,
         {_sum_event('offer viewed')} AS offers_viewed, {_sum_event('transaction')} AS transactions,
         {_sum_event('offer completed')} AS offers_completed,
         avg(COALESCE(o_reward, (SELECT min(reward) FROM portfolio))) AS reward_mean,
         avg(COALESCE(difficulty, (SELECT min(difficulty) FROM portfolio))) AS difficulty_mean,
         avg(COALESCE(duration, (SELECT min(duration) FROM portfolio))) AS duration_mean,
         sum(CASE WHEN offer_type = 'bogo' THEN 1 ELSE 0 END) AS bogo_count,
         sum(CASE WHEN offer_type = 'discount' THEN 1 ELSE 0 END) AS discount_count,
         sum(CASE WHEN offer_type = 'informational' THEN 1 ELSE 0 END) AS informational_count,
         {_sum_event('offer viewed')} / count(*) AS view_rate
  FROM fj GROUP BY person),
frows AS (
  SELECT per.person, c.row_id AS profile_row_id, """ + ", ".join(
    f"CAST(per.{c} AS DOUBLE) AS {c}" for c in EVENT_FEATURES) + """,
         c.age, c.income, CAST(c.member_day AS DOUBLE) AS became_member_on,
         c.gender_F, c.gender_M, c.gender_O, c.gender_Unknown,
         CASE WHEN per.offers_completed > 0 THEN 1.0 ELSE 0.0 END AS completed
  FROM per JOIN cleaned c ON c.id = per.person
  WHERE c.member_day IS NOT NULL)"""


def _sql_scaled(c: str) -> str:
    return (f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN ({c} - min({c}) OVER ()) / "
            f"(max({c}) OVER () - min({c}) OVER ()) WHEN {c} IS NOT NULL THEN 0.0 END AS {c}")


CUSTOMER_FEATURES_CTE = UNSCALED_CUSTOMER_ROWS_CTE + """,
features AS (SELECT person, profile_row_id, """ + ", ".join(_sql_scaled(c) for c in FEATURES) + """, completed
             FROM frows)"""

CUSTOMER_FEATURES_SQL = "WITH " + CUSTOMER_FEATURES_CTE + "\nSELECT * FROM features"

COMPLETION_SUMMARY_SQL = "WITH " + CUSTOMER_FEATURES_CTE + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ev WHERE event = 'offer completed') AS completed_events,
       count(*) AS customers, CAST(COALESCE(sum(CASE WHEN completed = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positive,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(CASE WHEN completed = 1 THEN 1 ELSE 0 END) / count(*) END
         AS positive_share
FROM features"""

CUSTOMER_FEATURE_CORRELATIONS_SQL = "WITH " + CUSTOMER_FEATURES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CASE WHEN regr_sxx(completed, {c}) > 0 AND regr_syy(completed, {c}) > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy(completed, {c}) / sqrt(regr_sxx(completed, {c}) * "
    f"regr_syy(completed, {c})))) END AS r FROM features" for c in FEATURES if c != "age")

CUT_OFF_CUSTOMERS_SQL = ("WITH " + CUSTOMER_FEATURES_CTE
                         + "\nSELECT person, profile_row_id FROM features ORDER BY person, profile_row_id LIMIT 100")
