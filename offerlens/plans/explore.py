"""Exploration over the event-level table: enriched events, summary statistics,
histograms, flag counts, correlations and table shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.encode import fit_minmax, minmax_expr
from offerlens.operators.joins import bounded_broadcast, skew_safe_join
from offerlens.operators.order import split_sizes
from offerlens.operators.stats import correlation_matrix, flag_counts, histogram, summary_stats, table_shapes
from offerlens.plans.events import parsed_events
from offerlens.plans.offers import CHANNELS, EVENTS_CTE, OFFER_TYPES, encode_offers_from
from offerlens.plans.profiles import CLEAN_PROFILES_CTE, GENDER_FLAGS, clean_profiles_from
from offerlens.session import checkpointed
from offerlens.sources.tables import read_table

EVENT_FLAGS = ["event_offer_received", "event_offer_viewed", "event_offer_completed", "event_transaction"]
OFFER_TYPE_FLAGS = [f"offer_type_{t}" for t in OFFER_TYPES]
CHANNEL_FLAGS = [f"channel_{c}" for c in CHANNELS]
ENRICHED_COLUMNS = (["row_id", "person", "profile_row_id", "offer_id", "time"] + EVENT_FLAGS
                    + ["reward", "difficulty", "duration"] + OFFER_TYPE_FLAGS
                    + ["age", "income", "became_member_on"] + GENDER_FLAGS)
SUMMARY_COLUMNS = ["income", "time", "reward", "difficulty"]
HISTOGRAM_COLUMNS = ["reward", "difficulty", "duration", "income", "time"]
FLAG_COLUMNS = ["event_offer_completed", "event_offer_received", "event_offer_viewed", "event_transaction",
                *OFFER_TYPE_FLAGS, *GENDER_FLAGS]
CORRELATION_COLUMNS = ["time", "reward", "difficulty", "duration", "income", "became_member_on", *CHANNEL_FLAGS]


def enriched_events_from(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame,
                         with_channels: bool = False) -> DataFrame:
    """Events with their offer's and customer's cleaned, scaled attributes; nulls kept.

    One row per event and matching profile record. The offer catalogue is a
    checked broadcast; the profile join salts hot customers (such as a shared
    guest account) so no shuffle partition receives all of their events.
    """
    ev = parsed_events(transcript, "person", "event", "time", "offer_key")
    # Min and max are unaffected by repeated rows, so the range comes from the raw column.
    tstats = fit_minmax(transcript, ["time"])
    offers = encode_offers_from(portfolio).withColumnRenamed("id", "offer_key")
    j = ev.join(bounded_broadcast(offers), "offer_key", "left")
    prof = clean_profiles_from(profile).withColumnRenamed("row_id", "profile_row_id")
    j = skew_safe_join(j, prof, "person", "id", "left", detect_on=transcript)
    zero = F.lit(0.0)
    cols = [
        "row_id", "person", "profile_row_id", F.col("offer_key").alias("offer_id"),
        minmax_expr("time", *tstats["time"]).alias("time"),
        *[(F.col("event") == name).cast("double").alias(flag) for name, flag in
          zip(("offer received", "offer viewed", "offer completed", "transaction"), EVENT_FLAGS)],
        "reward", "difficulty", "duration",
        *[F.coalesce(F.col(c), zero).alias(c) for c in OFFER_TYPE_FLAGS],
        "age", "income", "became_member_on",
        *[F.coalesce(F.col(c), zero).alias(c) for c in GENDER_FLAGS],
    ]
    if with_channels:
        cols += [F.coalesce(F.col(c), zero).alias(c) for c in CHANNEL_FLAGS]
    return j.select(*cols)


def event_summary_stats_from(enriched: DataFrame) -> DataFrame:
    return summary_stats(enriched, SUMMARY_COLUMNS)


def event_histograms_from(enriched: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(enriched, HISTOGRAM_COLUMNS, bins)


def event_flag_counts_from(enriched: DataFrame) -> DataFrame:
    return flag_counts(enriched, FLAG_COLUMNS)


def event_correlations_from(enriched_with_channels: DataFrame) -> DataFrame:
    """Pearson r for every pair of the numeric event columns; all are scaled to [0, 1] or 0/1 flags."""
    return correlation_matrix(enriched_with_channels, CORRELATION_COLUMNS, shift=0.0)


def explore_events_from(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame) -> DataFrame:
    """The exploration run as one long report: report, item, metric, value.

    The enriched table is checkpointed once to the shared folder and every
    report reads it from there: shapes of the table and of an 80/10/10 split,
    summary statistics, histograms, flag counts and correlations.
    """
    enriched = checkpointed(enriched_events_from(profile, portfolio, transcript, with_channels=True))
    spark = enriched.sparkSession
    n = enriched.count()
    train, test, ev = split_sizes(n)
    width = len(ENRICHED_COLUMNS)
    shapes = spark.createDataFrame(
        [("shape", name, m, float(v)) for name, rows in (("dataset", n), ("train", train), ("test", test),
                                                         ("eval", ev))
         for m, v in (("rows", rows), ("columns", width))],
        "report string, item string, metric string, value double")
    stats = event_summary_stats_from(enriched).unpivot(
        "column_name", ["n", "mean", "min", "max", "std", "skew", "median"], "metric", "value").select(
        F.lit("summary").alias("report"), F.col("column_name").alias("item"), "metric",
        F.col("value").cast("double").alias("value"))
    hist = event_histograms_from(enriched).select(
        F.lit("histogram").alias("report"), F.concat_ws(":", "column_name", F.col("bin").cast("string")).alias("item"),
        F.lit("n").alias("metric"), F.col("n").cast("double").alias("value"))
    flags = event_flag_counts_from(enriched).select(
        F.lit("flags").alias("report"), F.col("flag").alias("item"), F.lit("n").alias("metric"),
        F.col("n").cast("double").alias("value"))
    corr = event_correlations_from(enriched).select(
        F.lit("correlation").alias("report"), F.col("a").alias("item"), F.col("b").alias("metric"),
        F.col("r").alias("value"))
    return shapes.unionByName(stats).unionByName(hist).unionByName(flags).unionByName(corr)


def table_shapes_from(tables: dict[str, DataFrame]) -> DataFrame:
    return table_shapes(tables)


def _tables(spark: SparkSession, folder: str):
    return tuple(read_table(spark, folder, t) for t in ("profile", "portfolio", "transcript"))


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_events_from(*_tables(spark, folder))


def event_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return event_summary_stats_from(enriched_events_from(*_tables(spark, folder)))


def event_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of the enriched events; the columns they need are checkpointed once and read by each pass."""
    return event_histograms_from(checkpointed(enriched_events_from(*_tables(spark, folder)).select(*HISTOGRAM_COLUMNS)))


def event_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return event_flag_counts_from(enriched_events_from(*_tables(spark, folder)))


def event_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return event_correlations_from(enriched_events_from(*_tables(spark, folder), with_channels=True))


def explore_events(spark: SparkSession, folder: str) -> DataFrame:
    return explore_events_from(*_tables(spark, folder))


def table_shapes_of(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the four input tables, repeated rows included."""
    names = ("profile", "portfolio", "transcript", "offer_scores")
    return table_shapes({n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names})


# Equivalent SQL (DuckDB), used by the tests to check each job, over views ``profile``, ``portfolio`` and ``transcript``.

def _scaled(c: str, src: str) -> str:
    return (f"CASE WHEN (SELECT max({c}) FROM {src}) > (SELECT min({c}) FROM {src}) THEN "
            f"({c} - (SELECT min({c}) FROM {src})) / ((SELECT max({c}) FROM {src}) - (SELECT min({c}) FROM {src})) "
            f"WHEN {c} IS NOT NULL THEN 0.0 END")


ENRICHED_EVENTS_CTE = CLEAN_PROFILES_CTE + ",\n" + EVENTS_CTE + """,
offers AS (
  SELECT id, """ + ", ".join(f"CAST({_scaled(c, 'portfolio')} AS DOUBLE) AS {c}"
                            for c in ("reward", "difficulty", "duration")) + ", " + ", ".join(
    f"CAST(offer_type = '{t}' AS DOUBLE) AS offer_type_{t}" for t in OFFER_TYPES) + ", " + ", ".join(
    f"CAST(regexp_matches(channels, '[''\"]{c}[''\"]') AS DOUBLE) AS channel_{c}" for c in CHANNELS) + """
  FROM portfolio),
enriched AS (
  SELECT ev.row_id, ev.person, cp.row_id AS profile_row_id, ev.offer_key AS offer_id,
         CAST(""" + _scaled("ev.time", "ev").replace("min(ev.time)", "min(time)").replace(
    "max(ev.time)", "max(time)") + """ AS DOUBLE) AS time,
         CAST(ev.event = 'offer received' AS DOUBLE) AS event_offer_received,
         CAST(ev.event = 'offer viewed' AS DOUBLE) AS event_offer_viewed,
         CAST(ev.event = 'offer completed' AS DOUBLE) AS event_offer_completed,
         CAST(ev.event = 'transaction' AS DOUBLE) AS event_transaction,
         o.reward, o.difficulty, o.duration,
         COALESCE(o.offer_type_bogo, 0.0) AS offer_type_bogo,
         COALESCE(o.offer_type_discount, 0.0) AS offer_type_discount,
         COALESCE(o.offer_type_informational, 0.0) AS offer_type_informational,
         cp.age, cp.income, cp.became_member_on,
         COALESCE(cp.gender_F, 0.0) AS gender_F, COALESCE(cp.gender_M, 0.0) AS gender_M,
         COALESCE(cp.gender_O, 0.0) AS gender_O, COALESCE(cp.gender_Unknown, 0.0) AS gender_Unknown,
         COALESCE(o.channel_web, 0.0) AS channel_web, COALESCE(o.channel_email, 0.0) AS channel_email,
         COALESCE(o.channel_mobile, 0.0) AS channel_mobile, COALESCE(o.channel_social, 0.0) AS channel_social
  FROM ev LEFT JOIN offers o ON ev.offer_key = o.id
          LEFT JOIN clean_profiles cp ON ev.person = cp.id)"""

ENRICHED_EVENTS_SQL = "WITH " + ENRICHED_EVENTS_CTE + "\nSELECT " + ", ".join(ENRICHED_COLUMNS) + " FROM enriched"


def _stats_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, min({c}) AS min, max({c}) AS max,
       CASE WHEN count({c}) < 2 THEN NULL ELSE stddev_samp({c}) END AS std,
       CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skew,
       quantile_cont({c}, 0.5) AS median FROM enriched"""


EVENT_SUMMARY_STATS_SQL = "WITH " + ENRICHED_EVENTS_CTE + "\n" + "\nUNION ALL\n".join(
    _stats_sql(c) for c in SUMMARY_COLUMNS)


def _hist_sql(c: str, bins: int = 30) -> str:
    return f"""SELECT '{c}' AS column_name, b.bin,
       r.lo0 + (b.bin - 1) * (r.hi0 - r.lo0) / {bins}.0 AS lo, r.lo0 + b.bin * (r.hi0 - r.lo0) / {bins}.0 AS hi,
       CAST((SELECT count(*) FROM enriched e WHERE e.{c} IS NOT NULL AND
             least(CAST(floor({bins}.0 * (e.{c} - r.lo0) / (r.hi0 - r.lo0)) AS INTEGER) + 1, {bins}) = b.bin)
            AS BIGINT) AS n
FROM (SELECT CASE WHEN max({c}) > min({c}) THEN min({c}) ELSE min({c}) - 0.5 END AS lo0,
             CASE WHEN max({c}) > min({c}) THEN max({c}) ELSE max({c}) + 0.5 END AS hi0
      FROM enriched WHERE {c} IS NOT NULL HAVING count({c}) > 0) r,
     (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1})) b"""


EVENT_HISTOGRAMS_SQL = "WITH " + ENRICHED_EVENTS_CTE + "\n" + "\nUNION ALL\n".join(
    _hist_sql(c) for c in HISTOGRAM_COLUMNS)

EVENT_FLAG_COUNTS_SQL = "WITH " + ENRICHED_EVENTS_CTE + "\nSELECT flag, n FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS flag, CAST(COALESCE(sum(CASE WHEN {c} = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS n FROM enriched"
    for c in FLAG_COLUMNS) + ") ORDER BY n, flag"


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        r = f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 THEN 1.0 END"
    else:
        r = (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN "
             f"greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END")
    return f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM enriched"


EVENT_CORRELATIONS_SQL = "WITH " + ENRICHED_EVENTS_CTE + "\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns, "
    f"(SELECT list(column_name) FROM (DESCRIBE {t})) AS column_names FROM {t}"
    for t in ("profile", "portfolio", "transcript", "offer_scores"))
