"""What offers do to purchases: the offer behind each purchase, rewards checked
against spend, and spend before and after a completed offer.

The campaign is counted in hours, so one customer has at most one row per hour
(and offer) once purchases or offer events are summed up by hour. Those short
lists meet by customer; the many rows of a busy account, such as a shared one,
only meet them by customer and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.events import any_offer_key, cents, parsed_events, typed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.sources.tables import read_table

FIRST_HOUR, LAST_HOUR, WEEK = 0, 719, 168


def offer_hours(transcript: DataFrame, event: str, offer: Column) -> DataFrame:
    """Each person's distinct (offer_id, hour) pairs of one kind of offer event, as the list ``hours``.

    Repeated rows change nothing, so the log needs no deduplication here.
    """
    rows = typed_events(transcript).where(F.col("event") == event).select("person", offer.alias("offer_id"), F.col("time").alias("hour"))
    return rows.dropna().distinct().groupBy("person").agg(F.collect_list(F.struct("offer_id", "hour")).alias("hours"))


def hourly_spend(transcript: DataFrame) -> DataFrame:
    """Each person's purchases in cents by hour, as the list ``spend`` in order of time."""
    rows = parsed_events(transcript, "person", "event", "time", "amount").where(F.col("event") == "transaction").dropna(subset=["person", "time"])
    by_hour = rows.groupBy("person", F.col("time").alias("hour")).agg((F.sum(cents(F.col("amount"))) * 100).cast("long").alias("cents"))
    return by_hour.groupBy("person").agg(F.sort_array(F.collect_list(F.struct("hour", "cents"))).alias("spend"))


def _last_before(hours: str, offer: str, hour: str) -> Column:
    """The latest hour of ``offer`` in a list of offer hours, up to ``hour``."""
    return F.array_max(F.transform(F.filter(hours, lambda x: (x.offer_id == F.col(offer)) & (x.hour <= F.col(hour))), lambda x: x.hour))


def spent(first: Column, last: Column) -> Column:
    """Cents spent in the hours from ``first`` to ``last``, both included."""
    inside = F.filter(F.coalesce("spend", F.array().cast("array<struct<hour:int,cents:bigint>>")), lambda x: x.hour.between(first, last))
    return F.aggregate(inside, F.lit(0).cast("long"), lambda total, x: total + F.coalesce(x.cents, F.lit(0)))


def attribute_purchases_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Each purchase with the offer that its customer had last viewed and could still use.

    A view counts from its hour to the end of the offer's latest receipt
    before it. Without such a view, ``offer_id`` and ``viewed_at`` are null.
    """
    offers = bounded_broadcast(portfolio.select(F.col("id").alias("offer_id"), "duration"))
    views = offer_hours(transcript, "offer viewed", F.col("offer_key")).select("person", F.inline("hours")).join(offers, "offer_id")
    received = offer_hours(transcript, "offer received", F.col("offer_key"))
    covers = (views.join(received, "person").withColumn("until", _last_before("hours", "offer_id", "hour") + 24 * F.col("duration"))
              .where(F.col("until") >= F.col("hour"))
              .groupBy("person").agg(F.collect_list(F.struct("hour", "until", "offer_id")).alias("covers")))
    hours = transcript.where(F.col("event") == "transaction").select("person", "time").dropna().distinct()
    open_views = F.filter("covers", lambda x: F.col("time").between(x.hour, x.until))
    latest = F.array_max(F.transform(open_views, lambda x: x.hour))
    offer = F.array_min(F.transform(F.filter(open_views, lambda x: x.hour == F.col("viewed_at")), lambda x: x.offer_id))
    credited = hours.join(covers, "person").withColumn("viewed_at", latest).select("person", "time", offer.alias("offer_id"), "viewed_at")
    purchases = parsed_events(transcript, "person", "event", "time", "amount").where(F.col("event") == "transaction")
    return purchases.join(credited, ["person", "time"], "left").select("row_id", "person", "time", "amount", "offer_id", "viewed_at")


def audit_rewards_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Each received offer with the spend in its time, when that earned the reward and when it was paid.

    ``status`` is paid, unearned (paid before the spend was reached, or
    without it), unpaid (reached, but no completion logged) or open.
    """
    offers = bounded_broadcast(portfolio.where(F.col("offer_type") != "informational").select(F.col("id").alias("offer_id"), "difficulty", "duration"))
    spans = offer_hours(transcript, "offer received", any_offer_key()).select("person", F.inline("hours")).join(offers, "offer_id")
    completed = offer_hours(transcript, "offer completed", any_offer_key())
    hour, until = F.col("hour"), F.col("hour") + 24 * F.col("duration")
    need = F.col("difficulty").cast("long") * 100
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(None).cast("int").alias("at"))

    def add(so_far: Column, x: Column) -> Column:
        total = so_far.total + F.when(x.hour.between(hour, until), F.coalesce(x.cents, F.lit(0))).otherwise(0)
        reached = x.hour.between(hour, until) & (total >= need)
        return F.struct(total.alias("total"), F.coalesce(so_far["at"], F.when(reached, x.hour)).alias("at"))

    paid = F.array_min(F.transform(F.filter("hours", lambda x: (x.offer_id == F.col("offer_id")) & x.hour.between(hour, until)), lambda x: x.hour))
    judged = (spans.join(hourly_spend(transcript), "person", "left").join(completed, "person", "left")
              .select("person", "offer_id", hour.alias("time"), (spent(hour, until) / 100).alias("spend"),
                      F.when(need <= 0, hour).otherwise(F.aggregate("spend", start, add)["at"]).alias("earned_at"), paid.alias("completed_at")))
    earned, done = F.col("earned_at"), F.col("completed_at")
    status = (F.when(earned <= done, "paid").when(done.isNotNull(), "unearned").when(earned.isNotNull(), "unpaid").otherwise("open"))
    received = parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt").where(F.col("event") == "offer received")
    return received.select("row_id", "person", "time", any_offer_key().alias("offer_id")).join(judged, ["person", "offer_id", "time"]).select(
        "row_id", "person", "offer_id", "time", "spend", "earned_at", "completed_at", status.alias("status"))


def spend_after_completion_from(transcript: DataFrame) -> DataFrame:
    """Per offer, what customers spent in the week before receiving it and in the week after completing it.

    Completions whose weeks reach outside the campaign are left out, since
    part of their spend is unknown.
    """
    done = parsed_events(transcript, "person", "event", "time", "offer_key", "offer_key_alt").where(F.col("event") == "offer completed")
    done = (done.select("person", any_offer_key().alias("offer_id"), F.col("time").alias("hour")).dropna()
            .groupBy("person", "offer_id", "hour").agg(F.count(F.lit(1)).alias("n")))
    received = offer_hours(transcript, "offer received", any_offer_key())
    got, hour = F.col("received"), F.col("hour")
    whole = done.join(received, "person").withColumn("received", _last_before("hours", "offer_id", "hour")).where(
        (got - WEEK >= FIRST_HOUR) & (hour + WEEK <= LAST_HOUR))
    sums = whole.join(hourly_spend(transcript), "person", "left").groupBy("offer_id").agg(
        F.sum("n").alias("completions"), F.sum(F.col("n") * spent(got - WEEK, got - 1)).alias("before"),
        F.sum(F.col("n") * spent(hour + 1, hour + WEEK)).alias("after"))
    return sums.select("offer_id", "completions", (F.col("before") / 100).alias("spend_before"), (F.col("after") / 100).alias("spend_after"),
                       F.when(F.col("before") != 0, F.col("after") / F.col("before")).alias("ratio"))


def attribute_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_purchases_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def audit_rewards(spark: SparkSession, folder: str) -> DataFrame:
    return audit_rewards_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def spend_after_completion(spark: SparkSession, folder: str) -> DataFrame:
    return spend_after_completion_from(read_table(spark, folder, "transcript"))


# Equivalent SQL (DuckDB), used by the tests to check each job, over views ``transcript`` and ``portfolio``.

ATTRIBUTE_PURCHASES_SQL = "WITH " + EVENTS_CTE + """,
views AS (
  SELECT v.person, v.offer_key AS offer_id, v.time AS hour, max(r.time) + 24 * any_value(p.duration) AS until
  FROM ev v JOIN portfolio p ON p.id = v.offer_key
  JOIN ev r ON r.event = 'offer received' AND r.person = v.person AND r.offer_key = v.offer_key AND r.time <= v.time
  WHERE v.event = 'offer viewed' GROUP BY ALL)
SELECT t.row_id, t.person, t.time, t.amount, v.offer_id, v.hour AS viewed_at
FROM ev t LEFT JOIN views v ON v.person = t.person AND t.time BETWEEN v.hour AND v.until
WHERE t.event = 'transaction'
QUALIFY row_number() OVER (PARTITION BY t.row_id ORDER BY v.hour DESC NULLS LAST, v.offer_id) = 1"""

AUDIT_REWARDS_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT *, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev WHERE person IS NOT NULL AND time IS NOT NULL),
spans AS (SELECT e.row_id, e.person, e.offer_id, e.time, e.time + 24 * p.duration AS until, p.difficulty
          FROM e JOIN portfolio p ON p.id = e.offer_id WHERE e.event = 'offer received' AND p.offer_type <> 'informational'),
bought AS (
  SELECT s.row_id, t.time, s.difficulty,
         sum(CAST(t.amount AS DECIMAL(18,2))) OVER (PARTITION BY s.row_id ORDER BY t.time) AS so_far
  FROM spans s JOIN e t ON t.event = 'transaction' AND t.person = s.person AND t.time BETWEEN s.time AND s.until),
earned AS (SELECT row_id, max(so_far) AS spend, min(CASE WHEN so_far >= difficulty THEN time END) AS at FROM bought GROUP BY row_id),
done AS (SELECT s.row_id, min(c.time) AS at FROM spans s JOIN e c ON c.event = 'offer completed' AND c.person = s.person
         AND c.offer_id = s.offer_id AND c.time BETWEEN s.time AND s.until GROUP BY s.row_id),
j AS (SELECT s.row_id, s.person, s.offer_id, s.time, CAST(COALESCE(b.spend, 0) AS DOUBLE) AS spend,
             CASE WHEN s.difficulty = 0 THEN s.time ELSE b.at END AS earned_at, d.at AS completed_at
      FROM spans s LEFT JOIN earned b USING (row_id) LEFT JOIN done d USING (row_id))
SELECT *, CASE WHEN earned_at <= completed_at THEN 'paid' WHEN completed_at IS NOT NULL THEN 'unearned'
               WHEN earned_at IS NOT NULL THEN 'unpaid' ELSE 'open' END AS status FROM j"""

SPEND_AFTER_COMPLETION_SQL = "WITH " + EVENTS_CTE + """,
e AS (SELECT *, COALESCE(offer_key, offer_key_alt) AS offer_id FROM ev WHERE person IS NOT NULL AND time IS NOT NULL),
done AS (SELECT c.row_id, c.person, c.offer_id, c.time AS c, max(r.time) AS r
         FROM e c JOIN e r ON r.event = 'offer received' AND r.person = c.person AND r.offer_id = c.offer_id AND r.time <= c.time
         WHERE c.event = 'offer completed' GROUP BY ALL HAVING max(r.time) >= 168 AND c.time <= 551),
per AS (SELECT d.row_id, d.offer_id,
               COALESCE(sum(CASE WHEN t.time >= d.r - 168 AND t.time < d.r THEN CAST(t.amount AS DECIMAL(18,2)) END), 0) AS b,
               COALESCE(sum(CASE WHEN t.time > d.c AND t.time <= d.c + 168 THEN CAST(t.amount AS DECIMAL(18,2)) END), 0) AS a
        FROM done d LEFT JOIN e t ON t.event = 'transaction' AND t.person = d.person GROUP BY ALL)
SELECT offer_id, count(*) AS completions, CAST(sum(b) AS DOUBLE) AS spend_before, CAST(sum(a) AS DOUBLE) AS spend_after,
       CASE WHEN sum(b) <> 0 THEN CAST(sum(a) AS DOUBLE) / CAST(sum(b) AS DOUBLE) END AS ratio
FROM per GROUP BY offer_id"""
