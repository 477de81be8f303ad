"""Response to offer messages by customer, offer and channel, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import coerce_numeric
from offerlens.operators.joins import bounded_broadcast
from offerlens.plans.analytics import AGE_SQL
from offerlens.plans.channels import CREDIT_CHANNELS_SQL, credit_channels_from
from offerlens.plans.events import any_offer_key, parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.session import output_dir
from offerlens.sources.tables import read_tables

BY = ["gender", "age_band", "offer_type", "channel"]
COUNTS = ["sent", "opened", "completions"]


def response_subtotals_from(deliveries: DataFrame, credited: DataFrame, transcript: DataFrame, profile: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Messages sent and opened, and the completions they earned, for every combination of ``BY``.

    ``split_by`` names the columns that a row is split by; the others are null
    there, as are unknown values. The grand total is split by nothing. A
    customer registered twice counts by the first record. ``credited`` holds
    each completion with the message it is credited to. Messages are summed up
    per customer before they meet profiles, and subtotals come from the sums.
    """
    received = (parsed_events(transcript, "person", "event", "offer_key", "offer_key_alt").where("event = 'offer received'")
                .select(F.col("row_id").alias("receipt_id"), "person", any_offer_key().alias("offer_id")))
    messages = deliveries.select("message_id", "receipt_id", F.lower(F.trim("channel")).alias("channel"), "opened_at").distinct()
    earned = credited.where("message_id is not null").groupBy("message_id").agg(F.count(F.lit(1)).alias("completions"))
    sent = (messages.join(received, "receipt_id").join(earned, "message_id", "left").groupBy("person", "offer_id", "channel")
            .agg(F.count(F.lit(1)).alias("sent"), F.count("opened_at").alias("opened"), F.coalesce(F.sum("completions"), F.lit(0)).alias("completions")))
    age = coerce_numeric("age")
    people = (profile.groupBy(F.col("id").alias("person")).agg(F.min_by(F.struct("gender", "age"), "row_id").alias("first")).select("person", "first.*")
              .select("person", F.upper(F.trim("gender")).alias("gender"), F.when(age.between(18, 100), F.floor(age / 10) * 10).cast("int").alias("age_band")))
    types = bounded_broadcast(portfolio.select(F.col("id").alias("offer_id"), "offer_type"))
    cells = sent.join(people, "person", "left").join(types, "offer_id", "left").groupBy(*BY).agg(*[F.sum(c).alias(c) for c in COUNTS])
    split_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in BY])
    return (cells.cube(*BY).agg(split_by.alias("split_by"), *[F.sum(c).alias(c) for c in COUNTS])
            .select("split_by", *BY, *COUNTS, (F.col("opened") / F.col("sent")).alias("opened_share"),
                    (F.col("completions") / F.col("sent")).alias("completions_per_message")))


def response_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    deliveries, transcript, profile, portfolio = read_tables(spark, folder, "deliveries", "transcript", "profile", "portfolio")
    credited = credit_channels_from(deliveries, transcript, output_dir(spark, "channel-credit"))
    return response_subtotals_from(deliveries, credited, transcript, profile, portfolio)


# Equivalent SQL (DuckDB), used by the tests to check the job.
RESPONSE_SUBTOTALS_SQL = f"WITH {EVENTS_CTE}, credited AS ({CREDIT_CHANNELS_SQL})" + f""",
earned AS (SELECT message_id, count(*) AS completions FROM credited WHERE message_id IS NOT NULL GROUP BY 1),
people AS (SELECT id, upper(trim(gender)) AS gender,
                  CASE WHEN {AGE_SQL} BETWEEN 18 AND 100 THEN CAST(floor({AGE_SQL} / 10) * 10 AS INTEGER) END AS age_band
           FROM profile QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1),
m AS (SELECT DISTINCT message_id, receipt_id, lower(trim(channel)) AS channel, opened_at FROM deliveries),
r AS (SELECT p.gender, p.age_band, o.offer_type, m.channel, m.opened_at, COALESCE(completions, 0) AS completions
      FROM m JOIN ev ON ev.row_id = m.receipt_id AND ev.event = 'offer received' LEFT JOIN earned USING (message_id)
      LEFT JOIN people p ON p.id = ev.person LEFT JOIN portfolio o ON o.id = COALESCE(ev.offer_key, ev.offer_key_alt))
SELECT concat_ws(',', {", ".join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in BY)}) AS split_by, {", ".join(BY)},
       count(*) AS sent, count(opened_at) AS opened, CAST(sum(completions) AS BIGINT) AS completions,
       count(opened_at) / count(*) AS opened_share, sum(completions) / count(*) AS completions_per_message
FROM r GROUP BY CUBE ({", ".join(BY)})"""
