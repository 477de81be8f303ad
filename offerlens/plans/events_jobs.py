"""Event-level jobs: parsed payloads and events joined to offers and to profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.joins import join_offers, join_profiles
from offerlens.plans.events import any_offer_key, parsed_events
from offerlens.plans.offers import EVENTS_CTE
from offerlens.sources.tables import read_table


def parse_event_payload_from(transcript: DataFrame) -> DataFrame:
    """Offer id (either key spelling), amount and reward from each distinct event's payload."""
    ev = parsed_events(transcript, "offer_key", "offer_key_alt", "amount", "reward")
    return ev.select("row_id", any_offer_key().alias("offer_id"), "amount", "reward")


def join_events_offers_from(transcript: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Distinct events with the attributes of the offer under the payload key 'offer id'."""
    ev = parsed_events(transcript, "person", "event", "time", "offer_key").withColumnRenamed("offer_key", "offer_id")
    offers = portfolio.select("id", "reward", "difficulty", "duration", "offer_type")
    return join_offers(ev, offers, "offer_id", "id").select(
        "row_id", "person", "event", "time", "offer_id", "reward", "difficulty", "duration", "offer_type")


def join_events_profiles_from(transcript: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct events paired with every profile record of their person (raw profile columns)."""
    ev = parsed_events(transcript, "person", "event", "time")
    prof = profile.select("id", F.col("row_id").alias("profile_row_id"), "gender", "age", "became_member_on",
                          "income")
    return join_profiles(ev, prof, detect_on=transcript).select("row_id", "person", "event", "time", "profile_row_id", "gender", "age",
                                          "became_member_on", "income")


def parse_event_payload(spark: SparkSession, folder: str) -> DataFrame:
    return parse_event_payload_from(read_table(spark, folder, "transcript"))


def join_events_offers(spark: SparkSession, folder: str) -> DataFrame:
    return join_events_offers_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "portfolio"))


def join_events_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return join_events_profiles_from(read_table(spark, folder, "transcript"), read_table(spark, folder, "profile"))


# Equivalent SQL (DuckDB), used by the tests to check each job, over views ``transcript``, ``portfolio`` and ``profile``.

PARSE_EVENT_PAYLOAD_SQL = "WITH " + EVENTS_CTE + """
SELECT row_id, COALESCE(offer_key, offer_key_alt) AS offer_id, amount, reward FROM ev"""

JOIN_EVENTS_OFFERS_SQL = "WITH " + EVENTS_CTE + """
SELECT ev.row_id, ev.person, ev.event, ev.time, ev.offer_key AS offer_id, p.reward, p.difficulty, p.duration,
       p.offer_type
FROM ev LEFT JOIN portfolio p ON p.id = ev.offer_key"""

JOIN_EVENTS_PROFILES_SQL = "WITH " + EVENTS_CTE + """
SELECT ev.row_id, ev.person, ev.event, ev.time, p.row_id AS profile_row_id, p.gender, p.age, p.became_member_on,
       p.income
FROM ev LEFT JOIN profile p ON p.id = ev.person"""
