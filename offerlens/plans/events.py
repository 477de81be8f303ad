"""The event log as typed, deduplicated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.scalar import parse_payload


EVENT_COLUMNS = ("row_id", "person", "event", "time", "offer_key", "offer_key_alt", "amount", "reward")


def typed_events(transcript: DataFrame, strict: bool = True) -> DataFrame:
    """The log's rows as they come, repeats included, with the payload parsed."""
    p = parse_payload("value", strict=strict)
    return transcript.select("row_id", "person", "event", "time", p.alias("p")).select(
        "row_id", "person", "event", "time",
        F.col("p.`offer id`").alias("offer_key"), F.col("p.offer_id").alias("offer_key_alt"),
        F.col("p.amount").alias("amount"), F.col("p.reward").alias("reward"))


def parsed_events(transcript: DataFrame, *columns: str, strict: bool = True) -> DataFrame:
    """One row per distinct row_id with the payload parsed.

    Columns: row_id and the requested ``columns`` among person, event, time,
    offer_key (payload key 'offer id'), offer_key_alt (key 'offer_id'),
    amount and reward (all of them when none are named). Only the requested
    columns are carried through the deduplication. The payload is parsed
    before deduplication, so the shuffle carries only narrow typed columns and
    never the free-text notes. Rows equal in row_id are copies of each other,
    so removing identical rows keeps exactly one per row_id; as a plain
    distinct it plans as a hash aggregate that drops copies map-side, where
    a keyed first-value deduplication would sort every partition.
    """
    wanted = ["row_id"] + [c for c in (columns or EVENT_COLUMNS) if c != "row_id"]
    return typed_events(transcript, strict).select(*wanted).distinct()


def any_offer_key() -> Column:
    """The offer id under 'offer id', else under 'offer_id'."""
    return F.coalesce(F.col("offer_key"), F.col("offer_key_alt"))


def is_event(name: str, col: str = "event") -> Column:
    """Exact event-name match as a 0/1 long."""
    return (F.col(col) == F.lit(name)).cast("long")


def cents(c: Column) -> Column:
    """An amount as exact cents, for sums that must be exact to the cent."""
    return c.cast("decimal(18,2)")
