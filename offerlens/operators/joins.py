"""Joins: a broadcast guarded by a row-count check, and a join that salts hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap for a small
    table. A larger side is returned unhinted and the planner (with adaptive
    execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, share: float = 0.02, sample_rows: int = 2_000_000,
             seed: int = 67, min_sample_rows: int = 50) -> dict:
    """Keys holding at least ``share`` of the rows, with their estimated shares.

    Estimated from a sample of about ``sample_rows`` rows; the row count that
    sizes it is cheap on a raw Parquet table (footer metadata). At most
    1/share keys can qualify, so the result is bounded. Detection only
    chooses the plan; join results do not depend on it.
    """
    total_rows = df.count()
    fraction = min(1.0, sample_rows / max(total_rows, 1))
    sample = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total < min_sample_rows:
        return {}
    threshold = max(2, int(total * share))
    limit = int(1 / share) + 1
    rows = counts.where(F.col("n") >= threshold).orderBy(F.desc("n")).limit(limit).collect()
    return {r[0]: r[1] / total for r in rows}


def skew_safe_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                   share: float = 0.02, detect_on: DataFrame | None = None, max_salts: int = 1024) -> DataFrame:
    """Equi-join ``big`` to ``small`` where a few keys of ``big`` may hold much of its data.

    Rows of hot keys get a salt derived from their own content, and the
    (few) ``small`` rows of those keys are repeated once per salt, so a hot
    key is spread over as many shuffle partitions as its share needs while
    the result equals the plain join. ``big`` is read once, in one join.
    Null keys never match. ``detect_on`` is a cheaper frame with the same key
    distribution (such as the raw table before parsing and deduplication) to
    sample for hot keys. Only joins that give no row for unmatched rows of
    ``small`` are possible, since those may be repeated.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"not possible with repeated rows: {how} join")
    hot = hot_keys(detect_on if detect_on is not None else big, big_key, share=share)
    if not hot:
        return big.join(small, big[big_key] == small[small_key], how)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    salts = max(2, min(max_salts, math.ceil(max(hot.values()) * partitions)))
    keys = list(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    left = big.withColumn("_salt", F.when(F.col(big_key).isin(keys), F.pmod(row_hash, F.lit(salts)))
                          .otherwise(F.lit(0)).cast("int"))
    spread = F.when(F.col(small_key).isin(keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    right = small.withColumn("_salt_r", F.explode(spread))
    cond = (left[big_key] == right[small_key]) & (left["_salt"] == right["_salt_r"])
    out = left.join(right, cond, how).drop("_salt")
    return out.drop("_salt_r") if "_salt_r" in out.columns else out


def join_offers(events: DataFrame, offers: DataFrame, event_key: str = "offer_id", offer_key: str = "id") -> DataFrame:
    """Add offer attributes to each event by offer id; unmatched events stay.

    The catalogue is broadcast when its size is within bounds.
    """
    right = offers.withColumnRenamed(offer_key, "_offer_key")
    out = events.join(bounded_broadcast(right), events[event_key] == right["_offer_key"], "left")
    return out.drop("_offer_key")


def join_profiles(events: DataFrame, profiles: DataFrame, person: str = "person", key: str = "id",
                  detect_on: DataFrame | None = None) -> DataFrame:
    """Add customer attributes to each event; every matching profile record gives a row.

    Hot customers are salted and spread over many partitions (see ``skew_safe_join``).
    """
    return skew_safe_join(events, profiles, person, key, "left", detect_on=detect_on).drop(key)


def attach_demographics(rollup: DataFrame, profiles: DataFrame, person: str = "person", key: str = "id",
                        how: str = "left") -> DataFrame:
    """Add profile columns to a per-customer rollup (one row per rollup row and profile record).

    An inner join leaves out customers without a profile record.
    """
    return rollup.join(profiles, rollup[person] == profiles[key], how).drop(key)
