"""Near-duplicate detection by SimHash fingerprints and the general pigeonhole principle.

Texts are linked when their 64-bit fingerprints differ in few bits. The bits
are grouped into partitions, each with a threshold of its own: a pair within
the maximum distance must agree on some partition up to its threshold, so
probing those partitions finds every pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.components import connected_components
from offerlens.llm.text import documents, saved, slices, without_copies

BITS = 64
# Fingerprints read to estimate how bits correlate and how many candidates a threshold brings.
# The estimate only steers cost; every setting finds the same pairs.
SAMPLE = 2048
# Buckets up to this size are compared pair by pair; larger ones go through shared neighbours.
PAIRWISE = 64


def simhash(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a UTF-8 text: each bit is the majority of that bit over its shingles' XXH64.

    ASCII letters count as lower case. A text of fewer words than a shingle is
    one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-shingle] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprinted(df: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``df`` with a long column ``fingerprint``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [simhash(x, shingle) for part in slices(texts) for x in part]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return df.withColumn("fingerprint", fingerprint.asNondeterministic()(F.col(text_col)))


def bit_partitions(sample: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` equal groups of bits, each grown from one bit by its most correlated bits."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(axis=0)
    norm = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    tie = np.abs(centred.T @ centred) / np.outer(norm, norm)
    free, masks = list(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(m.bit_count() for m in masks)) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda b: tie[b, group].sum())
            free.remove(nearest)
            group.append(nearest)
        masks.append(sum(1 << b for b in group))
    return masks


def thresholds(sample: np.ndarray, masks: list[int], distance: int, rows: int) -> list[int]:
    """The cheapest thresholds (-1: not probed) whose ``threshold + 1`` add up to ``distance + 1``.

    Cost is the number of probes plus the candidates they are expected to
    meet, extrapolated from pairs of the sample; a dynamic programme over the
    partitions finds the least total.
    """
    other = np.roll(sample, 1 + len(sample) // 3)
    best = {0: (0.0, [])}
    for mask in masks:
        width = mask.bit_count()
        apart = np.bitwise_count((sample ^ other) & np.uint64(mask)) if len(sample) else np.zeros(0)
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                probes = sum(len(list(combinations(range(width), k))) for k in range(t + 1))
                share = max(float(np.mean(apart <= t)) if len(apart) else 0.0, probes / 2.0 ** width) if t >= 0 else 0.0
                total = cost + rows * (probes + share * rows)
                if spent + t + 1 not in after or total < after[spent + t + 1][0]:
                    after[spent + t + 1] = (total, [*chosen, t])
        best = after
    return best[distance + 1][1]


def _flips(mask: int, most: int) -> list[int]:
    """All patterns of up to ``most`` of the mask's bits."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [sum(c) for k in range(most + 1) for c in combinations(bits, k)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def close_fingerprints(prints: DataFrame, distance: int = 2, parts: int | None = None) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    Every pair within the distance ends up connected, directly or through
    others. Buckets of up to ``PAIRWISE`` probes are verified pair by pair. In
    a larger bucket pairs could grow with the square of its size, so its
    members are linked through what they share instead: two fingerprints are
    within ``distance`` bits exactly if some value lies within half of it from
    one and the rest from the other.
    """
    prints = saved(prints.select("fingerprint").distinct())
    rows = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()], np.int64).view(np.uint64)
    masks = bit_partitions(sample, parts or distance + 1)
    probes = [(part, _signed(mask), _signed(flip)) for part, (mask, t) in enumerate(zip(masks, thresholds(sample, masks, distance, rows)))
              for flip in _flips(mask, t)]
    probe = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.lit(m).cast("long").alias("mask"),
                                         F.lit(f).cast("long").alias("flip")) for p, m, f in probes]))
    keyed = (prints.select("fingerprint", probe.alias("p"))
             .select("fingerprint", "p.part", F.col("fingerprint").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key"),
                     (F.col("p.flip") == 0).alias("own")))
    buckets = (keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("size"), F.max("own").alias("held"))
               .where("size > 1 and held"))
    keyed = saved(keyed.join(buckets, ["part", "key"]).select("part", "key", "fingerprint", "own", "size"))
    small = keyed.where(F.col("size") <= PAIRWISE)
    left, right = small.where("own").alias("l"), small.alias("r")
    apart = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint")))
    pairs = (left.join(right, (F.col("l.part") == F.col("r.part")) & (F.col("l.key") == F.col("r.key"))
                       & (F.col("l.fingerprint") != F.col("r.fingerprint")) & (apart <= distance))
             .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")))
    crowded = keyed.where(F.col("size") > PAIRWISE).select("fingerprint").distinct()
    return pairs.union(_shared_neighbours(crowded, distance))


def _shared_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Edges from each fingerprint to the smallest one that shares a value near both."""
    near, far = distance // 2, distance - distance // 2
    everything = (1 << BITS) - 1

    def ball(radius: int) -> DataFrame:
        flips = F.explode(F.array(*[F.lit(_signed(f)).cast("long") for f in _flips(everything, radius)]))
        return prints.select("fingerprint", flips.alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))

    least = ball(near).groupBy("value").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n"))
    if near == far:
        least = least.where("n > 1")
    return ball(far).join(least, "value").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``df``: ``id``, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints at most ``distance`` bits apart. Null and empty texts share
    fingerprint zero and are linked like any others. Rows without an id take
    part in links; a component of only such rows has a null ``component_id``.
    An empty table gives no rows, and other columns are ignored.
    """
    prints = saved(fingerprinted(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle)
                   .select("id", "fingerprint"))
    roots = connected_components(close_fingerprints(prints, distance))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    rooted = (least.join(roots, least.fingerprint == roots.node, "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``df`` with one row of each component, that of the smallest id; all columns stay.

    Exactly one row stays, also if rows of a component share an id or have
    none. One without an id stays only if the whole component has none.
    """
    def decide(rows: DataFrame) -> DataFrame:
        key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), "_mark")
        keyed = rows.select(key.alias("key"), F.col(text_col).alias("text"))
        return near_copies(keyed, "key", "text", shingle, distance).where("id != component_id").select("id._mark")

    return without_copies(df, decide)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    return near_copies(documents(spark, folder), shingle=3, distance=2).withColumnRenamed("id", "doc_id")
