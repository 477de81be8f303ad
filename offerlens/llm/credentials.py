"""Secrets in texts: fixed patterns, and values that only their owner seems to have.

Every value that could be a secret is hashed and counted over the whole table:
in how many repositories it stands, and how many owners those have. An example
that was copied from a manual shows up everywhere; a live credential doesn't.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import documents, saved, slices

KINDS = ("assign", "access", "hex", "live")
# Fixed patterns: the kind, the group that holds the value, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
NAMES = (b"passw", b"secret", b"token", b"api")  # every match of the first pattern holds one of these
LONG_RUN = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
LONG_BYTES = re.compile(LONG_RUN.pattern.encode())

SCAN = pa.struct([
    ("base", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
    ("values", pa.list_(pa.struct([("hash", pa.binary()), ("start", pa.int64()), ("end", pa.int64())])))])
SCAN_TYPE = ("struct<base:array<struct<start:long,kind:int,end:long>>,"
             "values:array<struct<hash:binary,start:long,end:long>>>")


def opaque(run: str) -> bool:
    """Whether a long run of characters looks drawn at random: varied, with letters and at least one digit in eight."""
    digits = sum(c.isdigit() for c in run)
    return 8 * digits >= len(run) > digits and len(set(run)) >= 10


def scan(data: bytes) -> dict[str, list]:
    """Spans of the fixed patterns in a text, and the hashed values that could be secrets."""
    named = any(name in data.lower() for name in NAMES)
    if not named and not LONG_BYTES.search(data):
        return {"base": [], "values": []}
    text, base, values = data.decode(), [], set()
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text) if named or kind else ():
            if len(match[group]) >= least:
                base.append({"start": match.start(), "kind": kind, "end": match.end()})
                values.add(match.span(group))
    values.update(match.span() for match in LONG_RUN.finditer(text) if opaque(match[0]))
    return {"base": sorted(base, key=lambda x: (x["start"], x["kind"])),
            "values": [{"hash": blake2b(text[a:b].encode(), digest_size=16).digest(), "start": a, "end": b} for a, b in sorted(values)]}


def ownership(values: DataFrame) -> DataFrame:
    """How many repositories and owners have each hash of ``values`` (hash, owner, repository): hash, repositories, owners."""
    return (values.select("hash", "owner", "repository").distinct()
            .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))


def find_credentials(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str = "source", repository: str = "doc_id",
                     max_owners: int = 2, max_repositories: int = 20) -> DataFrame:
    """Secrets of every whole text: ``id``, ``base`` and ``live``, one row per row of ``df``.

    ``base`` holds the spans of the fixed patterns, in order: an assignment to
    a name such as "password", an access key, or a long hexadecimal number.
    ``live`` holds the spans of values, whether found by a pattern or because
    they look random, that no more than ``max_owners`` owners have in no more
    than ``max_repositories`` repositories. Where texts aren't grouped in
    repositories, each counts as one. Positions are code points; ends are
    exclusive. Null texts are empty; nulls among owners count as one owner, and
    so do nulls among repositories. Repeated rows count once and get a result
    each; other columns are left out; an empty table gives no rows.
    """
    @F.arrow_udf(SCAN_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text) for part in slices(texts) for text in part], SCAN)

    rows = saved(df.select(F.col(id_col).alias("id"), F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                           scanned(text_col).alias("scan"))
                 .select("id", "owner", "repository", "scan.*", F.monotonically_increasing_id().alias("row")))
    values = rows.select("row", "owner", "repository", F.inline("values"))
    few = ownership(values).where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    live = (values.join(few, "hash").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end", "owners", "repositories"))).alias("live")))
    none = F.array().cast("array<struct<start:long,end:long,owners:long,repositories:long>>")
    without = rows.where(F.size("values") == 0).select("id", "base", none.alias("live"))
    return without.union(rows.where(F.size("values") > 0).join(live, "row", "left").select("id", "base", F.coalesce("live", none)))


def spans_text(spans: Column) -> Column:
    """Spans (start, kind, end) as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def credential_digests(found: DataFrame) -> DataFrame:
    """Counts of each fixed pattern, a digest of their spans, and all spans as text."""
    live = F.transform("live", lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index("live")).alias("kind"), x["end"].alias("end")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, KINDS[:3]), F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.sort_array(F.concat("base", live))).alias("spans"))


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; its source is the owner."""
    return credential_digests(find_credentials(documents(spark, folder)))
