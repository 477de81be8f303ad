"""Exact deduplication with counting quotient filters.

Every partition counts its texts' 64-bit fingerprints in a counting quotient
filter. The filters are merged block by block, which loses nothing, and only
texts whose fingerprint was counted more than once are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import documents, without_copies


class CountingQuotientFilter:
    """Exact multiset of 64-bit fingerprints, kept as one sorted run per quotient.

    The leading ``quotient_bits`` of a fingerprint name its run; the run holds
    the remainders in order, each once, with its count.
    """

    def __init__(self, quotient_bits: int):
        self.shift = np.uint64(64 - quotient_bits)
        self.hashes = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Merge fingerprints (with counts, else one each) into the sorted runs."""
        counts = np.ones(len(hashes), np.int64) if counts is None else counts
        keys, where = np.unique(np.concatenate([self.hashes, hashes]), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, where, np.concatenate([self.counts, counts]))
        self.hashes, self.counts = keys, total

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each occupied quotient with its sorted remainders and their counts."""
        quotients = self.hashes >> self.shift
        remainders = self.hashes & ((np.uint64(1) << self.shift) - np.uint64(1))
        cuts = np.flatnonzero(np.diff(quotients)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(quotients)]):
            if stop > start:
                yield int(quotients[start]), remainders[start:stop], self.counts[start:stop]


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """The values of the one long column ``fingerprint`` that occur more than once.

    Each partition builds its own filter and sends one row per occupied
    quotient; rows of a quotient meet in one group, whose size falls as
    ``quotient_bits`` grows (default: eight quotients per shuffle partition).
    However often a value repeats, a partition sends it once.
    """
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = quotient_bits or max(4, (8 * partitions - 1).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CountingQuotientFilter(bits)
        for batch in batches:
            own.add(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        rows = [(q, r.tobytes(), c.tobytes()) for q, r, c in own.runs()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.binary()),
             pa.array([x[2] for x in rows], pa.binary())], ["quotient", "remainders", "counts"])

    def merge(group: pa.Table) -> pa.Table:
        own = CountingQuotientFilter(bits)
        high = np.uint64(group.column("quotient")[0].as_py()) << own.shift
        own.add(np.frombuffer(b"".join(group.column("remainders").to_pylist()), np.uint64) | high,
                np.frombuffer(b"".join(group.column("counts").to_pylist()), np.int64))
        return pa.table({"fingerprint": own.hashes[own.counts > 1].view(np.int64)})

    runs = fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its group of identical texts and whether it stays.

    Returns ``id``, ``keep_id`` (the largest id of the group, the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when
    all bytes are; a null text equals an empty one. Rows that repeat both id
    and text are marked alike; a null id stays only if its whole group has
    none. An empty table gives no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    repeated = repeated_fingerprints(rows.select("fingerprint"))
    # Grouping by the text itself is the byte check. Copies meet map-side, so a
    # text shared by a third of all rows crosses the shuffle once per task.
    groups = (rows.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (rows.select("id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
            .join(groups, ["fingerprint", "text_sha256"], "left")
            .select("id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.when(F.col("group_size").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each group of identical texts, that of the largest id; all columns stay.

    Exactly one row stays, also if rows of a group share an id or have none.
    """
    def decide(rows: DataFrame) -> DataFrame:
        keyed = rows.select(F.struct(F.col(id_col).alias("id"), "_mark").alias("key"), F.col(text_col).alias("text"))
        return exact_copies(keyed, "key", "text").where("not kept").select("id._mark")

    return without_copies(df, decide)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document, dropped ones included."""
    return exact_copies(documents(spark, folder)).withColumnRenamed("id", "doc_id")
