"""Mixing sources to target weights, with DataFrame functions only.

Every source is permuted and cut into disjoint blocks. How often each block is
used follows from the source's target. A splitting tree then hands the blocks
to output shards: each node ranks its blocks at random and gives half to either
side, so the sources' quotas in a shard are a multivariate hypergeometric draw
and add up exactly. Within a shard, documents are shuffled locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.text import content_hash, documents, saved, word_count

SEED = 7
BLOCKS_PER_SHARD = 16


def _order(*columns: Column | str) -> Column:
    """A repeatable random number from columns; their values alone decide it."""
    return F.xxhash64(F.lit(SEED), *columns)


def targets(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    Targets share the total size by weight, but stop at ``cap`` times their
    source's size; what is left over is shared again among the others by
    weight until no target is above. In the order of size to weight, a source
    is capped exactly if an equal share of what is left for it and all later
    ones would exceed its cap.
    """
    ranked = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = ranked.rowsBetween(Window.unboundedPreceding, -1)
    later = ranked.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap * F.col("source_size")).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    # The first source that isn't capped gives the common level; later ones reckon with caps that don't bind.
    level = F.max(F.when(F.col("share") * F.col("weight") <= cap * F.col("source_size"), F.col("share"))).over(everything)
    return (sources.withColumn("share", share).withColumn("level", level)
            .withColumn("target", F.least(cap * F.col("source_size"),
                                          F.coalesce(F.col("level") * F.col("weight"), cap * F.col("source_size"))).cast("double"))
            .drop("share", "level"))


def split_blocks(slots: DataFrame, levels: int) -> DataFrame:
    """``slots`` with ``shard``: a tree of ``levels`` random halvings, each by exact count.

    There are a few slots per shard, however large the data, so ranking them is small.
    """
    names = slots.columns
    slots = slots.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        ranked = node.orderBy(_order(F.lit(level), *names), *names)
        right = 2 * F.row_number().over(ranked) > F.count(F.lit(1)).over(node) + F.pmod("shard", F.lit(2))
        slots = slots.withColumn("shard", 2 * F.col("shard") + right.cast("int"))
    return slots


def mix_plan(df: DataFrame, weights: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
             cap: float = 3.0, shards: int | None = None) -> DataFrame:
    """How the mix uses each row of ``df``.

    ``weights`` gives each source's weight (columns source, weight). Returns
    ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``shards``,
    the output shard of each copy that the mix takes of the row (none: an
    empty array). A source is used whole as often as its target allows, then
    once more up to the remainder, in permuted order; the last row is taken if
    more than half of it fits. So a source misses its target by half a row at
    most, and no row is taken more than ``cap`` times, rounded up. A null
    source is a source of its own; null sizes count as 0; rows of a source of
    size 0 or without a weight aren't taken. Rows that repeat id and size are
    rows of their own. The same table always gives the same plan.
    """
    rows = saved(_measured(df, F.col(id_col), source_col, size))
    return _dealt(rows, rows, weights, cap, shards).select("id", "source", "size", "source_size", "target", "shards")


def _measured(df: DataFrame, key: Column, source_col: str, size: Column, *others: Column) -> DataFrame:
    return df.select(key.alias("id"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), *others)


def _small(df: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def _dealt(known: DataFrame, rows: DataFrame, weights: DataFrame, cap: float, shards: int | None) -> DataFrame:
    """``rows`` (id, source, size and others) with their ``shards``, by quotas from ``known``, the same rows without others.

    The rows themselves are ranked, so each gets a decision of its own whatever its id.
    """
    spark = rows.sparkSession
    levels = max(1, ((shards or int(spark.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length())
    sums = known.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sums.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    blocks = F.ceil(F.lit(BLOCKS_PER_SHARD * 2**levels) * F.col("source_size") / F.sum("source_size").over(Window.partitionBy()))
    sources = saved(targets(weighted, cap).withColumn("blocks", F.greatest(blocks, F.lit(1)).cast("int"))
                    .withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int"))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    sources = _small(sources, 10_000)

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")), "left")
                .select("r.*", "s.source_size", "s.target", "s.whole", "s.rest",
                        F.coalesce(F.pmod(_order("r.id"), F.col("s.blocks")), F.lit(0)).alias("block")))

    sizes = placed(known).groupBy("source", "block", "whole", "rest").agg(F.sum("size").alias("block_size"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("start", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    slots = (sizes.where("whole is not null")
             .select("source", "block", F.explode(F.sequence(F.lit(0), F.col("whole"))).alias("copy"), "whole", "start", "rest")
             .where("copy < whole or start < rest").select("source", "block", "copy"))
    shared = (split_blocks(slots, levels).groupBy("source", "block")
              .agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).getField("shard").alias("shards")))
    plan = saved(sizes.alias("b").join(shared.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")) & (F.col("b.block") == F.col("t.block")), "left")
                 .select("b.source", "b.block", "b.start", "t.shards"))
    inside = Window.partitionBy("source", "block").orderBy(_order(F.lit("row"), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.col("run") - F.col("size") / 2
    copies = F.col("whole") + F.when(middle < F.col("rest"), 1).otherwise(0)
    none = F.array().cast("array<int>")
    return (placed(rows).withColumn("run", F.sum("size").over(inside)).alias("p")
            .join(_small(plan, 100_000).alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("p.block") == F.col("b.block")))
            .select("p.*", "b.start", "b.shards")
            .withColumn("shards", F.coalesce(F.slice("shards", F.lit(1), copies), none)))


def repeating_weights(df: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """A weight for each source, handed out in turn by the sources' code points, null last."""
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(w) for w in weights])
    return (df.select(F.col(source_col).alias("source")).distinct()
            .withColumn("weight", F.get(cycle, (F.row_number().over(ranked) - 1) % len(weights))))


def mixed(df: DataFrame, weights: DataFrame, size: Column, source_col: str = "source", cap: float = 3.0, shards: int | None = None) -> DataFrame:
    """The mix itself: each row of ``df`` as often as its source's target asks for, shard by shard in random order.

    All columns stay. Rows are drawn by their whole content, so those that
    share an id or have none are taken like any others. Quotas are those of
    ``mix_plan``.
    """
    rows = _measured(df, content_hash(df), source_col, size, F.struct(*df.columns).alias("row"))
    dealt = _dealt(saved(rows.drop("row")), rows, weights, cap, shards)
    out = dealt.select("row", "id", "run", F.posexplode("shards").alias("_copy", "_shard"))
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (out.repartition(max(count, 1), "_shard").sortWithinPartitions("_shard", _order(F.lit("out"), "id", "run", "_copy"))
            .select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = documents(spark, folder)
    plan = mix_plan(docs, repeating_weights(docs), word_count(F.col("text")))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).cast("long").alias("taken"))
