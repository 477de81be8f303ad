"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.text import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang every node's neighbours (larger ones, or smaller ones and itself) on its smallest one."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = down.union(down.select("v", "u")) if large else down
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = pairs.join(least, "u")
    if large:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns a, b): node, root (its smallest node).

    Each step costs two narrow joins over the remaining edges; the number of
    steps grows with the logarithm of the longest chain. Every step is written
    to the checkpoint folder, and only two numbers per step reach the driver.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or tuple(state) == before:
            break
        before = tuple(state)
        edges = saved(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
