"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.storage import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns a and b): (node, component).

    A component is named by its smallest node. Alternates two steps until nothing changes: every
    node's larger neighbours move to its smallest neighbour, then its smaller ones do. A node
    with very many neighbours is only ever seen through its minimum, which combines before the
    shuffle. Self-loops and repeated edges are fine; an empty table gives no nodes.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    now = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    before, signature = None, _signature(now)
    while signature != before:
        both = now.union(now.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        moved = large.join(least, F.col("a") == F.col("node")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(moved.union(least.select("node", "m")).distinct(), "edges")
        before, signature = signature, _signature(now)
    roots = now.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("root"))
    return nodes.join(roots, F.col("node") == F.col("of"), "left").select("node", F.coalesce("root", "node").alias("component"))
