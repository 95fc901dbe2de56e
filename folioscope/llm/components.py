"""Connected components of a graph of any size, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.storage import written


def _point_to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows ``u, v`` with ``m``, the smallest ``v`` of each ``u``."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node with an edge.

    ``edges`` holds ``a`` and ``b``.  Each round links every node's larger neighbours, then its
    smaller ones, to its smallest neighbour, until every node points at its root.  Only minima are
    gathered for a node, never its neighbours, so a node may have any number of them.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = written(edges, "edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _point_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        small = _point_to_smallest(large.distinct())
        small = small.select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = written(small.select("e.*").filter("u <> v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
