"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _to_least(ends: DataFrame) -> DataFrame:
    """Each row (u, v) with the least v of its u. The minimum is combined before the
    shuffle, and the join splits a hot u, so no task holds all neighbours of one node."""
    least = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return ends.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``edges`` (integer columns ``a``, ``b``).

    Returns ``node`` and ``component``, the smallest node reachable. Loops, repeated and
    reversed edges are allowed; rows with a null end are ignored; no edges give no rows.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(edges.distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        small = _to_least(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
