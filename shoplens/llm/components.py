"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_and_read

#: A node's links are joined in so many parts, as one node may have most of them.
SALTS = 16


def smallest_reachable(links: DataFrame) -> DataFrame:
    """From links (a, b) between numbers: node and the smallest number it is connected to.

    Only nodes with a smaller one in reach are returned. Each round points
    every node's neighbours at the smallest of them, first the larger ones,
    then the smaller ones, until nothing changes; the number of links never
    grows and the number of rounds grows with the logarithm of the longest path.
    Null ends are ignored, as are links of a node to itself.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    state = write_and_read(links.filter("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    now, before = _mark(state), None
    while now[0] and now != before:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point(both, F.when(F.col("b") > F.col("a"), F.col("b"))).distinct()
        state = write_and_read(_point(larger, F.col("b"), F.col("a")).distinct(), "links")
        now, before = _mark(state), now
    return state.select(F.col("a").alias("node"), F.col("b").alias("smallest"))


def _mark(links: DataFrame) -> tuple:
    """A few numbers that tell one set of links from another."""
    pair = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(pair), F.sum(pair.cast("decimal(20,0)"))).first())


def _point(links: DataFrame, *ends: Column) -> DataFrame:
    """Link the given ends of every link to the smallest number among its a and a's neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    met = links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(smallest, ["a", "salt"])
    return met.select(F.explode(F.array(*ends)).alias("a"), F.col("m").alias("b")).filter("a > b")
