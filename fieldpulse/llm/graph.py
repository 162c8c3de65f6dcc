"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldpulse.llm.common import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest of a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("a", "_m").alias("least"))
    return edges.join(least, F.col("a") == F.col("_a")).select("a", "b", "least")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); the component is its smallest node.

    Every step links a node's neighbours to the smallest of them, first the larger ones and
    then the smaller ones, until each component is a star. The number of steps grows with the
    logarithm of its size. Each step is written, so a lost executor costs one step at most.
    """
    current = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    while not _only_stars(current):
        both = current.union(current.select("b", "a"))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _with_least(larger)
        current = written(
            smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct(), "edges"
        )
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _only_stars(edges: DataFrame) -> bool:
    """Whether each larger end has one edge and is no smaller end: then all smaller ends are components."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e"))
    counts = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return counts.where("up > 1 or (up = 1 and least = 0)").count() == 0
