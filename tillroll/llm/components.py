"""Connected components of a graph too large for one machine.

Alternating large-star and small-star steps move every edge towards the smallest id of its
component. Both steps use one aggregated minimum per vertex and one join, so a vertex with very
many neighbours is combined before the shuffle and its edges can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import settled


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each vertex's larger (or else smaller) neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else both.where("b < a")
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    rest = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return own.unionByName(rest).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links to one row (member, root) per linked vertex but the roots themselves,
    where ``root`` is the smallest id of the component. Self-links and nulls are ignored."""
    edges = edges.select("a", "b").where("a != b").distinct()
    before = None
    while True:
        edges = settled(_star(_star(edges, larger=True), larger=False), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = state
