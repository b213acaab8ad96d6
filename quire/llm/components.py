"""Connected groups of links, found by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored


def contract(edges: DataFrame) -> DataFrame:
    """The connected groups of the links (a, b): (code, root) for every linked code.

    Each round replaces every code by its first neighbour in a random order,
    if that comes before it, until no link is left. A chain then shrinks to a
    part of its length in every round, where a fixed order could take off one
    link at a time. An order serves for two rounds, which is what a star of
    links needs to collapse. Neighbours are reduced to a minimum before they
    are shuffled, so a code with very many links costs no task more than others.
    """
    edges = stored(edges)
    roots = edges.select(F.explode(F.array("a", "b")).alias("code")).distinct().withColumn("root", F.col("code"))
    finished = 0
    while not edges.isEmpty():
        seed = F.lit(finished // 2)
        finished += 1

        def ordered(code: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(code, seed).alias("place"), F.col(code).alias("code"))

        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = ways.groupBy("a").agg(F.min(ordered("b")).alias("first")).where(F.col("first") < ordered("a"))
        step = stored(step.select(F.col("a").alias("old"), F.col("first.code").alias("new")))
        for side in ("a", "b"):
            moved = edges.join(step, edges[side] == step["old"], "left")
            edges = moved.withColumn(side, F.coalesce("new", side)).drop("old", "new")
        edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges = stored(edges)
        moved = roots.join(step, roots["root"] == step["old"], "left")
        roots = stored(moved.select("code", F.coalesce("new", "root").alias("root")))
    return roots
