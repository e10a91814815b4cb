"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage


def _towards_least(links: DataFrame, only_larger: bool) -> DataFrame:
    """Tie the neighbours of every node ``u`` (or only those larger than it) to the least node
    among ``u`` and its neighbours. ``links`` holds (u, v)."""
    least = cut_lineage(links.groupBy("u").agg(F.least("u", F.min("v")).alias("least")))
    moved = join_small(links, least, ["u"])
    moved = moved.filter("v > u") if only_larger else moved.unionByName(least.select("u", F.col("u").alias("v"), "least"))
    return moved.filter("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns a, b) that isn't the least of its component, the least
    node: columns ``node``, ``component``.

    Alternates two steps that keep the components and shorten the paths, until every node points
    at the least node of its component. Least neighbours are found by partial aggregates and joined with hot
    nodes salted, so a node with very many neighbours is spread over tasks. Every step is written to the checkpoint folder. Loops
    and repeated edges have no effect; rows with a null end are ignored."""
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ordered, before = cut_lineage(ordered), None
    while True:
        state = ordered.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum("v")).first()
        if state == before or not state[0]:
            return ordered.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = ordered.unionByName(ordered.select(F.col("v").alias("u"), F.col("u").alias("v")))
        ordered = cut_lineage(_towards_least(_towards_least(both, True), False))
