"""Interval labels for ordered categories (popularity tiers, energy levels)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered category labels, lowest first.
TIER_LABELS = ("Low", "Medium", "High")
# Popularity tiers: (-1, 33], (33, 66], (66, 100].
POPULARITY_EDGES = (-1.0, 33.0, 66.0, 100.0)
# Energy levels: (-0.01, 0.33], (0.33, 0.66], (0.66, 1.0].
ENERGY_EDGES = (-0.01, 0.33, 0.66, 1.0)


def bucket_labels(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by right-closed intervals (edges[i], edges[i+1]]; null outside, for null and NaN."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi)) & ~F.isnan(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def popularity_tier(c: Column | str = "popularity") -> Column:
    return bucket_labels(c, POPULARITY_EDGES, TIER_LABELS)


def energy_level(c: Column | str = "energy") -> Column:
    return bucket_labels(c, ENERGY_EDGES, TIER_LABELS)


def tier_rank(c: Column | str = "popularity_tier", labels: Sequence[str] = TIER_LABELS) -> Column:
    """1-based position of the label in ``labels``; null for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))
