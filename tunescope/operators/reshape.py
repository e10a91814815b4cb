"""Pivots: long (key, category, value) results reshaped to one column per category.

The category values are always passed to ``pivot``, so Spark does not run a job to discover
them and the output schema is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.functions.numeric import exact_avg
from tunescope.operators.selection import top_categories

# Month labels for month numbers 1..12.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _years(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return df.where(F.col("release_year").isNotNull() & F.col("release_year").between(lo, hi))


def pivot_genre_volume(df: DataFrame, k: int = 5, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Year by top-k genre track counts (columns top1..topk by genre rank); empty cells are 0.

    The top genres come from the whole table (k rows, broadcast)."""
    top = top_categories(df, "genre", k).select(F.col("value").alias("genre"), "rank")
    counts = (
        _years(df, lo, hi)
        .join(F.broadcast(top), "genre")
        .groupBy("release_year")
        .pivot("rank", list(range(1, k + 1)))
        .agg(F.count(F.lit(1)))
    )
    cols = [F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(f"top{i}") for i in range(1, k + 1)]
    return counts.select("release_year", *cols).orderBy("release_year")


def pivot_year_month(df: DataFrame, value: str = "danceability", lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Year by month means of ``value``; a month without rows is null."""
    wide = (
        _years(df, lo, hi)
        .where(F.col("release_month").isNotNull())
        .groupBy("release_year")
        .pivot("release_month", list(range(1, 13)))
        .agg(exact_avg(value))
    )
    return wide.select(
        "release_year", *[F.col(str(m)).alias(label) for m, label in enumerate(MONTH_LABELS, 1)]
    ).orderBy("release_year")


# Genres shown by the trend chart, and their column names.
TREND_GENRES = ("Metal", "Jazz", "Hip-Hop", "Pop", "Rock")


def pivot_long(
    long: DataFrame, key: str, category: str, value: str, categories: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Reshape (key, category, value) rows to one column per category without re-aggregating
    (each (key, category) pair has one row). Keys with none of the categories keep a row."""
    names = list(names) if names is not None else [c.replace("-", "_") for c in categories]
    wide = long.groupBy(key).pivot(category, list(categories)).agg(F.first(value))
    return wide.select(key, *[F.col(f"`{c}`").alias(n) for c, n in zip(categories, names)]).orderBy(key)
