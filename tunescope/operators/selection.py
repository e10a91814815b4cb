"""Filters, top-k rankings and samples over catalogue rows.

Top-k results use ``orderBy(...).limit(k)``, which Spark runs as a distributed top-k
(each partition keeps its k best, then k x partitions rows are merged). Every ranking has a
total order: ties are broken by the value or key the caller names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.numeric import exact_avg


def range_filter(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with lo <= column <= hi; nulls drop out, and a reversed range keeps nothing."""
    return df.where(F.col(column).isNotNull() & F.col(column).between(F.lit(lo), F.lit(hi)))


def top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values of ``column`` with rank 1..k (ties: smaller value)."""
    if k < 0:
        raise ValueError("k must not be negative")
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("value").asc())
        .limit(k)
    )
    # At most k rows: ranking them in one task is bounded by k.
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("value").asc()))
    ).select("rank", "value", "count")


def keep_top_categories(df: DataFrame, column: str = "genre", k: int = 5) -> DataFrame:
    """Rows whose ``column`` is among its k most frequent values over the whole of ``df``.

    The k values are a bounded table (k rows), joined by broadcast as a semi-join.
    """
    top = top_categories(df, column, k).select(F.col("value").alias(column))
    return df.join(F.broadcast(top), column, "left_semi").select(*df.columns)


def explorer_filter(
    df: DataFrame,
    genres: Sequence[str] | None = None,
    years: tuple[int, int] = (2018, 2025),
    popularity: tuple[float, float] = (0, 100),
    default_genre_count: int = 5,
) -> DataFrame:
    """Tracks in the chosen genres within an inclusive year range and popularity range.

    ``genres=None`` picks the first ``default_genre_count`` distinct genres in ascending order;
    an empty list means no genre restriction. Null years never match.
    """
    cond = (
        F.col("release_year").isNotNull()
        & F.col("release_year").between(F.lit(years[0]), F.lit(years[1]))
        & F.col("popularity").between(F.lit(popularity[0]), F.lit(popularity[1]))
    )
    out = df.where(cond)
    if genres is None:
        first = (
            df.where(F.col("genre").isNotNull())
            .select("genre")
            .distinct()
            .orderBy("genre")
            .limit(default_genre_count)
        )
        return out.join(F.broadcast(first), "genre", "left_semi").select(*df.columns)
    if len(genres) == 0:
        return out
    return out.where(F.col("genre").isin(list(genres)))


def popularity_cohorts(df: DataFrame, high: float = 67, low: float = 33) -> DataFrame:
    """Rows in the high (popularity >= high) or low (<= low) cohort, labelled."""
    cohort = F.when(F.col("popularity") >= F.lit(high), F.lit("high")).when(
        F.col("popularity") <= F.lit(low), F.lit("low")
    )
    return (
        df.withColumn("cohort", cohort)
        .where(F.col("cohort").isNotNull())
        .select("track_id", "artist_name", "popularity", "cohort")
    )


def top_by_mean(df: DataFrame, group: str = "genre", value: str = "popularity", k: int = 10) -> DataFrame:
    """The k groups with the highest mean, listed from lowest to highest (position 1 lowest)."""
    kept = (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(exact_avg(value).alias(f"avg_{value}"))
        .orderBy(F.col(f"avg_{value}").desc_nulls_last(), F.col(group).asc())
        .limit(k)
    )
    w = Window.orderBy(F.col(f"avg_{value}").asc_nulls_first(), F.col(group).desc())
    return kept.withColumn("position", F.row_number().over(w)).select(
        "position", group, f"avg_{value}"
    ).orderBy("position")


def artist_tracks(df: DataFrame, name: str) -> DataFrame:
    """One artist's tracks (exact name), most popular first."""
    return (
        df.where(F.col("artist_name") == F.lit(name))
        .select("track_name", "genre", "release_year", "popularity", "danceability", "energy")
        .orderBy(F.col("popularity").desc_nulls_last(), "track_name", "genre")
    )


def _order_all(cols: Sequence[str], first: str, descending: bool) -> list[Column]:
    ordered = [first] + [c for c in cols if c != first]
    if descending:
        return [F.col(c).desc_nulls_first() for c in ordered]
    return [F.col(c).asc_nulls_last() for c in ordered]


def head_tail(df: DataFrame, n: int = 5, order_by: str = "track_id") -> DataFrame:
    """First and last n rows in the order (order_by, then every other column), ascending with
    nulls last. Tail position 1 is the very last row."""
    if n < 0:
        raise ValueError("n must not be negative")
    cols = df.columns
    head = df.orderBy(*_order_all(cols, order_by, False)).limit(n)
    tail = df.orderBy(*_order_all(cols, order_by, True)).limit(n)
    wh = Window.orderBy(*_order_all(cols, order_by, False))
    wt = Window.orderBy(*_order_all(cols, order_by, True))
    # Both sides hold at most n rows, so numbering them in one task is bounded.
    h = head.select(F.lit("head").alias("end"), F.row_number().over(wh).alias("position"), *cols)
    t = tail.select(F.lit("tail").alias("end"), F.row_number().over(wt).alias("position"), *cols)
    return h.unionByName(t)


def sample_key(df: DataFrame, seed: int) -> Column:
    """A seeded pseudo-random key from all columns of the row: the same seed and data give the same
    key on any partitioning; every row's key is equally likely to be small."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])


def _unit(key: Column) -> Column:
    """A 64-bit key mapped to [0, 1) preserving order."""
    return (key.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, row_id: str | None = None) -> DataFrame:
    """Exactly min(n, N) rows drawn without replacement, repeatable for a seed.

    ``row_id`` names a column that tells repeated rows apart, so that each is drawn by itself; it
    is not returned. Without it, equal rows are drawn one after the other.

    Rows are ranked by a seeded hash of their content and the n smallest are kept. To keep the
    final top-n small whatever the partition count, rows whose key lies above a threshold that
    leaves about 2n + 100 candidates are dropped first; the n smallest keys are always among the
    candidates, and if fewer than n survive the threshold the whole input is ranked instead.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    keyed = df.withColumn("__key", sample_key(df, seed))
    order = ["__key", *[F.col(c).asc_nulls_first() for c in df.columns]]
    total = df.count()
    extra = [] if row_id is None else [row_id]
    if total <= n:
        return df.drop(*extra)
    fraction = min(1.0, (2.0 * n + 100.0) / total)
    candidates = keyed.where(_unit(F.col("__key")) < F.lit(fraction))
    if fraction < 1.0 and candidates.count() < n:
        candidates = keyed
    return candidates.orderBy(*order).limit(n).drop("__key", *extra)


# Audio features of the pair plot, in order.
PAIR_FEATURES = ("danceability", "energy", "instrumentalness", "tempo")


def pairwise_points(
    df: DataFrame,
    n: int = 2000,
    seed: int = 42,
    features: Sequence[str] = PAIR_FEATURES,
    hue: str = "popularity_tier",
    row_id: str | None = None,
) -> DataFrame:
    """Points of a seeded sample for every lower-triangle feature pair (x before y)."""
    sample = sample_rows(df, n, seed, row_id)
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]
    structs = F.array(
        *[
            F.struct(
                F.lit(a).alias("x_feature"),
                F.lit(b).alias("y_feature"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    return sample.select("track_id", hue, F.explode(structs).alias("__p")).select(
        "__p.x_feature", "__p.y_feature", "track_id", "__p.x", "__p.y", hue
    )
