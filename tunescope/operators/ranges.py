"""Counting catalogue tracks for many saved selections (genre list x year range x popularity
range) without pairing every selection with every track.

Tracks are first reduced to cells (genre, year, floor of popularity, whole-number flag) with
counts. For integer popularity bounds [a, b], a whole value p matches when a <= p <= b and a
fractional value with floor f matches when a <= f <= b - 1, so cell counts suffice. Per genre
(and once for all genres together) the cells become a dense two-dimensional cumulative grid
over (year, floor) - bounded by the calendar and the popularity scale, not by the row count -
held as one map per genre. Each (selection, genre) then costs four map lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small


def _cells(tracks: DataFrame) -> DataFrame:
    pop = F.col("popularity").cast("double")
    f = F.floor(pop).cast("long")
    base = tracks.where(
        F.col("release_year").isNotNull() & pop.isNotNull() & ~F.isnan(pop) & F.col("genre").isNotNull()
    ).select(
        "genre",
        F.col("release_year").cast("long").alias("y"),
        f.alias("f"),
        (pop == F.floor(pop)).alias("whole"),
    )
    per_genre = base.groupBy(F.lit(False).alias("all_genres"), "genre", "y", "f", "whole").agg(
        F.count(F.lit(1)).alias("n")
    )
    all_genres = per_genre.groupBy(
        F.lit(True).alias("all_genres"), F.lit(None).cast("string").alias("genre"), "y", "f", "whole"
    ).agg(F.sum("n").alias("n"))
    # gkey is a non-null join key: the genre, or '' for the all-genres rows (all_genres tells
    # the two apart, so a real genre '' cannot be confused with them).
    return per_genre.unionByName(all_genres).withColumn("gkey", F.coalesce("genre", F.lit("")))


def cumulative_grids(tracks: DataFrame) -> DataFrame:
    """One row per (all_genres, genre, whole): year bounds and a map from
    (rank of the year, rank of the floor) to the count of tracks at or below both. Ranks are places
    in the sorted lists ``years`` and ``floors`` of the values that occur, so that a stray value far
    from the others adds one line to the grid and no more."""
    cells = _cells(tracks)
    keys = ["all_genres", "gkey", "whole"]
    axes = cells.groupBy(*keys, "genre").agg(
        F.sort_array(F.collect_set("y")).alias("years"), F.sort_array(F.collect_set("f")).alias("floors")
    )
    dense = (
        axes.withColumn("y", F.explode("years"))
        .withColumn("f", F.explode("floors"))
        .join(cells.drop("genre"), keys + ["y", "f"], "left")
        .select(*keys, "genre", "years", "floors", "y", "f", F.coalesce("n", F.lit(0)).alias("n"))
    )
    # Each window partition is one grid row or column: bounded by the years or floors that occur.
    by_f = Window.partitionBy(*keys, "y").orderBy("f").rowsBetween(Window.unboundedPreceding, 0)
    by_y = Window.partitionBy(*keys, "f").orderBy("y").rowsBetween(Window.unboundedPreceding, 0)
    cum = dense.withColumn("c1", F.sum("n").over(by_f)).withColumn("c", F.sum("c1").over(by_y))
    # In order of year and floor, the counts are an array that is read by position.
    ordered = F.sort_array(F.collect_list(F.struct("y", "f", "c")))
    return cum.groupBy(*keys, "genre", "years", "floors").agg(F.transform(ordered, lambda x: x["c"]).alias("grid"))


def _at_or_below(values: str, bound: Column) -> Column:
    return F.size(F.filter(values, lambda v: v <= bound))


def _corner(years: Column, floors: Column) -> Column:
    """Cumulative count of the first ``years`` years and ``floors`` floors."""
    place = (years - 1) * F.size("floors") + floors
    return F.when((years > 0) & (floors > 0), F.try_element_at("grid", place.cast("int"))).otherwise(F.lit(0))


def explorer_filter_counts(tracks: DataFrame, filters: DataFrame) -> DataFrame:
    """For every saved selection: catalogue tracks in one of its genres (exact text; an empty or
    null list means every genre), with year and popularity inside its inclusive ranges.
    Reversed ranges and null bounds match nothing."""
    grids = cumulative_grids(tracks)
    sel = filters.select(
        "filter_id",
        F.col("year_from").cast("long").alias("y1"),
        F.col("year_to").cast("long").alias("y2"),
        F.col("popularity_from").cast("long").alias("p1"),
        F.col("popularity_to").cast("long").alias("p2"),
        F.array_distinct(F.filter("genres", lambda g: g.isNotNull())).alias("__g"),
        (F.col("genres").isNull() | (F.size("genres") == 0)).alias("all_genres"),
    )
    per_genre = sel.where(~F.col("all_genres")).select(
        "filter_id", "y1", "y2", "p1", "p2", "all_genres", F.explode("__g").alias("genre")
    )
    everything = sel.where(F.col("all_genres")).select(
        "filter_id", "y1", "y2", "p1", "p2", "all_genres", F.lit(None).cast("string").alias("genre")
    )
    wanted = per_genre.unionByName(everything).withColumn("gkey", F.coalesce("genre", F.lit(""))).drop("genre")
    # Few genre keys: broadcast the grids when bounded, else salt (see join_small).
    joined = join_small(wanted, grids.drop("genre"), ["all_genres", "gkey"]).select(
        "filter_id", "y1", "y2", "p1", "p2", "whole", "years", "floors", "grid"
    )
    f1 = F.col("p1")
    f2 = F.when(F.col("whole"), F.col("p2")).otherwise(F.col("p2") - 1)
    y1, y2 = F.col("y1"), F.col("y2")
    joined = joined.withColumns(
        {
            "to_year": _at_or_below("years", y2),
            "before_year": _at_or_below("years", y1 - 1),
            "to_floor": _at_or_below("floors", f2),
            "before_floor": _at_or_below("floors", f1 - 1),
        }
    )
    to_year, before_year, to_floor, before_floor = map(F.col, ("to_year", "before_year", "to_floor", "before_floor"))
    rect = _corner(to_year, to_floor) - _corner(before_year, to_floor) - _corner(to_year, before_floor) + _corner(before_year, before_floor)
    valid = y1.isNotNull() & y2.isNotNull() & f1.isNotNull() & F.col("p2").isNotNull() & (y1 <= y2) & (f1 <= f2)
    counted = joined.select("filter_id", F.when(valid, rect).otherwise(F.lit(0)).alias("__n")).groupBy(
        "filter_id"
    ).agg(F.sum("__n").alias("match_count"))
    return filters.select("filter_id").join(counted, "filter_id", "left").select(
        "filter_id", F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count")
    )
