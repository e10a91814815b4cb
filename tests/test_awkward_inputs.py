"""Inputs that are legal but unusual: stray quotes, empty feeds, extreme values, repeated rows."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from tunescope.operators.ordering import with_global_position
from tunescope.operators.profiling import describe_numeric
from tunescope.operators.ranges import explorer_filter_counts
from tunescope.operators.selection import sample_rows
from tunescope.operators.tracks import clean_tracks


def test_selections_beyond_the_usual_popularity(spark):
    tracks = spark.createDataFrame([("Pop", 2020, p) for p in (-50.0, 50.0, 99.5, 150.0)], "genre string, release_year int, popularity double")
    bounds = {1: (0, 120), 2: (-60, 100), 3: (99, 99), 4: (99, 100), 5: (0, 1000), 6: (151, 200)}
    filters = spark.createDataFrame([(i, None, 2000, 2030, *b) for i, b in bounds.items()], "filter_id long, genres array<string>, year_from int, year_to int, popularity_from int, popularity_to int")
    found = {r.filter_id: r.match_count for r in explorer_filter_counts(tracks, filters).collect()}
    assert found == {1: 2, 2: 3, 3: 0, 4: 1, 5: 3, 6: 0}


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = spark.range(1000).select((F.col("id") % 100).alias("v"), F.col("id").alias("row_id"))
    found = sample_rows(rows, 100, 1, "row_id")
    assert found.columns == ["v"] and found.count() == 100
    assert found.distinct().count() > 40
    assert sample_rows(rows.repartition(7), 100, 1, "row_id").exceptAll(found).count() == 0


def test_very_large_and_very_small_numbers_are_described(spark):
    df = spark.createDataFrame([(1e30, 3e-13), (3e30, 3e-13)], "large double, small double")
    means = {r["column"]: r["mean"] for r in describe_numeric(df).withColumnRenamed(describe_numeric(df).columns[0], "column").collect()}
    assert means["large"] == pytest.approx(2e30) and means["small"] == pytest.approx(3e-13)


def test_positions_do_not_depend_on_reused_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(5000).select((F.col("id") % 50).cast("double").alias("v"), "id").repartition(6)
        found = with_global_position(df, ["v", "id"], prefix_of="v")
        assert sorted(r.position for r in found.collect()) == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
