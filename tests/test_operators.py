"""Operators on small hand-built frames with known answers, including awkward rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tunescope.functions.labels import energy_level, popularity_tier
from tunescope.functions.numeric import round_half_away, round_half_even
from tunescope.functions.text import contains_pattern, normalize_name
from tunescope.operators import cleaning, features, profiling, selection, stats
from tunescope.operators.quantiles import exact_quantiles
from tunescope.operators.tracks import duration_band


def test_normalize_names():
    assert normalize_name(" Track  Name ") == "track_name"
    assert normalize_name("Duration (ms)") == "duration_ms"
    assert normalize_name("streamCount") == "streamcount"
    assert normalize_name(" TRACK_ID") == "track_id"
    assert normalize_name(normalize_name("loudness (dB)")) == normalize_name("loudness (dB)")


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a  B` int")
    with pytest.raises(ValueError):
        cleaning.normalize_columns(df)


def test_dedupe_keeps_rows_sharing_only_the_id(spark):
    df = spark.createDataFrame(
        [("t1", None, float("nan")), ("t1", None, float("nan")), ("t1", "x", 1.0)], "id string, name string, v double"
    )
    out = cleaning.dedupe_rows(df)
    assert out.count() == 2
    assert cleaning.dedupe_rows(out).count() == 2


def test_sparse_rows_threshold(spark):
    cols = [f"c{i}" for i in range(19)]
    schema = ", ".join(f"{c} double" for c in cols)
    nine = [1.0] * 9 + [None] * 10
    eight = [1.0] * 8 + [None] * 11
    nan_row = [1.0] * 8 + [float("nan")] + [None] * 10
    df = spark.createDataFrame([tuple(nine), tuple(eight), tuple(nan_row)], schema)
    assert cleaning.drop_sparse_rows(df).count() == 1


def test_median_fill_is_interpolated_and_widens(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v long")
    out = cleaning.impute_median(df, ["v"])
    assert dict(out.dtypes)["v"] == "double"
    assert sorted(r.v for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_median_fill_of_an_empty_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert [r.v for r in cleaning.impute_median(df, ["v"]).collect()] == [None, None]


def test_text_fill_keeps_empty_strings(spark):
    df = spark.createDataFrame([("",), (None,), ("  ",)], "t string")
    assert sorted(r.t for r in cleaning.impute_text(df).collect()) == ["", "  ", "Unknown"]


def test_strict_dates(spark):
    values = ["2020-01-05", None, "2020-02-30", "2018-13-01", "2019", "20210704", "03/14/2021", "Unknown", "", " 2020-01-05"]
    df = spark.createDataFrame([(v,) for v in values], "release_date string")
    got = [r.release_date for r in cleaning.coerce_dates(df).collect()]
    assert str(got[0]) == "2020-01-05"
    assert got[1:] == [None] * (len(values) - 1)


def test_truthiness(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (float("nan"),), (None,), (-1.0,)], "explicit double")
    assert [r.explicit for r in cleaning.coerce_boolean(df).collect()] == [False, True, True, True, True, True]
    text = spark.createDataFrame([("no",), ("",)], "explicit string")
    assert [r.explicit for r in cleaning.coerce_boolean(text).collect()] == [True, False]


def test_categorical_marks_are_idempotent(spark):
    df = spark.createDataFrame([("Pop", 1)], "genre string, key long")
    once = cleaning.mark_categorical(df)
    twice = cleaning.mark_categorical(once)
    assert once.schema == twice.schema
    assert cleaning.numeric_columns(once) == []


def test_outliers_sequential_and_nulls_fail(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "v double")
    assert sorted(r.v for r in cleaning.remove_outliers(df, ["v", "absent"]).collect()) == [1.0, 2.0, 3.0, 4.0]
    with pytest.raises(ValueError):
        cleaning.remove_outliers(df, ["v"], method="zscore")


def test_rounding_rules(spark):
    df = spark.createDataFrame([(72.125,), (0.125,), (2.5,)], "x double")
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    away = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert even == [72.12, 0.12, 2.5]
    assert away == [72.13, 0.13, 2.5]


def test_rescale_and_labels(spark):
    df = spark.createDataFrame([(7500, 119800)], "a long, b long")
    row = df.select(features.rescale("a", 60000.0), features.rescale("b", 60000.0)).first()
    assert tuple(row) == (0.12, 2.0)
    pops = [-1.0, 0.0, 33.0, 33.5, 66.0, 67.0, 100.0, 101.0, None]
    p = spark.createDataFrame([(v,) for v in pops], "p double")
    assert [r[0] for r in p.select(popularity_tier("p")).collect()] == [
        None, "Low", "Low", "Medium", "Medium", "High", "High", None, None,
    ]
    energies = [0.0, 0.33, 0.66, 1.0, 1.01, float("nan")]
    e = spark.createDataFrame([(v,) for v in energies], "e double")
    assert [r[0] for r in e.select(energy_level("e")).collect()] == ["Low", "Low", "Medium", "High", None, None]
    d = spark.createDataFrame([(0.6,), (0.61,), (None,), (float("nan"),)], "danceability double")
    assert [r[0] for r in d.select(features.danceable()).collect()] == [False, True, False, False]


def test_duration_bands(spark):
    df = spark.createDataFrame([(1.99,), (2.0,), (6.0,), (None,)], "duration_min double")
    label, _ = duration_band()
    assert [r[0] for r in df.select(label).collect()] == ["< 2 min", "2-3 min", "6+ min", "6+ min"]


def test_search_pattern(spark):
    # Made-up artist names for the wildcard rules.
    df = spark.createDataFrame([("ABC",), ("ac",), ("a\\c",), ("Ébène",)], "name string")

    def hits(term):
        return sorted(r.name for r in df.where(contains_pattern("name", F.lit(term))).collect())

    assert hits("a_c") == ["ABC", "a\\c"]
    assert hits("\\") == ["a\\c"]
    assert hits("") == sorted(["ABC", "ac", "a\\c", "Ébène"])
    assert hits("ÉBÈ") == ["Ébène"]


def test_means_are_rounded_from_the_exact_fraction(spark):
    from fractions import Fraction

    from tunescope.functions.numeric import mean_half_even

    rng = random.Random(9)
    rows = [(g, rng.choice([-1, 1, 1]) * rng.randrange(1, 10**k) / 10**k) for g in range(300) for k in (2, 3, 4) for _ in range(rng.randrange(1, 5))]
    rows += [(1000, x) for x in (0.5, 0.525)] + [(1001, None), (1002, 1e25), (1003, -0.0125), (1003, None)]
    found = dict(spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(mean_half_even("x", 3)).collect())
    for g in {g for g, _ in rows} - {1001, 1002}:
        values = [Fraction(repr(x)) for at, x in rows if at == g and x is not None]
        assert found[g] == float(round(sum(values) / len(values), 3))
    assert found[1000] == 0.512 and found[1001] is None and found[1002] == 1e25


def test_values_far_from_the_quantiles_fall_together(spark):
    from tunescope.operators.quantiles import _bracketed

    df = spark.range(200_000).select(F.lit(0).alias("g"), (F.xxhash64("id") % 1_000_003).cast("double").alias("__v"))
    probs = [0.9, 0.5, 0.0]
    assert _bracketed(df, ["g"], probs).distinct().count() < 1_000
    found = {r.prob: r.quantile for r in exact_quantiles(df, "__v", probs, ["g"], max_buffer=1000).collect()}
    assert found == dict(zip(probs, df.agg(F.percentile("__v", probs)).first()[0], strict=True))


def test_only_rows_that_may_repeat_are_compared(spark):
    rows = [(i, float(i % 3), None) for i in range(50)] + [(3, 0.0, None), (3, -0.0, None), (None, float("nan"), "x"), (None, float("nan"), "x")]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    once, several = cleaning.split_repeats(df)
    assert (once.count(), several.count()) == (49, 5)
    assert cleaning.dedupe_rows(df).count() == df.distinct().count() == 51


def test_exact_quantiles_both_paths_agree(spark):
    rows = [(g, float(v)) for g in ("a", "b") for v in range(1, 1001)] + [("c", 7.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    buffered = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    ranged = {(r.g, r.prob): r.quantile for r in exact_quantiles(df, "v", probs, ["g"], max_buffer=5).collect()}
    assert buffered == ranged
    assert buffered[("a", 0.5)] == 500.5
    assert buffered[("c", 0.25)] == 7.0


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "popularity double")
    h = stats.histogram(df, "popularity", 2).collect()
    assert [r["count"] for r in h] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "popularity double")
    hc = stats.histogram(const, "popularity", 4).collect()
    assert hc[0].lower == 2.5 and hc[-1].upper == 3.5 and sum(r["count"] for r in hc) == 2


def test_correlations_of_columns_with_gaps_are_those_of_pandas(spark):
    import pandas as pd

    rng = random.Random(4)
    rows = [tuple(None if rng.random() < 0.3 else rng.gauss(1000, 3) + i % 5 for i in range(4)) for _ in range(500)]
    table = pd.DataFrame(rows, columns=list("abcd"), dtype="float64")
    expected = table.corr()
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = stats.correlation_matrix(df, list("abcd"))
    assert all(r.r == pytest.approx(expected.loc[r.x, r.y], abs=1e-12) for r in found.collect())


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    m = {(r.x, r.y): r.r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert m[("a", "a")] is None and m[("b", "b")] == 1.0


def test_one_track_artist_has_zero_spread(spark):
    df = spark.createDataFrame([("x", 10.0), ("y", 10.0), ("y", 20.0)], "artist_name string, popularity double")
    got = {r.artist_name: (r.std_pop, r.cohort) for r in stats.artist_consistency(df).collect()}
    assert got["x"] == (0.0, "one_hit")
    assert math.isclose(got["y"][0], math.sqrt(50.0))


def test_trend_slope_closes_gaps(spark):
    rows = [(2015, "g", 10.0), (2016, "g", 20.0), (2020, "g", 30.0), (2015, "h", 1.0), (2016, "h", 2.0)]
    yearly = spark.createDataFrame(rows, "release_year int, genre string, avg_popularity double")
    out = stats.trend_slopes(yearly).collect()
    assert [(r.genre, r.slope, r.trend) for r in out] == [("g", 10.0, "rising")]


def test_moving_average_mirrors_edges(spark):
    df = spark.createDataFrame([(float(i), str(i), float(i)) for i in (1, 2, 3, 4)], "duration_min double, track_id string, popularity double")
    got = [r.smoothed for r in stats.moving_average(df, size=2).collect()]
    assert got == [1.0, 1.5, 2.5, 3.5]


def test_moving_average_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), f"t{i:03d}", float(rnd.randint(0, 100))) for i in range(157)]
    df = spark.createDataFrame(rows, "duration_min double, track_id string, popularity double")
    ordered = sorted(rows)
    n, size = len(ordered), 40
    vals = [r[2] for r in ordered]

    def at(p):
        q = p % (2 * n)
        return vals[q] if q < n else vals[2 * n - q - 1]

    want = [sum(at(i + o) for o in range(-(size // 2), size - size // 2)) / size for i in range(n)]
    got = [r.smoothed for r in stats.moving_average(df, size=size).collect()]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want))


def test_sample_is_exact_size_and_repeatable(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("k"))
    a = [r.id for r in selection.sample_rows(df, 100, 42).collect()]
    b = [r.id for r in selection.sample_rows(df.repartition(7), 100, 42).collect()]
    c = [r.id for r in selection.sample_rows(df, 100, 1).collect()]
    assert len(a) == 100 and len(set(a)) == 100 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert selection.sample_rows(df, 5000, 42).count() == 1000


def test_head_tail_order(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3)], "track_id string, x long")
    rows = [(r.end, r.position, r.track_id) for r in selection.head_tail(df, 2).collect()]
    assert ("head", 1, "a") in rows and ("head", 2, "b") in rows
    assert ("tail", 1, None) in rows and ("tail", 2, "b") in rows


def test_sample_threshold_keeps_the_full_ranking(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 11).alias("k"))
    fast = selection.sample_rows(df, 300, 5)
    full = (
        df.withColumn("__key", selection.sample_key(df, 5))
        .orderBy("__key", "id", "k")
        .limit(300)
        .drop("__key")
    )
    assert sorted(r.id for r in fast.collect()) == sorted(r.id for r in full.collect())


def test_join_small_paths_agree(spark):
    from tunescope.operators.joins import join_small

    big = spark.range(5000).select((F.col("id") % 3).alias("k"), F.col("id"))
    small = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "k long, v string")
    broadcast = join_small(big, small, ["k"])
    salted = join_small(big, small, ["k"], max_rows=1, salts=7)
    assert broadcast.count() == salted.count() == 3334
    assert broadcast.exceptAll(salted).count() == 0


def test_join_small_never_broadcasts_beyond_its_bound(spark):
    from tunescope.operators.joins import hot_keys, join_small

    large = spark.range(400_000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"))
    small = spark.range(210_000).select(F.col("id").alias("k"), (F.col("id") + 1).alias("w"))
    for key, hot in (("id", False), ("k", True)):
        joined = join_small(large, small.withColumnRenamed("k", key), [key])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert ("__salt" in plan) == hot
        assert joined.count() == large.filter(F.col(key) < 210_000).count()
    assert hot_keys(large, ["k"]) == [r[0] for r in spark.range(7, 8).select(F.xxhash64("id")).collect()]


def test_densities_integrate_to_one(spark):
    rnd = random.Random(3)
    rows = [(rnd.gauss(50, 12), rnd.random(), rnd.random(), "high" if i % 2 else "low") for i in range(3000)]
    df = spark.createDataFrame(rows, "popularity double, danceability double, energy double, cohort string")
    d1 = stats.density_1d(df, "popularity").collect()
    step = d1[1].x - d1[0].x
    assert abs(sum(r.density for r in d1) * step - 1.0) < 0.01
    d2 = stats.density_2d(df, grid=40).collect()
    for cohort in ("high", "low"):
        pts = [r for r in d2 if r.cohort == cohort]
        xs = sorted({r.x for r in pts})
        ys = sorted({r.y for r in pts})
        mass = sum(r.density for r in pts) * (xs[1] - xs[0]) * (ys[1] - ys[0])
        assert abs(mass - 1.0) < 0.05
        by_density = sorted(pts, key=lambda r: r.density)
        bands = [r.band for r in by_density]
        assert bands == sorted(bands)


def test_constant_column_has_no_density(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "popularity double")
    assert stats.density_1d(df, "popularity").count() == 0


def test_pairwise_points_come_from_drawn_rows(spark, data_root):
    from tunescope.plans import catalogue

    base = f"{data_root}/sf0.001"
    pts = catalogue.pairwise_points(spark, base, n=50, seed=42).collect()
    drawn = {r.track_id: r for r in catalogue.sample_rows(spark, base, 50, 42).collect()}
    assert len(pts) == 6 * len(drawn)
    for p in pts:
        row = drawn[p.track_id]
        assert (row[p.x_feature], row[p.y_feature], row.popularity_tier) == (p.x, p.y, p.popularity_tier)


def test_violin_is_density_and_box_per_top_genre(spark, data_root):
    from tunescope.plans import catalogue
    from tunescope.sources.tables import read_table

    base = f"{data_root}/sf0.01"
    violin = catalogue.violin_stats(spark, base).collect()
    cat = read_table(spark, base, "catalog_tracks")
    top = [r.value for r in selection.top_categories(cat, "genre", 5).collect()]
    assert [r.genre for r in violin][::100] == top
    one = cat.where(F.col("genre") == top[0])
    curve = stats.density_1d(one, "popularity", 100, cut=2.0).collect()
    box = stats.box_stats(one, ["popularity"]).first()
    first = [r for r in violin if r.genre == top[0]]
    assert [round(r.density, 12) for r in first] == [round(r.density, 12) for r in curve]
    assert (first[0].q1, first[0].median, first[0].q3) == (box.q1, box.median, box.q3)


def test_ranged_quantiles_match_buffered_on_the_feed(spark, data_root):
    from tunescope.operators.quantiles import column_quantiles
    from tunescope.sources.tables import NUMERIC_RAW_COLUMNS, read_table

    raw = read_table(spark, f"{data_root}/sf0.01", "track_rows")
    probs = [0.25, 0.5, 0.75]
    cols = list(NUMERIC_RAW_COLUMNS)
    buffered = {(r.column_name, r.prob): (r.quantile, r.n) for r in column_quantiles(raw, cols, probs).collect()}
    ranged = {(r.column_name, r.prob): (r.quantile, r.n) for r in column_quantiles(raw, cols, probs, max_buffer=100).collect()}
    assert buffered.keys() == ranged.keys()
    for k, (q, n) in buffered.items():
        assert ranged[k][1] == n and math.isclose(ranged[k][0], q, rel_tol=1e-12, abs_tol=1e-12), k


def test_describe_paths_agree(spark, data_root):
    from tunescope.operators import profiling
    from tunescope.sources.tables import read_table

    raw = read_table(spark, f"{data_root}/sf0.01", "track_rows")
    fused = [tuple(r) for r in profiling.describe_numeric(raw).collect()]
    split = [tuple(r) for r in profiling.describe_numeric(raw, max_buffer=100).collect()]
    assert len(fused) == len(split) == 11
    for a, b in zip(fused, split):
        assert a[0] == b[0] and a[1] == b[1]
        assert all(x == y or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12)) for x, y in zip(a[2:], b[2:]))


def test_density_of_packed_points_with_outliers_is_the_direct_sum(spark):
    import numpy as np

    rnd = np.random.default_rng(5)
    packed = rnd.normal(0.5, 1e-3, (4000, 2))
    packed[:, 1] += packed[:, 0]
    points = np.vstack([packed, [[-1.0, 4.0], [3.0, -2.0]]])
    df = spark.createDataFrame([("all", float(x), float(y)) for x, y in points], "cohort string, danceability double, energy double")
    found = stats.density_2d(df, grid=21).collect()
    kernel = np.cov(points.T) * len(points) ** (-1 / 3)
    inverse, scale = np.linalg.inv(kernel), len(points) * 2 * math.pi * math.sqrt(np.linalg.det(kernel))
    assert len(found) == 21 * 21
    peak = max(r.density for r in found)
    for r in found:
        apart = points - [r.x, r.y]
        want = np.exp(-0.5 * np.einsum("ni,ij,nj->n", apart, inverse, apart)).sum() / scale
        assert r.density == pytest.approx(want, rel=2e-3, abs=1e-9 * peak)


def test_equal_rows_are_spread_over_the_salts(spark):
    from tunescope.operators.joins import join_small, row_salt

    rows = spark.range(0, 100_000, 1, 64).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"))
    sizes = [r["count"] for r in rows.groupBy(row_salt(rows, 64).alias("salt")).count().collect()]
    assert max(sizes) < 5_000
    small = spark.createDataFrame([(0, "a"), (1, None)], "k long, v string")
    salted = join_small(rows, small, ["k"], "left", max_bytes=1)
    assert salted.count() == 100_000
    assert salted.exceptAll(join_small(rows, small, ["k"], "left")).count() == 0


def test_header_rules_agree_on_any_white_space(spark):
    from tunescope.functions.text import normalize_name_col

    names = ["\u00a0Track\u2003 Name\x1f", "\x85a\u3000b ", "  ", "plain"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(normalize_name_col("n")).collect()] == [normalize_name(n) for n in names]


def test_moving_average_is_the_same_in_blocks_of_any_size(spark):
    rows = [(float(i % 7), f"t{i:03d}", float(i * i % 101)) for i in range(90)]
    df = spark.createDataFrame(rows, "duration_min double, track_id string, popularity double")
    whole = [tuple(r) for r in stats.moving_average(df, size=9).collect()]
    assert [r[0] for r in whole] == list(range(90))
    for block in (1, 4, 30):
        assert [tuple(r) for r in stats.moving_average(df, size=9, block=block).collect()] == whole
    assert stats.moving_average(df.limit(0), size=9).count() == 0
    assert {r.smoothed for r in stats.moving_average(df.limit(3).withColumn("popularity", F.lit(5.0)), size=50).collect()} == {5.0}


def test_text_columns_with_very_many_values_have_no_top_values(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("code"), (F.col("id") % 3).cast("string").alias("kind"), F.lit(None).cast("string").alias("empty"))
    got = [tuple(r) for r in profiling.top_values(df, k=2).collect()]
    assert got == [("kind", 1, "0", 1000), ("kind", 2, "1", 1000)]
    assert profiling.top_values(df.select("code")).count() == 0
