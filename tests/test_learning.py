"""Expected popularity, moods and shifts of columns, against direct calculations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tunescope.operators import clusters
from tunescope.operators.clusters import group_alike
from tunescope.operators.drift import column_drift
from tunescope.plans import catalogue, raw_feed
from tunescope.sources.tables import AUDIO_FEATURES, read_table

FEATURES = [*AUDIO_FEATURES, "duration_min"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_popularity_is_the_least_squares_fit(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    known = read_table(spark, base, "catalog_tracks").toPandas()[[*FEATURES, "popularity"]].dropna().to_numpy(float)
    weights = np.linalg.lstsq(np.column_stack([known[:, :-1], np.ones(len(known))]), known[:, -1], rcond=None)[0]
    new = raw_feed.clean_tracks(spark, base).select("track_id", *FEATURES).toPandas()
    want = new[FEATURES].to_numpy(float) @ weights[:-1] + weights[-1]
    got = raw_feed.predict_popularity(spark, base).toPandas()
    assert len(got) == len(new)
    np.testing.assert_allclose(np.sort(got["expected_popularity"].to_numpy(float)), np.sort(want), atol=1e-6)


def _cost(points: np.ndarray, groups: np.ndarray) -> float:
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def _direct_cost(points: np.ndarray, k: int, starts: int = 25) -> float:
    """The best of many plain k-means searches."""
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1)]
        while len(centres) < k:
            gap = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=gap / gap.sum())]])
        for _ in range(60):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(k)])
        best = min(best, _cost(points, groups))
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moods_are_compact_and_settled(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    found = catalogue.mood_groups(spark, base).toPandas()
    assert len(found) == read_table(spark, base, "catalog_tracks").count()
    has_sound = found[list(AUDIO_FEATURES)].notna().all(axis=1)
    assert (found["mood"].notna() == has_sound).all()
    found = found[has_sound]
    points, moods = found[list(AUDIO_FEATURES)].to_numpy(float), found["mood"].to_numpy(int)
    points = points / points.std(axis=0)
    assert set(moods) == set(range(1, 13))
    centres = np.array([points[moods == m].mean(axis=0) for m in range(1, 13)])
    gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (gaps.min(axis=1) < gaps[np.arange(len(points)), moods - 1] - 1e-9).mean() <= 0.01
    assert found.groupby(list(AUDIO_FEATURES))["mood"].nunique().max() == 1
    assert _cost(points, moods) <= 1.05 * _direct_cost(points, 12)


def test_moods_of_few_different_rows(spark):
    rows = [(0.0, 1.0)] * 5 + [(-0.0, 1.0), (3.0, 1.0), (4.0, 1.0), (None, 1.0), (float("nan"), 1.0)]
    df = spark.createDataFrame(rows, "a double, same double")
    for k in (1, 2, 3, 5):
        got = [r["g"] for r in group_alike(df, ["a", "same"], k, "g").collect()]
        assert got[-2:] == [None, None] and len(set(got[:6])) == 1
        assert len(set(got[:-2])) == min(k, 3)
    assert [r["g"] for r in group_alike(df, ["same"], 4, "g").collect()] == [1] * 10
    assert group_alike(df.limit(0), ["a"], 4, "g").collect() == []


def test_moods_are_searched_for_on_cells_that_hold_every_row(spark, monkeypatch):
    monkeypatch.setattr(clusters, "CELLS", 60)
    places = np.random.default_rng(3).normal(size=(2000, 2)) + np.repeat([[0, 0], [9, 0], [0, 9], [9, 9]], 500, axis=0)
    df = spark.createDataFrame(places.tolist(), "a double, b double")
    cells = np.array(clusters._cells(df, ["a", "b"]).collect())
    assert 4 <= len(cells) <= 70 and cells[:, 2].sum() == 2000
    np.testing.assert_allclose(cells[:, 2] @ cells[:, :2] / 2000, places.mean(axis=0))
    found = [r["g"] for r in group_alike(df, ["a", "b"], 4, "g").collect()]
    assert sorted(Counter(found).values()) == pytest.approx([500] * 4, abs=2)


def test_shifts_of_small_columns(spark):
    old = spark.createDataFrame([(1.0, "a", None), (2.0, "a", 1.0), (3.0, "b", 1.0), (float("nan"), "Unknown", 1.0)], "n double, t string, e double")
    new = spark.createDataFrame([(2, "a", None), (3, "b ", None)], "n int, t string, e int")
    got = {r[0]: tuple(r)[1:] for r in column_drift(old, new, ["n", "e"], ["t"]).collect()}
    assert got["n"] == (3, 2, pytest.approx(1 / 3)) and got["t"] == (3, 2, pytest.approx(0.5)) and got["e"] == (3, 0, None)
    assert Counter(r["shift"] for r in column_drift(old, old, ["n", "e"], ["t"]).collect()) == {0.0: 3}
