"""Nearest neighbours against a direct comparison of all points."""

from __future__ import annotations

import math
import random

from tunescope.operators import neighbours


def _direct(rows: list[tuple], k: int) -> set[tuple]:
    out = set()
    for name, *place in rows:
        near = sorted((round(math.dist(place, other), 6), n) for n, *other in rows if n != name)[:k]
        out |= {(name, i, n, d) for i, (d, n) in enumerate(near, 1)}
    return out


def _found(spark, rows: list[tuple], k: int) -> set[tuple]:
    df = spark.createDataFrame(rows, "who string, a double, b double").repartition(3)
    return {tuple(r) for r in neighbours.nearest_names(df, "who", ["a", "b"], k).collect()}


def test_many_boxes_give_the_lists_of_a_direct_comparison(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(f"n{i}", rng.gauss(0, 1), rng.choice([0.0, 0.5, rng.random()])) for i in range(250)]
    rows += [(f"{c}{i}", 0.25, 0.5) for i in range(40) for c in "zé😀"]  # a third at one place
    rows += [("far", 90.0, -7.0)]
    monkeypatch.setattr(neighbours, "LEAF", 12)
    assert _found(spark, rows, 4) == _direct(rows, 4)


def test_few_points(spark):
    assert _found(spark, [], 3) == set()
    assert _found(spark, [("one", 1.0, 1.0)], 3) == set()
    assert _found(spark, [("one", 0.0, 1.0), ("two", -0.0, 1.0), (None, 0.0, 1.0), ("lacks", None, 1.0)], 3) == {("one", 1, "two", 0.0), ("two", 1, "one", 0.0)}
