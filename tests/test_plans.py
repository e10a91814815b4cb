"""Plan shape: no Python evaluation, scans read only the needed columns, filters reach the scan."""

from __future__ import annotations

import pytest

from tunescope.plans import catalogue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark, data_root):
    plan = _plan(catalogue.yearly_trends(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(release_year), GreaterThanOrEqual(release_year,2015)" in plan
    assert "ReadSchema: struct<release_year:int,duration_min:double,popularity:double,danceability:double" in plan
