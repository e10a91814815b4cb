"""Approximate reports stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunescope.plans import raw_feed
from tunescope.sources.tables import read_table


def test_approx_cardinality_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r.column_name: r.distinct_count for r in raw_feed.cardinality_report(spark, base).collect()}
    approx = {r.column_name: r.approx_distinct for r in raw_feed.approx_cardinality_report(spark, base).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, c


def test_approx_quartiles_are_values_within_one_percent_of_rank(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = {r.column_name: r for r in raw_feed.describe_numeric(spark, base).collect()}
    approx = {r.column_name: r for r in raw_feed.approx_describe_numeric(spark, base).collect()}
    raw = read_table(spark, base, "track_rows")
    for c, a in approx.items():
        e = exact[c]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        values = sorted(
            r[0] for r in raw.select(F.col(c).cast("double")).where(F.col(c).isNotNull() & ~F.isnan(F.col(c))).collect()
        )
        n = len(values)
        for q, prob in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = a[q]
            assert v in set(values)
            lo = next(i for i, x in enumerate(values) if x == v)
            hi = max(i for i, x in enumerate(values) if x == v)
            target = prob * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, q)
