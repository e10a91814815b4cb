"""The sections of the report runs hold the rows that their own statements give, and jobs with a
stated order return their rows in it."""

from __future__ import annotations

import pytest

from compare import duck, rows_equal
from tunescope.plans import catalogue, raw_feed, reports

VOLUME = """
SELECT release_year, genre, count(*) FROM catalog_tracks
WHERE release_year BETWEEN 2015 AND 2025
  AND genre IN (SELECT genre FROM catalog_tracks WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 5)
GROUP BY ALL
"""
CHOSEN = f"FROM ({catalogue.EXPLORER_FILTER_SQL})"

SECTIONS = {
    reports.raw_profile_report: {
        "shape": raw_feed.TABLE_SHAPE_SQL,
        "describe_numeric": raw_feed.DESCRIBE_NUMERIC_SQL,
        "describe_text": raw_feed.DESCRIBE_TEXT_SQL,
        "missing": raw_feed.MISSING_REPORT_SQL,
        "duplicates": raw_feed.DUPLICATE_REPORT_SQL,
        "cardinality": raw_feed.CARDINALITY_REPORT_SQL,
        "top_values": raw_feed.TOP_VALUES_SQL,
    },
    reports.eda_report: {
        "popularity_histogram": catalogue.HISTOGRAM_SQL,
        "popularity_density": catalogue.DENSITY_1D_SQL,
        "box_stats": catalogue.BOX_STATS_SQL,
        "correlations": catalogue.CORRELATION_MATRIX_SQL,
        "genre_counts": "SELECT genre, count(*) FROM catalog_tracks WHERE genre IS NOT NULL GROUP BY genre",
        "tier_share": catalogue.POPULARITY_DISTRIBUTION_SQL,
        "yearly_band": catalogue.YEARLY_POPULARITY_BAND_SQL,
        "genre_volume_pivot": catalogue.PIVOT_GENRE_VOLUME_SQL,
        "danceability_by_month": catalogue.PIVOT_YEAR_MONTH_SQL,
    },
    reports.insights_report: {
        "target_correlation": catalogue.TARGET_CORRELATION_SQL,
        "cohort_profile": catalogue.COHORT_PROFILE_SQL,
        "trend_slopes": catalogue.TREND_SLOPES_SQL,
        "genre_popularity_pivot": catalogue.PIVOT_GENRE_POPULARITY_SQL,
        "sweet_spot": catalogue.SWEET_SPOT_SHARE_SQL,
        "cohort_quartiles": catalogue.COHORT_QUARTILE_RANGE_SQL,
        "artist_consistency": catalogue.ARTIST_CONSISTENCY_SQL,
        "most_consistent": catalogue.MOST_CONSISTENT_ARTISTS_SQL,
        "cohort_histograms": catalogue.COHORT_HISTOGRAMS_SQL,
        "duration_bands": catalogue.FLAG_NEAR_BEST_DURATIONS_SQL,
        "smoothed_popularity": catalogue.MOVING_AVERAGE_SQL,
    },
    reports.explorer_page: {
        "summary": f"SELECT count(*) {CHOSEN}",
    },
    reports.trend_page: {
        "popularity_band": catalogue.YEARLY_POPULARITY_BAND_SQL,
        "genre_volume": VOLUME,
    },
}


@pytest.mark.parametrize("report", SECTIONS, ids=[r.__name__ for r in SECTIONS])
def test_sections_hold_what_their_statements_give(spark, data_root, scratch, report):
    base = f"{data_root}/sf0.01"
    stored = {r.section: r for r in report(spark, base, out_dir=f"{scratch}/reports").collect()}
    wrong = {}
    for section, statement in SECTIONS[report].items():
        got = [tuple(r) for r in spark.read.parquet(stored[section].path).collect()]
        assert len(got) == stored[section].rows
        if diff := rows_equal(got, duck(base).execute(statement).fetchall()):
            wrong[section] = diff
    assert not wrong


ORDERS = {
    catalogue.genre_comparison: lambda r: (-r.avg_popularity, r.genre),
    catalogue.popularity_by_genre_year: lambda r: (r.release_year, r.genre),
    catalogue.top_artists_by_popularity: lambda r: -r.avg_popularity,
    catalogue.moving_average: lambda r: r.position,
    raw_feed.cardinality_report: lambda r: -r.distinct_count,
    raw_feed.missing_report: lambda r: -r.missing_count,
}


@pytest.mark.parametrize("job", ORDERS, ids=[j.__name__ for j in ORDERS])
def test_rows_come_in_the_stated_order(spark, data_root, job):
    rows = job(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) > 1 and rows == sorted(rows, key=ORDERS[job])
