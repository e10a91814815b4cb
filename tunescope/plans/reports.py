"""Report runs: several results computed over one selection and stored together.

A report writes each section as its own Parquet table under
``out_dir/<report>/run-<id>/<section>`` (a new folder per run; earlier runs are left as they
are) and returns a manifest: one row per section with its row count and location. Sections read the stored tables directly (column pruning keeps each scan to the
columns it needs); a derived selection shared by several sections is written once to the
checkpoint folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.labels import TIER_LABELS
from tunescope.operators import profiling, reshape, selection, stats, tracks
from tunescope.plans.catalogue import CORRELATION_COLUMNS, TARGET_FEATURES, violin_stats
from tunescope.session import cut_lineage, output_root
from tunescope.sources.tables import AUDIO_FEATURES, read_table

Section = tuple[str, Callable[[], DataFrame]]


def write_report(spark: SparkSession, name: str, sections: Sequence[Section], out_dir: str | None) -> DataFrame:
    """Write every section and return the manifest (section, rows, path)."""
    run = f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    root = f"{(out_dir or output_root(spark)).rstrip('/')}/{name}/{run}"

    def write(section: str, build: Callable[[], DataFrame]) -> str:
        path = f"{root}/{section}"
        build().write.mode("errorifexists").parquet(path)
        return path

    # Sections are independent jobs: submit several at once so the cluster is kept busy.
    with ThreadPoolExecutor(max_workers=min(4, len(sections))) as pool:
        paths = [pool.submit(write, section, build) for section, build in sections]
        paths = [p.result() for p in paths]
    manifest = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(section).alias("section"), "rows", F.lit(path).alias("path")
        )
        for (section, _), path in zip(sections, paths)
    ]
    out = manifest[0]
    for m in manifest[1:]:
        out = out.unionByName(m)
    return out


def raw_profile_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of the raw feed: shape, numeric and text descriptions, missing, duplicate and
    cardinality reports, top values, head and tail."""
    raw = read_table(spark, base_dir, "track_rows")
    sections: list[Section] = [
        ("shape", lambda: profiling.table_shape(raw)),
        ("describe_numeric", lambda: profiling.describe_numeric(raw)),
        ("describe_text", lambda: profiling.describe_text(raw)),
        ("missing", lambda: profiling.missing_report(raw)),
        ("duplicates", lambda: profiling.duplicate_report(raw)),
        ("cardinality", lambda: profiling.cardinality_report(raw)),
        ("top_values", lambda: profiling.top_values(raw)),
        ("head_tail", lambda: selection.head_tail(raw, 5, "track_id")),
    ]
    return write_report(spark, "raw_profile_report", sections, out_dir)


def eda_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploratory analysis of the stored catalogue: distributions, box figures, correlations,
    top-k rankings, pivots, and points for the scatter and pair plots."""
    cat = read_table(spark, base_dir, "catalog_tracks")
    sections: list[Section] = [
        ("popularity_histogram", lambda: stats.histogram(cat, "popularity", 50)),
        ("popularity_density", lambda: stats.density_1d(cat, "popularity")),
        ("duration_histogram", lambda: stats.histogram(cat, "duration_min", 60)),
        ("duration_density", lambda: stats.density_1d(cat, "duration_min")),
        ("box_stats", lambda: stats.box_stats(cat)),
        ("correlations", lambda: stats.correlation_matrix(cat, CORRELATION_COLUMNS)),
        ("genre_counts", lambda: cat.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("count"))),
        ("top_artists", lambda: selection.top_categories(cat, "artist_name", 15)),
        ("top_genres_by_popularity", lambda: selection.top_by_mean(cat, "genre", "popularity", 10)),
        ("tier_share", lambda: tracks.popularity_distribution(cat)),
        ("features_by_tier", lambda: _features_by_tier(cat)),
        ("yearly_band", lambda: stats.yearly_band(cat)),
        ("genre_volume_pivot", lambda: reshape.pivot_genre_volume(cat)),
        ("danceability_by_month", lambda: reshape.pivot_year_month(cat)),
        ("violin_popularity", lambda: violin_stats(spark, base_dir)),
        ("energy_by_danceability", lambda: selection.sample_rows(cat, 5000, 42).select(
            "popularity_tier", "danceability", "energy")),
        ("energy_by_tempo", lambda: selection.sample_rows(selection.keep_top_categories(cat, "genre", 5), 3000, 42).select(
            "genre", "tempo", "energy")),
        ("pair_points", lambda: selection.pairwise_points(cat, 2000, 42)),
        ("pair_diagonal", lambda: _pair_diagonal(cat)),
    ]
    return write_report(spark, "eda_report", sections, out_dir)


def _features_by_tier(cat: DataFrame) -> DataFrame:
    from tunescope.functions.numeric import exact_avg

    feats = ("danceability", "energy", "instrumentalness")
    means = cat.where(F.col("popularity_tier").isin(list(TIER_LABELS))).groupBy("popularity_tier").agg(
        *[exact_avg(f).alias(f) for f in feats]
    )
    return tracks.tier_frame(cat.sparkSession).join(means, "popularity_tier", "left").orderBy("tier_rank")


def _pair_diagonal(cat: DataFrame) -> DataFrame:
    """Per-tier density of each pair-plot feature, scaled by the tier's share of the tracks."""
    sample = cat.where(F.col("popularity_tier").isin(list(TIER_LABELS)))
    parts = []
    for f in selection.PAIR_FEATURES:
        parts.append(stats.density_1d(sample, f, 200, group_col="popularity_tier").withColumn("feature", F.lit(f)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = sample.groupBy("popularity_tier").agg(F.count(F.lit(1)).alias("__n"))
    total = sample.agg(F.count(F.lit(1)).alias("__t"))
    return (
        out.join(F.broadcast(share), "popularity_tier")
        .crossJoin(F.broadcast(total))
        .withColumn("scaled_density", F.col("density") * F.col("__n") / F.col("__t"))
        .drop("__n", "__t")
    )


def insights_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistical insights: target correlations, cohort profiles, genre trend slopes, density
    regions of the two cohorts, artist consistency and duration effects."""
    cat = read_table(spark, base_dir, "catalog_tracks")
    pop = F.col("popularity")
    cohorts = cat.withColumn("cohort", F.when(pop >= 67, F.lit("high")).when(pop <= 33, F.lit("low")))
    sections: list[Section] = [
        ("target_correlation", lambda: stats.target_correlation(cat, TARGET_FEATURES)),
        ("cohort_profile", lambda: stats.cohort_profile(cat, TARGET_FEATURES)),
        ("trend_slopes", lambda: stats.trend_slopes(tracks.popularity_by_genre_year(cat))),
        ("genre_popularity_pivot", lambda: reshape.pivot_long(
            tracks.popularity_by_genre_year(cat), "release_year", "genre", "avg_popularity", list(reshape.TREND_GENRES))),
        ("cohort_density", lambda: stats.density_2d(cohorts.where(F.col("cohort").isNotNull()))),
        ("sweet_spot", lambda: stats.sweet_spot_share(cat)),
        ("cohort_quartiles", lambda: stats.cohort_quartile_range(cat)),
        ("artist_consistency", lambda: stats.artist_consistency(cat)),
        ("most_consistent", lambda: stats.most_consistent_artists(cat)),
        ("cohort_histograms", lambda: stats.cohort_histograms(cat)),
        ("duration_bands", lambda: tracks.flag_near_best_durations(cat)),
        ("smoothed_popularity", lambda: stats.moving_average(
            cat, "popularity", ("duration_min", "track_id", "popularity"), 300)),
    ]
    return write_report(spark, "insights_report", sections, out_dir)


def explorer_page(
    spark: SparkSession,
    base_dir: str,
    genres: Sequence[str] | None = None,
    years: tuple[int, int] = (2018, 2025),
    popularity: tuple[float, float] = (0, 100),
    out_dir: str | None = None,
) -> DataFrame:
    """One explorer interaction: filter the catalogue, then a 5,000-point sample, the
    correlations of seven columns and their descriptions, all over the same selection."""
    cat = read_table(spark, base_dir, "catalog_tracks")
    chosen = cut_lineage(selection.explorer_filter(cat, genres, years, popularity))
    seven = ("popularity", "danceability", "energy", "loudness", "instrumentalness", "tempo", "duration_min")
    sections: list[Section] = [
        ("summary", lambda: chosen.agg(F.count(F.lit(1)).alias("match_count"))),
        ("sample", lambda: selection.sample_rows(chosen, 5000, 42)),
        ("correlations", lambda: stats.correlation_matrix(chosen, seven)),
        ("describe", lambda: profiling.describe_numeric(chosen, list(seven))),
    ]
    return write_report(spark, "explorer_page", sections, out_dir)


def trend_page(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025, out_dir: str | None = None) -> DataFrame:
    """The trend view for a year range: popularity band per year, genre volumes of the five most
    frequent genres, and yearly means of the audio features."""
    from tunescope.functions.numeric import exact_avg

    cat = read_table(spark, base_dir, "catalog_tracks")
    sections: list[Section] = [
        ("popularity_band", lambda: stats.yearly_band(cat, lo, hi)),
        ("genre_volume", lambda: selection.range_filter(selection.keep_top_categories(cat, "genre", 5), "release_year", lo, hi)
            .groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("count"))),
        ("audio_features", lambda: selection.range_filter(cat, "release_year", lo, hi)
            .groupBy("release_year").agg(*[exact_avg(f).alias(f) for f in AUDIO_FEATURES])),
    ]
    return write_report(spark, "trend_page", sections, out_dir)
