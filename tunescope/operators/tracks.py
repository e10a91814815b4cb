"""Track-domain composites: the cleaning job, the stored rollups and the named catalogue queries.

Catalogue queries take the stored tracks table as it is (text dates, 'nan' tiers, 0/1 flags).
Means are exact (decimal sums) and rounded by the rule each query states: the stored rollups
round half to even, the named queries half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.functions.labels import TIER_LABELS, tier_rank
from tunescope.functions.numeric import exact_avg, mean_half_even, round_half_away
from tunescope.functions.text import contains_pattern
from tunescope.operators.cleaning import (
    dedupe_rows,
    drop_sparse_rows,
    fix_data_types,
    handle_missing_values,
    impute_median,
    impute_text,
    normalize_columns,
)
from tunescope.operators.features import engineer_features, tracks_table
from tunescope.operators.joins import join_small
from tunescope.session import stage
from tunescope.sources.tables import RAW_COLUMNS


def clean_tracks(raw: DataFrame, fraction: float = 0.5, fill: str = "Unknown") -> DataFrame:
    """Raw feed -> 26-column cleaned tracks: normalise names, drop repeated rows, drop sparse
    rows, fill numbers with medians and text with ``fill``, retype, derive seven columns."""
    return (
        raw.transform(normalize_columns)
        .transform(dedupe_rows)
        .transform(lambda df: handle_missing_values(df, fraction, fill))
        .transform(fix_data_types)
        .transform(engineer_features)
    )


def current_tracks(records: DataFrame, fraction: float = 0.5, fill: str = "Unknown") -> DataFrame:
    """The newest record of every track id, as stored tracks: of ``records`` (file_name, record_no and the raw
    columns), the one in the last file by name, and there the last record.

    Values are those of :func:`clean_tracks` over all records, so medians are not only those of the newest.
    Sparse records and records without an id are left out before the newest is chosen.
    """
    kept = stage(drop_sparse_rows(dedupe_rows(records.select(*RAW_COLUMNS)), fraction))
    others = [c for c in RAW_COLUMNS if c != "track_id"]
    newest = (
        drop_sparse_rows(records, fraction, RAW_COLUMNS)
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max(F.struct("file_name", "record_no", *others)).alias("r"))
        .select("track_id", *[f"r.{c}" for c in others])
    )
    filled = impute_text(impute_median(newest, medians_of=kept), fill=fill)
    return tracks_table(engineer_features(fix_data_types(filled)))


def merge_tracks(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``stored`` with all rows of the track ids of ``current`` replaced by those of ``current``, and the new ones
    added. Merging the same rows again changes nothing."""
    old = join_small(stored, current.select("track_id").distinct(), ["track_id"], "left_anti")
    return old.select(*stored.columns).unionByName(current)


# ---------------------------------------------------------------- stored rollups


def artist_rollup(tracks: DataFrame) -> DataFrame:
    """Per artist: track count (non-null ids), mean popularity (2 decimals), danceability and
    energy (3 decimals), all half to even, and total streams as a whole number."""
    return (
        tracks.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count("track_id").alias("track_count"),
            mean_half_even("popularity", 2).alias("avg_popularity"),
            mean_half_even("danceability", 3).alias("avg_danceability"),
            mean_half_even("energy", 3).alias("avg_energy"),
            F.round(F.sum(F.col("stream_count").cast("decimal(38,6)")), 0).cast("long").alias("total_streams"),
        )
    )


def genre_rollup(tracks: DataFrame) -> DataFrame:
    """Per genre: track count and means of popularity, danceability, energy and tempo, all
    rounded to 2 decimals half to even."""
    return (
        tracks.where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            *[
                mean_half_even(c, 2).alias(f"avg_{c}")
                for c in ("popularity", "danceability", "energy", "tempo")
            ],
        )
    )


# ---------------------------------------------------------------- named queries


def top_artists_by_popularity(tracks: DataFrame, n: int = 10, min_tracks: int = 5) -> DataFrame:
    """The n artists with at least ``min_tracks`` tracks and the highest rounded mean popularity."""
    if n < 0:
        raise ValueError("n must not be negative")
    return (
        artist_rollup(tracks)
        .where(F.col("track_count") >= min_tracks)
        .orderBy(F.col("avg_popularity").desc(), F.col("artist_name").asc())
        .limit(n)
    )


# (output name, source column, decimals) of a genre's audio profile.
PROFILE_MEANS = (
    ("avg_popularity", "popularity", 2),
    ("avg_danceability", "danceability", 3),
    ("avg_energy", "energy", 3),
    ("avg_loudness", "loudness", 2),
    ("avg_instrumentalness", "instrumentalness", 3),
    ("avg_tempo", "tempo", 1),
    ("avg_duration_min", "duration_min", 2),
)


def _profile_aggs(means=PROFILE_MEANS) -> list[Column]:
    return [F.count(F.lit(1)).alias("track_count")] + [
        round_half_away(exact_avg(src), d).alias(name) for name, src, d in means
    ]


def genre_audio_profile(tracks: DataFrame, genre: str) -> DataFrame:
    """One genre's count and rounded audio means; no row for a genre without tracks."""
    return tracks.where(F.col("genre") == F.lit(genre)).groupBy("genre").agg(*_profile_aggs())


def genre_comparison(tracks: DataFrame) -> DataFrame:
    """Every genre's audio profile, by rounded mean popularity (highest first)."""
    return (
        tracks.groupBy("genre")
        .agg(*_profile_aggs())
        .orderBy(F.col("avg_popularity").desc_nulls_last(), F.col("genre").asc_nulls_first())
    )


def with_share(grouped: DataFrame, count_col: str, total: DataFrame, pct_col: str = "percentage") -> DataFrame:
    """Attach count * 100 / total from a one-row total (broadcast: it is one row)."""
    return grouped.crossJoin(F.broadcast(total)).withColumn(
        pct_col, F.col(count_col).cast("double") * F.lit(100.0) / F.col("__total").cast("double")
    ).drop("__total")


def popularity_distribution(tracks: DataFrame) -> DataFrame:
    """Tracks and rounded share per stored tier; other values first, then Low, Medium, High."""
    grouped = tracks.groupBy("popularity_tier").agg(F.count(F.lit(1)).alias("track_count"))
    total = tracks.agg(F.count(F.lit(1)).alias("__total"))
    return (
        with_share(grouped, "track_count", total)
        .withColumn("percentage", round_half_away("percentage", 2))
        .withColumn("__rank", F.coalesce(tier_rank("popularity_tier"), F.lit(0)))
        .orderBy("__rank", F.col("popularity_tier").asc_nulls_first())
        .drop("__rank")
    )


def year_between(lo: int, hi: int, column: str = "release_year") -> Column:
    return F.col(column).isNotNull() & F.col(column).between(F.lit(lo), F.lit(hi))


YEARLY_MEANS = (
    ("avg_popularity", "popularity", 2),
    ("avg_danceability", "danceability", 3),
    ("avg_energy", "energy", 3),
    ("avg_tempo", "tempo", 1),
    ("avg_duration_min", "duration_min", 2),
    ("avg_instrumentalness", "instrumentalness", 3),
)


def yearly_trends(tracks: DataFrame, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Per release year in [lo, hi]: track count and rounded means, ascending by year."""
    return (
        tracks.where(year_between(lo, hi))
        .groupBy("release_year")
        .agg(*_profile_aggs(YEARLY_MEANS))
        .orderBy("release_year")
    )


def top_danceable_tracks(tracks: DataFrame, n: int = 20, min_popularity: float = 50) -> DataFrame:
    """The n tracks with popularity above ``min_popularity`` and the highest rounded danceability."""
    if n < 0:
        raise ValueError("n must not be negative")
    dance = round_half_away("danceability", 3)
    return (
        tracks.where(F.col("popularity") > F.lit(min_popularity))
        .select(
            "track_name",
            "artist_name",
            "genre",
            dance.alias("danceability"),
            round_half_away("energy", 3).alias("energy"),
            "popularity",
            "release_year",
            "track_id",
        )
        .orderBy(
            F.col("danceability").desc_nulls_last(),
            F.col("track_id").asc_nulls_last(),
            "track_name",
            "artist_name",
            "genre",
            "energy",
            "popularity",
            "release_year",
        )
        .limit(n)
        .drop("track_id")
    )


def artist_deep_dive(tracks: DataFrame, term: str) -> DataFrame:
    """Tracks of artists whose name contains ``term`` (case-insensitive; % and _ are
    wildcards), most popular first."""
    return (
        tracks.where(contains_pattern("artist_name", F.lit(term)))
        .select(
            "track_name",
            "album_name",
            "genre",
            "release_year",
            round_half_away("duration_min", 2).alias("duration_min"),
            "popularity",
            "popularity_tier",
            round_half_away("danceability", 3).alias("danceability"),
            round_half_away("energy", 3).alias("energy"),
            round_half_away("loudness", 2).alias("loudness"),
            round_half_away("instrumentalness", 3).alias("instrumentalness"),
            round_half_away("tempo", 1).alias("tempo"),
            "stream_count",
            "explicit",
        )
        .orderBy(F.col("popularity").desc_nulls_last(), "track_name", "album_name")
    )


def popularity_by_genre_year(tracks: DataFrame, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Track count and rounded mean popularity per (release_year, genre) in [lo, hi]."""
    return (
        tracks.where(year_between(lo, hi))
        .groupBy("release_year", "genre")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            round_half_away(exact_avg("popularity"), 2).alias("avg_popularity"),
        )
        .orderBy("release_year", F.col("genre").asc_nulls_first())
    )


# Duration bands by stored minutes, left-closed: (label, lower bound), in order.
DURATION_BANDS = (
    ("< 2 min", None),
    ("2-3 min", 2.0),
    ("3-4 min", 3.0),
    ("4-5 min", 4.0),
    ("5-6 min", 5.0),
    ("6+ min", 6.0),
)


def duration_band(c: str = "duration_min") -> tuple[Column, Column]:
    """(label, order) of the duration band; a missing duration falls in the last band."""
    m = F.col(c)
    label = F.when(m.isNull(), F.lit(DURATION_BANDS[-1][0]))
    order = F.when(m.isNull(), F.lit(len(DURATION_BANDS)))
    for i in range(1, len(DURATION_BANDS)):
        upper = DURATION_BANDS[i][1]
        label = label.when(m < F.lit(upper), F.lit(DURATION_BANDS[i - 1][0]))
        order = order.when(m < F.lit(upper), F.lit(i))
    return label.otherwise(F.lit(DURATION_BANDS[-1][0])), order.otherwise(F.lit(len(DURATION_BANDS)))


def duration_vs_popularity(tracks: DataFrame) -> DataFrame:
    """Track count and rounded mean popularity per one-minute duration band."""
    label, order = duration_band()
    return (
        tracks.withColumns({"duration_range": label, "__order": order})
        .groupBy("duration_range", "__order")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            round_half_away(exact_avg("popularity"), 2).alias("avg_popularity"),
        )
        .orderBy("__order")
        .drop("__order")
    )


def flag_near_best(df: DataFrame, column: str, ratio: float = 0.95, flag: str = "near_best") -> DataFrame:
    """Flag rows whose ``column`` is at least ``ratio`` times the column's maximum."""
    best = df.agg(F.max(column).alias("__best"))
    return (
        df.crossJoin(F.broadcast(best))
        .withColumn(flag, F.coalesce(F.col(column) >= F.lit(ratio) * F.col("__best"), F.lit(False)))
        .drop("__best")
    )


def flag_near_best_durations(tracks: DataFrame, ratio: float = 0.95) -> DataFrame:
    label, order = duration_band()
    bands = (
        tracks.withColumns({"duration_range": label, "__order": order})
        .groupBy("duration_range", "__order")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            round_half_away(exact_avg("popularity"), 2).alias("avg_popularity"),
        )
    )
    return flag_near_best(bands, "avg_popularity", ratio).orderBy("__order").drop("__order")


def explicit_content_analysis(tracks: DataFrame) -> DataFrame:
    """Count and rounded means per explicit value, labelled Explicit (1) or Clean."""
    return (
        tracks.groupBy("explicit")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            round_half_away(exact_avg("popularity"), 2).alias("avg_popularity"),
            round_half_away(exact_avg("danceability"), 3).alias("avg_danceability"),
            round_half_away(exact_avg("energy"), 3).alias("avg_energy"),
        )
        .select(
            F.when(F.col("explicit") == 1, F.lit("Explicit")).otherwise(F.lit("Clean")).alias("content_type"),
            "track_count",
            "avg_popularity",
            "avg_danceability",
            "avg_energy",
        )
    )


def tier_frame(spark, labels: Sequence[str] = TIER_LABELS) -> DataFrame:
    """The fixed (tier_rank, popularity_tier) list, so absent tiers still get a row."""
    return spark.createDataFrame(
        [(i, label) for i, label in enumerate(labels, start=1)],
        "tier_rank int, popularity_tier string",
    )



def _frame_stats(df: DataFrame) -> tuple[int, int]:
    from tunescope.operators.cleaning import missing_cells

    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(missing_cells(df)).alias("missing")).first()
    return int(row["rows"]), int(row["missing"] or 0)


def cleaning_audit(raw: DataFrame, fraction: float = 0.5, fill: str = "Unknown") -> DataFrame:
    """Rows and missing cells (null, or NaN in floating columns) before and after each step of
    :func:`clean_tracks`, columns added, and cells filled by the missing-value step."""
    spark = raw.sparkSession
    s1 = normalize_columns(raw)
    s2 = dedupe_rows(s1)
    kept = stage(drop_sparse_rows(s2, fraction))
    s3 = impute_text(impute_median(kept), fill=fill)
    s4 = fix_data_types(s3)
    s5 = engineer_features(s4)
    frames = [raw, s1, s2, s3, s4, s5]
    stats = [_frame_stats(f) for f in frames]
    kept_missing = _frame_stats(kept)[1]
    names = ["normalize_columns", "remove_duplicates", "handle_missing_values", "fix_data_types", "engineer_features"]
    rows = []
    for i, name in enumerate(names):
        before, after = frames[i], frames[i + 1]
        added = len([c for c in after.columns if c not in before.columns])
        filled = kept_missing - stats[i + 1][1] if name == "handle_missing_values" else 0
        rows.append((i + 1, name, stats[i][0], stats[i + 1][0], stats[i][1], stats[i + 1][1], added, filled))
    return spark.createDataFrame(
        rows,
        "step_no int, step string, rows_before bigint, rows_after bigint, nulls_before bigint, "
        "nulls_after bigint, columns_added int, cells_filled bigint",
    )
