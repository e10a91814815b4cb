"""Jobs over the stored catalogue (``catalog_tracks``): summaries, named queries, dashboard
figures, selections, statistics and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.labels import TIER_LABELS
from tunescope.functions.numeric import exact_avg, mean_half_even_sql
from tunescope.operators import checks, reshape, selection, stats, tracks
from tunescope.operators.clusters import group_alike
from tunescope.operators.ordering import with_global_position
from tunescope.sources.catalogue import load_catalogue as load_catalogue_op
from tunescope.sources.tables import AUDIO_FEATURES, read_table

CATALOGUE = "catalog_tracks"


def _cat(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CATALOGUE)


def _cat_with_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue with the place of each row in its files as ``row_id``."""
    return _cat(spark, base_dir).withColumn("row_id", F.xxhash64("_metadata.file_name", "_metadata.row_index"))


def _headline_artist(df: DataFrame) -> str | None:
    """The catalogue's most-tracked artist (ties: the smaller name); used as a default."""
    row = selection.top_categories(df, "artist_name", 1).first()
    return None if row is None else row["value"]


def _first_artist(df: DataFrame) -> str | None:
    row = df.where(F.col("artist_name").isNotNull()).agg(F.min("artist_name").alias("a")).first()
    return None if row is None else row["a"]


# ------------------------------------------------------------------ summaries and dashboard


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track count, number of genres, first and last release year."""
    return _cat(spark, base_dir).agg(
        F.count(F.lit(1)).alias("track_count"),
        F.count_distinct("genre").alias("genre_count"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks, mean popularity, most frequent genre and the artist with the highest mean
    popularity (no minimum track count); ties go to the smaller text."""
    df = _cat(spark, base_dir)
    head = df.agg(F.count(F.lit(1)).alias("track_count"), exact_avg("popularity").alias("avg_popularity"))
    top_genre = selection.top_categories(df, "genre", 1).select(F.col("value").alias("top_genre"))
    top_artist = (
        df.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(exact_avg("popularity").alias("__m"))
        .orderBy(F.col("__m").desc_nulls_last(), F.col("artist_name").asc())
        .limit(1)
        .select(F.col("artist_name").alias("top_artist"))
    )
    # Each side is one row (or none); a left join keeps the headline row either way.
    return (
        head.join(top_genre, F.lit(True), "left")
        .join(top_artist, F.lit(True), "left")
        .select("track_count", "avg_popularity", "top_genre", "top_artist")
    )


def top_artists_live(spark: SparkSession, base_dir: str, n: int = 10, min_tracks: int = 5) -> DataFrame:
    """The n artists with the highest unrounded mean popularity among those with enough tracks."""
    return (
        _cat(spark, base_dir)
        .where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(exact_avg("popularity").alias("avg_pop"), F.count("track_id").alias("tracks"))
        .where(F.col("tracks") >= min_tracks)
        .orderBy(F.col("avg_pop").desc_nulls_last(), F.col("artist_name").asc())
        .limit(n)
    )


def category_share(spark: SparkSession, base_dir: str, column: str = "genre") -> DataFrame:
    """Count and percentage per non-missing value of a category column ('nan' is missing)."""
    df = _cat(spark, base_dir)
    valued = df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("nan"))).select(F.col(column).alias("value"))
    grouped = valued.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    total = valued.agg(F.count(F.lit(1)).alias("__total"))
    return tracks.with_share(grouped, "count", total).orderBy(F.col("count").desc(), "value")


def distinct_values(spark: SparkSession, base_dir: str, column: str = "artist_name") -> DataFrame:
    """Sorted distinct values of a column with their 1-based position (code-point order).

    Positions come from range-partition offsets, so the artist list is never sorted in one task.
    """
    values = _cat(spark, base_dir).where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    numbered = with_global_position(values, ["value"])
    return numbered.select((F.col("position") + 1).cast("int").alias("position"), "value").orderBy("position")


def yearly_popularity_band(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Per release year in [lo, hi]: mean popularity, its sample deviation and the band around it."""
    return stats.yearly_band(_cat(spark, base_dir), lo, hi)


def genre_volume_by_year(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025, k: int = 5) -> DataFrame:
    """Track counts per (year, genre) for the k most frequent genres of the whole table."""
    df = _cat(spark, base_dir)
    kept = selection.keep_top_categories(df, "genre", k)
    return (
        selection.range_filter(kept, "release_year", lo, hi)
        .groupBy("release_year", "genre")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("release_year", "genre")
    )


def features_by_year(
    spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Yearly means of the audio features within [lo, hi]."""
    df = selection.range_filter(_cat(spark, base_dir), "release_year", lo, hi)
    return df.groupBy("release_year").agg(*[exact_avg(f).alias(f) for f in features]).orderBy("release_year")


def features_by_tier(
    spark: SparkSession, base_dir: str, features: Sequence[str] = ("danceability", "energy", "instrumentalness")
) -> DataFrame:
    """Means per popularity tier, always Low, Medium, High (a missing tier has null means)."""
    df = _cat(spark, base_dir).where(F.col("popularity_tier").isin(list(TIER_LABELS)))
    means = df.groupBy("popularity_tier").agg(*[exact_avg(f).alias(f) for f in features])
    tiers = tracks.tier_frame(spark)
    return tiers.join(means, "popularity_tier", "left").select("tier_rank", "popularity_tier", *features).orderBy("tier_rank")


def artist_card(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Card for one artist (exact name; default: the most-tracked artist). One row even when
    the artist has no tracks."""
    df = _cat(spark, base_dir)
    name = name if name is not None else _headline_artist(df)
    rows = df.where(F.col("artist_name") == F.lit(name))
    return rows.agg(
        F.count(F.lit(1)).alias("track_count"),
        exact_avg("popularity").alias("avg_popularity"),
        F.count_distinct("genre").alias("genre_count"),
        exact_avg("danceability").alias("avg_danceability"),
        exact_avg("energy").alias("avg_energy"),
        exact_avg("instrumentalness").alias("avg_instrumentalness"),
    ).select(
        F.lit(name).cast("string").alias("artist_name"),
        "track_count",
        "avg_popularity",
        "genre_count",
        "avg_danceability",
        "avg_energy",
        "avg_instrumentalness",
    )


HEAD_TO_HEAD_FEATURES = ("popularity", "danceability", "energy", "loudness", "instrumentalness", "tempo", "duration_min")


def head_to_head(spark: SparkSession, base_dir: str, artist1: str | None = None, artist2: str | None = None) -> DataFrame:
    """Two artists' means side by side (defaults: the most-tracked artist and the first name)."""
    df = _cat(spark, base_dir)
    artist1 = artist1 if artist1 is not None else _headline_artist(df)
    artist2 = artist2 if artist2 is not None else _first_artist(df)
    pair = df.where(F.col("artist_name").isin([artist1, artist2]))
    a1 = F.col("artist_name") == F.lit(artist1)
    a2 = F.col("artist_name") == F.lit(artist2)
    row = pair.agg(
        *[exact_avg(F.when(a1, F.col(f))).alias(f"{f}__1") for f in HEAD_TO_HEAD_FEATURES],
        *[exact_avg(F.when(a2, F.col(f))).alias(f"{f}__2") for f in HEAD_TO_HEAD_FEATURES],
    )
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.col(f"{f}__1").alias("artist1_mean"), F.col(f"{f}__2").alias("artist2_mean"))
            for f in HEAD_TO_HEAD_FEATURES
        ]
    )
    return row.select(F.explode(entries).alias("__e")).select("__e.*")


# ------------------------------------------------------------------ named queries


def top_artists_by_popularity(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n artists with at least five tracks and the highest rounded mean popularity (ties by
    name), with their stored-rollup figures."""
    return tracks.top_artists_by_popularity(_cat(spark, base_dir), n)


def genre_audio_profile(spark: SparkSession, base_dir: str, genre: str = "Jazz") -> DataFrame:
    """One genre's track count and rounded audio means; no row when the genre has no tracks."""
    return tracks.genre_audio_profile(_cat(spark, base_dir), genre)


def popularity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks and rounded percentage per stored popularity tier, in Low, Medium, High order."""
    return tracks.popularity_distribution(_cat(spark, base_dir))


def yearly_trends(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Per release year in [lo, hi]: track count and rounded audio means, by year."""
    return tracks.yearly_trends(_cat(spark, base_dir), lo, hi)


def top_danceable_tracks(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n tracks above popularity 50 with the highest rounded danceability."""
    return tracks.top_danceable_tracks(_cat(spark, base_dir), n)


def genre_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every genre's audio profile, most popular first."""
    return tracks.genre_comparison(_cat(spark, base_dir))


def artist_deep_dive(spark: SparkSession, base_dir: str, term: str | None = None) -> DataFrame:
    """Tracks of artists whose name contains ``term`` (default: the first word of the
    most-tracked artist's name)."""
    df = _cat(spark, base_dir)
    if term is None:
        top = _headline_artist(df) or ""
        term = top.split(" ")[0].lower() if top else ""
    return tracks.artist_deep_dive(df, term)


def popularity_by_genre_year(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Track count and rounded mean popularity per (release year, genre) in [lo, hi]."""
    return tracks.popularity_by_genre_year(_cat(spark, base_dir), lo, hi)


def duration_vs_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track count and rounded mean popularity per one-minute duration band."""
    return tracks.duration_vs_popularity(_cat(spark, base_dir))


def flag_near_best_durations(spark: SparkSession, base_dir: str, ratio: float = 0.95) -> DataFrame:
    """The duration bands with a flag for a rounded mean within ``ratio`` of the best band's."""
    return tracks.flag_near_best_durations(_cat(spark, base_dir), ratio)


def explicit_content_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explicit against clean tracks: counts and rounded means."""
    return tracks.explicit_content_analysis(_cat(spark, base_dir))


# ------------------------------------------------------------------ selections and rankings


def explorer_filter(
    spark: SparkSession,
    base_dir: str,
    genres: Sequence[str] | None = None,
    years: tuple[int, int] = (2018, 2025),
    popularity: tuple[float, float] = (0, 100),
) -> DataFrame:
    """The explorer's selection: chosen genres (default: the first five), a year range and a
    popularity range, all inclusive."""
    return selection.explorer_filter(_cat(spark, base_dir), genres, years, popularity)


def release_year_range(spark: SparkSession, base_dir: str, lo: int = 2015, hi: int = 2025) -> DataFrame:
    """Tracks released in [lo, hi]; unknown years are left out."""
    return selection.range_filter(_cat(spark, base_dir), "release_year", lo, hi)


def popularity_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks in the high (>= 67) or low (<= 33) popularity cohort, labelled."""
    return selection.popularity_cohorts(_cat(spark, base_dir))


def keep_top_genres(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Tracks of the k most frequent genres of the whole catalogue."""
    return selection.keep_top_categories(_cat(spark, base_dir), "genre", k)


def top_by_count(spark: SparkSession, base_dir: str, column: str = "artist_name", k: int = 15) -> DataFrame:
    """The k most frequent values of a column (default: the 15 artists with most tracks)."""
    return selection.top_categories(_cat(spark, base_dir), column, k).orderBy("rank")


def top_by_mean(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k genres with the highest mean popularity, listed from lowest to highest."""
    return selection.top_by_mean(_cat(spark, base_dir), "genre", "popularity", k)


def most_consistent_artists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k prolific artists (ten or more tracks) whose popularity varies least."""
    return stats.most_consistent_artists(_cat(spark, base_dir), k)


def artist_tracks(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """One artist's tracks, most popular first (default: the most-tracked artist)."""
    df = _cat(spark, base_dir)
    name = name if name is not None else _headline_artist(df)
    return selection.artist_tracks(df, name)


def sample_rows(spark: SparkSession, base_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable seeded sample of exactly min(n, rows) catalogue rows."""
    return selection.sample_rows(_cat_with_row_ids(spark, base_dir), n, seed, "row_id")


def pairwise_points(spark: SparkSession, base_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Pair-plot points of a seeded sample for every lower-triangle pair of four audio features."""
    return selection.pairwise_points(_cat_with_row_ids(spark, base_dir), n, seed, row_id="row_id")


def load_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored catalogue with real dates, nulls for stored 'nan' text, boolean flags and tier ranks."""
    return load_catalogue_op(_cat(spark, base_dir))


# ------------------------------------------------------------------ statistics


def histogram(spark: SparkSession, base_dir: str, column: str = "popularity", bins: int = 50) -> DataFrame:
    """Equal-width histogram of a column (every bin listed) with its exact mean and median."""
    return stats.histogram(_cat(spark, base_dir), column, bins)


def grouped_histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Popularity histogram per popularity tier on shared edges."""
    return stats.grouped_histogram(_cat(spark, base_dir), "popularity", "popularity_tier", TIER_LABELS, bins)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of the five audio features."""
    return stats.box_stats(_cat(spark, base_dir))


def density_1d(spark: SparkSession, base_dir: str, column: str = "popularity", points: int = 200) -> DataFrame:
    """Gaussian kernel density of a column on an even grid (Scott's bandwidth)."""
    return stats.density_1d(_cat(spark, base_dir), column, points)


def density_2d(spark: SparkSession, base_dir: str, grid: int = 40) -> DataFrame:
    """Danceability-energy density of the high and the low popularity cohort."""
    df = _cat(spark, base_dir)
    pop = F.col("popularity")
    labelled = df.withColumn("cohort", F.when(pop >= 67, F.lit("high")).when(pop <= 33, F.lit("low")))
    return stats.density_2d(labelled.where(F.col("cohort").isNotNull()), grid=grid)


def violin_stats(spark: SparkSession, base_dir: str, k: int = 5, points: int = 100) -> DataFrame:
    """Per top-k genre (frequency order): the popularity density curve (grid 2 bandwidths past
    the data) joined with its box figures."""
    df = _cat(spark, base_dir)
    top = selection.top_categories(df, "genre", k).select(F.col("value").alias("genre"), F.col("rank").alias("genre_rank"))
    kept = df.join(F.broadcast(top.select("genre")), "genre", "left_semi")
    curves = stats.density_1d(kept, "popularity", points, cut=2.0, group_col="genre")
    boxes = stats.box_stats(kept, ["popularity"], group_col="genre").drop("feature")
    return (
        curves.join(F.broadcast(top), "genre")
        .join(boxes, "genre")
        .orderBy("genre_rank", "point_no")
    )


CORRELATION_COLUMNS = (
    "popularity",
    "danceability",
    "energy",
    "loudness",
    "instrumentalness",
    "tempo",
    "duration_min",
    "stream_millions",
)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations among eight numeric columns, every ordered pair."""
    return stats.correlation_matrix(_cat(spark, base_dir), CORRELATION_COLUMNS)


TARGET_FEATURES = ("danceability", "energy", "loudness", "instrumentalness", "tempo", "duration_min")


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of six audio features with popularity, ranked from most negative."""
    return stats.target_correlation(_cat(spark, base_dir), TARGET_FEATURES, "popularity")


def artist_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist: track count, mean popularity, its spread, and the prolific / one-hit cohort."""
    return stats.artist_consistency(_cat(spark, base_dir))


def cohort_histograms(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Histograms of prolific artists' spread and of one-hit artists' popularity."""
    return stats.cohort_histograms(_cat(spark, base_dir), bins)


def cohort_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of six audio features in the high and the low popularity cohort."""
    return stats.cohort_profile(_cat(spark, base_dir), TARGET_FEATURES)


def trend_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre, the least-squares trend of its yearly rounded mean popularity, ranked."""
    yearly = tracks.popularity_by_genre_year(_cat(spark, base_dir))
    return stats.trend_slopes(yearly, "genre")


def sweet_spot_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many high-popularity tracks are both danceable (> 0.5) and energetic (> 0.4)."""
    return stats.sweet_spot_share(_cat(spark, base_dir))


def cohort_quartile_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of danceability and energy among high-popularity tracks."""
    return stats.cohort_quartile_range(_cat(spark, base_dir))


def moving_average(spark: SparkSession, base_dir: str, size: int = 300) -> DataFrame:
    """Centred moving mean of popularity over tracks sorted by duration, mirrored at the ends."""
    return stats.moving_average(_cat(spark, base_dir), "popularity", ("duration_min", "track_id", "popularity"), size)


# ------------------------------------------------------------------ pivots


def pivot_genre_volume(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Year by top-genre track counts (2015-2025), empty cells as 0."""
    return reshape.pivot_genre_volume(_cat(spark, base_dir), k)


def pivot_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year by month mean danceability (2015-2025), empty cells null."""
    return reshape.pivot_year_month(_cat(spark, base_dir))


def pivot_genre_popularity(spark: SparkSession, base_dir: str, genres: Sequence[str] = reshape.TREND_GENRES) -> DataFrame:
    """Yearly rounded mean popularity of five named genres, one column each."""
    yearly = tracks.popularity_by_genre_year(_cat(spark, base_dir))
    return reshape.pivot_long(yearly, "release_year", "genre", "avg_popularity", list(genres))


def recheck_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published findings with their present figures, and whether each still holds."""
    return checks.recheck_findings(_cat(spark, base_dir), TARGET_FEATURES)


def mood_groups(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """Every track with its mood, one of ``k`` groups of tracks that sound alike whatever their genre, for playlists."""
    df = _cat(spark, base_dir).select("track_id", "track_name", "artist_name", "genre", *AUDIO_FEATURES)
    return group_alike(df, AUDIO_FEATURES, k, "mood")


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each statement states what the job of the same name returns, over the tables registered as
# views under their names; the tests run them in DuckDB and compare the rows with the job's.

_EXACT_AVG = "(sum(CAST({c} AS DECIMAL(38,12)))::DOUBLE / count({c}))"


def _avg(c: str) -> str:
    return _EXACT_AVG.format(c=c)


def _away(expr: str, d: int) -> str:
    return f"(round(({expr}) * {10**d}) / {10**d})"


DATASET_SUMMARY_SQL = """
SELECT count(*) AS track_count, count(DISTINCT genre) AS genre_count,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM catalog_tracks
"""

TOP_ARTISTS_BY_POPULARITY_SQL = f"""
SELECT artist_name, count(track_id) AS track_count,
       {mean_half_even_sql('popularity', 2)} AS avg_popularity,
       {mean_half_even_sql('danceability', 3)} AS avg_danceability,
       {mean_half_even_sql('energy', 3)} AS avg_energy,
       CAST(round(sum(CAST(stream_count AS DECIMAL(38,6))), 0) AS BIGINT) AS total_streams
FROM catalog_tracks WHERE artist_name IS NOT NULL
GROUP BY artist_name HAVING count(*) >= 5
ORDER BY avg_popularity DESC, artist_name LIMIT 10
"""

_PROFILE = ", ".join(
    [
        "count(*) AS track_count",
        f"{_away(_avg('popularity'), 2)} AS avg_popularity",
        f"{_away(_avg('danceability'), 3)} AS avg_danceability",
        f"{_away(_avg('energy'), 3)} AS avg_energy",
        f"{_away(_avg('loudness'), 2)} AS avg_loudness",
        f"{_away(_avg('instrumentalness'), 3)} AS avg_instrumentalness",
        f"{_away(_avg('tempo'), 1)} AS avg_tempo",
        f"{_away(_avg('duration_min'), 2)} AS avg_duration_min",
    ]
)

GENRE_AUDIO_PROFILE_SQL = f"SELECT genre, {_PROFILE} FROM catalog_tracks WHERE genre = 'Jazz' GROUP BY genre"

GENRE_COMPARISON_SQL = f"SELECT genre, {_PROFILE} FROM catalog_tracks GROUP BY genre"

POPULARITY_DISTRIBUTION_SQL = f"""
SELECT popularity_tier, count(*) AS track_count,
       {_away('count(*) * 100.0 / (SELECT count(*) FROM catalog_tracks)', 2)} AS percentage
FROM catalog_tracks GROUP BY popularity_tier
"""

YEARLY_TRENDS_SQL = f"""
SELECT release_year, count(*) AS track_count,
       {_away(_avg('popularity'), 2)} AS avg_popularity,
       {_away(_avg('danceability'), 3)} AS avg_danceability,
       {_away(_avg('energy'), 3)} AS avg_energy,
       {_away(_avg('tempo'), 1)} AS avg_tempo,
       {_away(_avg('duration_min'), 2)} AS avg_duration_min,
       {_away(_avg('instrumentalness'), 3)} AS avg_instrumentalness
FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025 GROUP BY release_year
"""

POPULARITY_BY_GENRE_YEAR_SQL = f"""
SELECT release_year, genre, count(*) AS track_count, {_away(_avg('popularity'), 2)} AS avg_popularity
FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025 GROUP BY release_year, genre
"""

_BAND = """CASE WHEN duration_min IS NULL THEN '6+ min' WHEN duration_min < 2 THEN '< 2 min'
  WHEN duration_min < 3 THEN '2-3 min' WHEN duration_min < 4 THEN '3-4 min'
  WHEN duration_min < 5 THEN '4-5 min' WHEN duration_min < 6 THEN '5-6 min' ELSE '6+ min' END"""

DURATION_VS_POPULARITY_SQL = f"""
SELECT {_BAND} AS duration_range, count(*) AS track_count, {_away(_avg('popularity'), 2)} AS avg_popularity
FROM catalog_tracks GROUP BY 1
"""

FLAG_NEAR_BEST_DURATIONS_SQL = f"""
WITH b AS ({DURATION_VS_POPULARITY_SQL})
SELECT duration_range, track_count, avg_popularity,
       avg_popularity >= 0.95 * (SELECT max(avg_popularity) FROM b) AS near_best
FROM b
"""

EXPLICIT_CONTENT_ANALYSIS_SQL = f"""
SELECT CASE WHEN explicit = 1 THEN 'Explicit' ELSE 'Clean' END AS content_type, count(*) AS track_count,
       {_away(_avg('popularity'), 2)} AS avg_popularity,
       {_away(_avg('danceability'), 3)} AS avg_danceability,
       {_away(_avg('energy'), 3)} AS avg_energy
FROM catalog_tracks GROUP BY explicit
"""

TOP_DANCEABLE_TRACKS_SQL = f"""
SELECT track_name, artist_name, genre, {_away('danceability', 3)} AS danceability,
       {_away('energy', 3)} AS energy, popularity, release_year
FROM catalog_tracks WHERE popularity > 50
ORDER BY 4 DESC, track_id, track_name, artist_name, genre, 5, popularity, release_year LIMIT 20
"""

_HEADLINE = "(SELECT artist_name FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"

ARTIST_DEEP_DIVE_SQL = f"""
SELECT track_name, album_name, genre, release_year, {_away('duration_min', 2)} AS duration_min, popularity,
       popularity_tier, {_away('danceability', 3)} AS danceability, {_away('energy', 3)} AS energy,
       {_away('loudness', 2)} AS loudness, {_away('instrumentalness', 3)} AS instrumentalness,
       {_away('tempo', 1)} AS tempo, stream_count, explicit
FROM catalog_tracks
WHERE lower(artist_name) LIKE '%' || lower(split_part({_HEADLINE}, ' ', 1)) || '%'
"""

OVERVIEW_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM catalog_tracks) AS track_count,
       (SELECT {_avg('popularity')} FROM catalog_tracks) AS avg_popularity,
       (SELECT genre FROM catalog_tracks WHERE genre IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_genre,
       (SELECT artist_name FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY 1
        ORDER BY {_avg('popularity')} DESC, 1 LIMIT 1) AS top_artist
"""

TOP_ARTISTS_LIVE_SQL = f"""
SELECT artist_name, {_avg('popularity')} AS avg_pop, count(track_id) AS tracks
FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(track_id) >= 5
ORDER BY 2 DESC, 1 LIMIT 10
"""

CATEGORY_SHARE_SQL = """
SELECT genre AS value, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM catalog_tracks WHERE genre IS NOT NULL AND genre <> 'nan' GROUP BY 1
"""

DISTINCT_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT artist_name AS value FROM catalog_tracks WHERE artist_name IS NOT NULL)
"""

YEARLY_POPULARITY_BAND_SQL = f"""
SELECT release_year, {_avg('popularity')} AS mean, stddev_samp(popularity) AS std,
       {_avg('popularity')} - stddev_samp(popularity) AS lower, {_avg('popularity')} + stddev_samp(popularity) AS upper
FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025 GROUP BY 1
"""

_TOP5 = "(SELECT genre FROM catalog_tracks WHERE genre IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)"

GENRE_VOLUME_BY_YEAR_SQL = f"""
SELECT release_year, genre, count(*) AS count FROM catalog_tracks
WHERE release_year BETWEEN 2015 AND 2025 AND genre IN {_TOP5} GROUP BY 1, 2
"""

FEATURES_BY_YEAR_SQL = f"""
SELECT release_year, {_avg('danceability')} AS danceability, {_avg('energy')} AS energy,
       {_avg('loudness')} AS loudness, {_avg('instrumentalness')} AS instrumentalness, {_avg('tempo')} AS tempo
FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025 GROUP BY 1
"""

FEATURES_BY_TIER_SQL = f"""
SELECT t.tier_rank, t.popularity_tier, m.danceability, m.energy, m.instrumentalness
FROM (VALUES (1, 'Low'), (2, 'Medium'), (3, 'High')) t(tier_rank, popularity_tier)
LEFT JOIN (SELECT popularity_tier, {_avg('danceability')} AS danceability, {_avg('energy')} AS energy,
                  {_avg('instrumentalness')} AS instrumentalness
           FROM catalog_tracks GROUP BY 1) m USING (popularity_tier)
"""

ARTIST_CARD_SQL = f"""
SELECT {_HEADLINE} AS artist_name, count(*) AS track_count, {_avg('popularity')} AS avg_popularity,
       count(DISTINCT genre) AS genre_count, {_avg('danceability')} AS avg_danceability,
       {_avg('energy')} AS avg_energy, {_avg('instrumentalness')} AS avg_instrumentalness
FROM catalog_tracks WHERE artist_name = {_HEADLINE}
"""

RELEASE_YEAR_RANGE_SQL = "SELECT * FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025"

POPULARITY_COHORTS_SQL = """
SELECT track_id, artist_name, popularity, CASE WHEN popularity >= 67 THEN 'high' ELSE 'low' END AS cohort
FROM catalog_tracks WHERE popularity >= 67 OR popularity <= 33
"""

KEEP_TOP_GENRES_SQL = f"SELECT * FROM catalog_tracks WHERE genre IN {_TOP5}"

EXPLORER_FILTER_SQL = """
SELECT * FROM catalog_tracks
WHERE genre IN (SELECT DISTINCT genre FROM catalog_tracks WHERE genre IS NOT NULL ORDER BY 1 LIMIT 5)
  AND release_year BETWEEN 2018 AND 2025 AND popularity BETWEEN 0 AND 100
"""

TOP_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artist_name) AS INTEGER) AS rank,
       artist_name AS value, count(*) AS count
FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY artist_name ORDER BY count(*) DESC, artist_name LIMIT 15
"""

MOST_CONSISTENT_ARTISTS_SQL = f"""
SELECT artist_name, count(*) AS track_count, {_avg('popularity')} AS avg_pop, stddev_samp(popularity) AS std_pop
FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
ORDER BY 4, 1 LIMIT 10
"""

ARTIST_TRACKS_SQL = f"""
SELECT track_name, genre, release_year, popularity, danceability, energy
FROM catalog_tracks WHERE artist_name = {_HEADLINE}
"""

ARTIST_CONSISTENCY_SQL = f"""
SELECT artist_name, count(*) AS track_count, {_avg('popularity')} AS avg_pop,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(popularity) END AS std_pop,
       CASE WHEN count(*) >= 10 THEN 'prolific' WHEN count(*) = 1 THEN 'one_hit' END AS cohort
FROM catalog_tracks WHERE artist_name IS NOT NULL GROUP BY 1
"""

COHORT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_avg(f'CASE WHEN popularity >= 67 THEN {f} END')} AS high_mean, "
    f"{_avg(f'CASE WHEN popularity <= 33 THEN {f} END')} AS low_mean FROM catalog_tracks"
    for f in TARGET_FEATURES
)

SWEET_SPOT_SHARE_SQL = """
SELECT count(*) AS high_count, count(*) FILTER (WHERE danceability > 0.5 AND energy > 0.4) AS sweet_count,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE danceability > 0.5 AND energy > 0.4) * 100.0 / count(*) END AS sweet_pct
FROM catalog_tracks WHERE popularity >= 67
"""

COHORT_QUARTILE_RANGE_SQL = """
SELECT 'danceability' AS feature, quantile_cont(danceability, 0.25) AS q25, quantile_cont(danceability, 0.75) AS q75
FROM catalog_tracks WHERE popularity >= 67
UNION ALL
SELECT 'energy', quantile_cont(energy, 0.25), quantile_cont(energy, 0.75) FROM catalog_tracks WHERE popularity >= 67
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
WITH v AS (SELECT {f} AS v FROM catalog_tracks WHERE {f} IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh FROM v, q)
SELECT '{f}' AS feature, n AS count, q1, med AS median, q3, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM v WHERE v < wl) AS outliers_low, (SELECT count(*) FROM v WHERE v > wh) AS outliers_high
FROM q, w)"""
    for f in AUDIO_FEATURES
)

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS x, '{y}' AS y, "
    + (
        f"CASE WHEN stddev_samp({x}) > 0 THEN 1.0 END AS r FROM catalog_tracks"
        if x == y
        else f"CASE WHEN stddev_samp({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND stddev_samp({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
        f"THEN corr({x}, {y}) END AS r FROM catalog_tracks"
    )
    for x in CORRELATION_COLUMNS
    for y in CORRELATION_COLUMNS
)

TARGET_CORRELATION_SQL = (
    "SELECT feature, r, CAST(row_number() OVER (ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank, "
    "coalesce(r > 0, false) AS positive FROM ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, corr({f}, popularity) AS r FROM catalog_tracks" for f in TARGET_FEATURES)
    + ")"
)

TREND_SLOPES_SQL = f"""
WITH y AS ({POPULARITY_BY_GENRE_YEAR_SQL}),
n AS (SELECT genre, avg_popularity, (row_number() OVER (PARTITION BY genre ORDER BY release_year) - 1)::DOUBLE AS x FROM y),
s AS (SELECT genre, regr_slope(avg_popularity, x) AS slope FROM n GROUP BY genre HAVING count(*) >= 3)
SELECT genre, slope, CASE WHEN slope >= 0 THEN 'rising' ELSE 'declining' END AS trend,
       CAST(row_number() OVER (ORDER BY slope, genre) AS INTEGER) AS rank FROM s
"""

PIVOT_GENRE_POPULARITY_SQL = f"""
WITH y AS ({POPULARITY_BY_GENRE_YEAR_SQL})
SELECT release_year,
       max(avg_popularity) FILTER (WHERE genre = 'Metal') AS Metal,
       max(avg_popularity) FILTER (WHERE genre = 'Jazz') AS Jazz,
       max(avg_popularity) FILTER (WHERE genre = 'Hip-Hop') AS Hip_Hop,
       max(avg_popularity) FILTER (WHERE genre = 'Pop') AS Pop,
       max(avg_popularity) FILTER (WHERE genre = 'Rock') AS Rock
FROM y GROUP BY release_year
"""

PIVOT_YEAR_MONTH_SQL = "SELECT release_year, " + ", ".join(
    f"{_avg(f'CASE WHEN release_month = {m} THEN danceability END')} AS {label}"
    for m, label in enumerate(reshape.MONTH_LABELS, 1)
) + " FROM catalog_tracks WHERE release_year BETWEEN 2015 AND 2025 AND release_month IS NOT NULL GROUP BY 1"

PIVOT_GENRE_VOLUME_SQL = """
WITH t AS (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS rk FROM catalog_tracks
           WHERE genre IS NOT NULL GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 5)
SELECT release_year, """ + ", ".join(
    f"count(*) FILTER (WHERE rk = {i}) AS top{i}" for i in range(1, 6)
) + """
FROM catalog_tracks c JOIN t USING (genre) WHERE release_year BETWEEN 2015 AND 2025 GROUP BY 1
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT popularity AS v FROM catalog_tracks WHERE popularity IS NOT NULL),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             sum(CAST(v AS DECIMAL(38,12)))::DOUBLE / count(v) AS mean, quantile_cont(v, 0.5) AS median FROM v),
b AS (SELECT range::INTEGER AS bin FROM range(1, 51)),
e AS (SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS lower, lo + bin * (hi - lo) / 50 AS upper, mean, median FROM b, s)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= e.lower AND (v.v < e.upper OR (e.bin = 50 AND v.v <= e.upper))) AS count,
       mean, median
FROM e
"""

MOVING_AVERAGE_SQL = """
WITH s AS (SELECT duration_min, popularity, row_number() OVER (ORDER BY duration_min, track_id, popularity) - 1 AS position
           FROM catalog_tracks),
n AS (SELECT count(*) AS n FROM s),
w AS (SELECT s.position, o.off FROM s, range(-150, 150) o(off)),
m AS (SELECT w.position, CASE WHEN w.position + w.off < 0 THEN -(w.position + w.off) - 1
                              WHEN w.position + w.off >= n.n THEN 2 * n.n - (w.position + w.off) - 1
                              ELSE w.position + w.off END AS src FROM w, n)
SELECT s.position, s.duration_min, s.popularity, avg(v.popularity) AS smoothed
FROM m JOIN s v ON v.position = m.src JOIN s ON s.position = m.position
GROUP BY s.position, s.duration_min, s.popularity
"""

TOP_BY_MEAN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_popularity ASC, genre DESC) AS INTEGER) AS position, genre, avg_popularity
FROM (SELECT genre, {_avg('popularity')} AS avg_popularity FROM catalog_tracks WHERE genre IS NOT NULL
      GROUP BY genre ORDER BY 2 DESC, 1 LIMIT 10)
"""

LOAD_CATALOGUE_SQL = """
SELECT track_id, track_name, artist_name, album_name,
       CASE WHEN regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       release_year, release_month, nullif(genre, 'nan') AS genre, duration_ms, duration_min, popularity,
       nullif(popularity_tier, 'nan') AS popularity_tier, danceability, is_danceable <> 0 AS is_danceable, energy,
       nullif(energy_level, 'nan') AS energy_level, key, loudness, mode, instrumentalness, tempo, stream_count,
       stream_millions, nullif(country, 'nan') AS country, explicit <> 0 AS explicit, nullif(label, 'nan') AS label,
       CASE popularity_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS tier_rank
FROM catalog_tracks
"""


def _histogram_sql(values: str, keys: str, edge_keys: str, bins: int) -> str:
    """Brute-force equal-width histogram: every bin listed, value v in bin i when
    lower <= v < upper (the last bin also holds the maximum)."""
    on = " AND ".join(f"v.{k} = e.{k}" for k in edge_keys.split(", ") if k) or "TRUE"
    ksel = ", ".join(f"e.{k}" for k in keys.split(", ") if k)
    group = f"GROUP BY {edge_keys}" if edge_keys else ""
    kcols = "".join(f"p.{k}, " for k in keys.split(", ") if k)
    return f"""
WITH v AS ({values}),
s AS (SELECT {edge_keys + ',' if edge_keys else ''}
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM v {group}),
p AS (SELECT DISTINCT {keys if keys else '1 AS one'} FROM v),
e AS (SELECT {kcols}b.range::INTEGER AS bin, lo + (b.range - 1) * (hi - lo) / {bins} AS lower,
             lo + b.range * (hi - lo) / {bins} AS upper
      FROM p JOIN s ON {' AND '.join(f'p.{k} = s.{k}' for k in edge_keys.split(', ') if k) or 'TRUE'}, range(1, {bins + 1}) b)
SELECT {ksel + ', ' if ksel else ''}e.bin, e.lower, e.upper,
       (SELECT count(*) FROM v WHERE {' AND '.join(f'v.{k} = e.{k}' for k in keys.split(', ') if k) or 'TRUE'}
          AND v.v >= e.lower AND (v.v < e.upper OR (e.bin = {bins} AND v.v <= e.upper))) AS count
FROM e
"""


GROUPED_HISTOGRAM_SQL = _histogram_sql(
    "SELECT popularity_tier, popularity AS v FROM catalog_tracks WHERE popularity_tier IN ('Low', 'Medium', 'High') "
    "AND popularity IS NOT NULL",
    "popularity_tier",
    "",
    50,
)

COHORT_HISTOGRAMS_SQL = f"""
WITH h AS ({_histogram_sql(
    "SELECT cohort, CASE WHEN cohort = 'prolific' THEN std_pop ELSE avg_pop END AS v FROM ("
    + ARTIST_CONSISTENCY_SQL + ") WHERE cohort IS NOT NULL",
    "cohort", "cohort", 30)})
SELECT h.cohort, h.bin, h.lower, h.upper, h.count,
       (SELECT count(*) FROM ({ARTIST_CONSISTENCY_SQL}) a WHERE a.cohort = h.cohort) AS cohort_size
FROM h
"""

DENSITY_1D_SQL = """
WITH v AS (SELECT popularity AS v FROM catalog_tracks WHERE popularity IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM v),
g AS (SELECT range::INTEGER AS point_no, lo - 3 * h + (range - 1) * (hi - lo + 6 * h) / 199 AS x, n, h
      FROM s, range(1, 201) WHERE h > 0 AND n >= 2)
SELECT point_no, x, sum(exp(-0.5 * pow((x - v.v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point_no, x, n, h
"""

RECHECK_FINDINGS_SQL = """
WITH r AS (
  SELECT corr(danceability, popularity) AS d, corr(instrumentalness, popularity) AS i,
         greatest(corr(energy, popularity), corr(loudness, popularity), corr(tempo, popularity), corr(duration_min, popularity)) AS o
  FROM catalog_tracks),
g AS (SELECT release_year AS y, avg(popularity) AS m FROM catalog_tracks
      WHERE release_year BETWEEN 2015 AND 2025 AND genre <> 'Unknown' GROUP BY release_year, genre),
s AS (SELECT regr_slope(gap, y) AS v FROM (SELECT y, max(m) - min(m) AS gap FROM g GROUP BY y)),
b AS (SELECT duration_min >= 3 AND duration_min < 4 AS here, avg(popularity) AS m FROM catalog_tracks
      GROUP BY here, greatest(least(floor(duration_min), 6), 1)),
a AS (SELECT count(*) AS n, avg(popularity) AS m FROM catalog_tracks GROUP BY artist_name),
c AS (SELECT avg(m) FILTER (WHERE n >= 10) - avg(m) FILTER (WHERE n = 1) AS v FROM a)
SELECT 'danceability_leads' AS finding, d AS figure, d > 0 AND d >= greatest(i, o) AS holds FROM r
UNION ALL SELECT 'genre_gap_narrows', v, v < 0 FROM s
UNION ALL SELECT 'three_to_four_minutes', max(m) FILTER (WHERE here), max(m) FILTER (WHERE here) >= max(m) FROM b
UNION ALL SELECT 'instrumentalness_hurts', i, i < 0 FROM r
UNION ALL SELECT 'consistency_pays', v, v > 0 FROM c
"""
