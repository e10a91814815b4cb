"""Jobs over the raw track feed (``track_rows``): cleaning steps, derived columns and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.functions.numeric import mean_half_even_sql
from tunescope.operators import checks, cleaning, features, profiling, selection
from tunescope.operators.drift import column_drift
from tunescope.operators.regression import linear_fit
from tunescope.operators.tracks import clean_tracks as clean_tracks_op
from tunescope.operators.tracks import cleaning_audit as cleaning_audit_op
from tunescope.sources.tables import AUDIO_FEATURES, read_table

RAW = "track_rows"
#: Columns whose values should not shift between deliveries.
MEASURES = ("duration_ms", "popularity", *AUDIO_FEATURES, "stream_count")
CATEGORIES = ("genre", "country", "label", "key", "mode", "explicit")


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RAW)


def dedupe_track_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without exact repeats (every column equal; null = null, NaN = NaN)."""
    return cleaning.dedupe_rows(_raw(spark, base_dir))


def drop_sparse_track_rows(spark: SparkSession, base_dir: str, fraction: float = 0.5) -> DataFrame:
    """Raw rows with at least floor(19 * fraction) filled cells (NaN counts as missing)."""
    return cleaning.drop_sparse_rows(_raw(spark, base_dir), fraction)


def impute_track_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric raw column's null and NaN cells filled with its exact median (as double)."""
    return cleaning.impute_median(_raw(spark, base_dir))


def impute_track_text(spark: SparkSession, base_dir: str, fill: str = "Unknown") -> DataFrame:
    """Null text in the raw columns replaced by ``fill``."""
    return cleaning.impute_text(_raw(spark, base_dir), fill=fill)


def handle_missing_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The missing-value step after deduplication: sparse rows dropped, medians and 'Unknown' filled."""
    return cleaning.handle_missing_values(cleaning.dedupe_rows(_raw(spark, base_dir)))


def coerce_release_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """release_date as a date; anything but an exact, real yyyy-MM-dd day becomes null."""
    return cleaning.coerce_dates(_raw(spark, base_dir))


def mark_categorical_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """genre, country, label, mode and key marked categorical in column metadata."""
    return cleaning.mark_categorical(_raw(spark, base_dir))


def coerce_explicit_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """explicit as a flag by truthiness (non-zero, NaN and missing numbers are true)."""
    return cleaning.coerce_boolean(_raw(spark, base_dir), "explicit")


def fix_track_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retyping step: dates parsed, categories marked, explicit made a flag."""
    return cleaning.fix_data_types(_raw(spark, base_dir))


def remove_track_outliers(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] = ("duration_ms", "tempo", "loudness"),
    method: str = "iqr",
) -> DataFrame:
    """Raw rows inside the 1.5 IQR fences of each listed column, applied one after another."""
    return cleaning.remove_outliers(_raw(spark, base_dir), columns, method)


def release_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """track_id, the parsed release date, and its year and month."""
    raw = _raw(spark, base_dir)
    d = cleaning.strict_date("release_date")
    return raw.select("track_id", d.alias("release_date"), F.year(d).alias("release_year"), F.month(d).alias("release_month"))


def rescale_track_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Durations in minutes and play counts in millions, 2 decimals, ties to even."""
    raw = _raw(spark, base_dir)
    return raw.select(
        "track_id",
        "duration_ms",
        features.rescale("duration_ms", 60000.0).alias("duration_min"),
        "stream_count",
        features.rescale("stream_count", 1000000.0).alias("stream_millions"),
    )


def popularity_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Popularity labelled Low (-1, 33], Medium (33, 66], High (66, 100], else null."""
    from tunescope.functions.labels import popularity_tier

    raw = _raw(spark, base_dir)
    return raw.select("track_id", "popularity", popularity_tier(F.col("popularity").cast("double")).alias("popularity_tier"))


def energy_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy labelled Low (-0.01, 0.33], Medium (0.33, 0.66], High (0.66, 1], else null."""
    from tunescope.functions.labels import energy_level

    raw = _raw(spark, base_dir)
    return raw.select("track_id", "energy", energy_level("energy").alias("energy_level"))


def danceable_flag(spark: SparkSession, base_dir: str, threshold: float = 0.6) -> DataFrame:
    """is_danceable: danceability strictly above the threshold; missing is false."""
    raw = _raw(spark, base_dir)
    return raw.select("track_id", "danceability", features.danceable("danceability", threshold).alias("is_danceable"))


def engineer_track_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw rows with the seven derived columns appended."""
    return features.engineer_features(_raw(spark, base_dir))


def clean_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 26-column cleaned track set."""
    return clean_tracks_op(_raw(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw column's position, name and Spark type, with the feed's row and column counts."""
    return profiling.table_shape(_raw(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of every numeric raw column
    (null and NaN skipped)."""
    return profiling.describe_numeric(_raw(spark, base_dir))


def approx_describe_numeric(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """As describe_numeric with sketch quartiles (rank error at most n / accuracy) for very large feeds."""
    return profiling.approx_describe_numeric(_raw(spark, base_dir), accuracy=accuracy)


def describe_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text column: filled count, distinct count, most frequent value (ties: smallest) and its count."""
    return profiling.describe_text(_raw(spark, base_dir))


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing cells (null, or NaN in floating columns), most first, with percentages and
    the feed's total."""
    return profiling.missing_report(_raw(spark, base_dir))


def duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, and their share of the feed."""
    return profiling.duplicate_report(_raw(spark, base_dir))


def cardinality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values per column, most first."""
    return profiling.cardinality_report(_raw(spark, base_dir))


def approx_cardinality_report(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct values per column, for very large feeds."""
    return profiling.approx_cardinality_report(_raw(spark, base_dir), rsd)


def top_values(spark: SparkSession, base_dir: str, k: int = 10, max_cardinality: int = 500) -> DataFrame:
    """The k most frequent values of each text column with fewer than max_cardinality values."""
    return profiling.top_values(_raw(spark, base_dir), k, max_cardinality)


def head_tail(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first and last n raw rows ordered by track_id, then every other column (nulls last)."""
    return selection.head_tail(_raw(spark, base_dir), n, "track_id")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw feed against its cleaned form: rows, columns, missing cells, repeats, date type."""
    raw = _raw(spark, base_dir)
    return profiling.quality_report(raw, clean_tracks_op(raw))


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing cells, added columns and filled cells before and after each cleaning step."""
    return cleaning_audit_op(_raw(spark, base_dir))


def track_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track ids that arrive with contradicting rows, and the columns in which these differ."""
    return checks.key_conflicts(_raw(spark, base_dir))


def publish_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a load of the feed would change in the stored tracks, artists and genres."""
    return checks.publish_preview(read_table(spark, base_dir, "catalog_tracks"), clean_tracks_op(_raw(spark, base_dir)))


def feed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the values of each column have shifted from the stored catalogue to the new feed, to catch a broken
    delivery before it is published."""
    return column_drift(read_table(spark, base_dir, "catalog_tracks"), _raw(spark, base_dir), MEASURES, CATEGORIES)


def predict_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popularity to expect of every newly delivered track, from its audio features and duration as in the stored
    catalogue: track_id, track_name, artist_name, popularity, expected_popularity."""
    expected = linear_fit(read_table(spark, base_dir, "catalog_tracks"), "popularity", [*AUDIO_FEATURES, "duration_min"])
    cleaned = clean_tracks_op(_raw(spark, base_dir))
    return cleaned.select("track_id", "track_name", "artist_name", "popularity", expected.alias("expected_popularity"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each statement states what the job of the same name returns, over the tables registered as
# views under their names; the tests run them in DuckDB and compare the rows with the job's.

_TEXT = ("track_id", "track_name", "artist_name", "album_name", "release_date", "genre", "country", "label")
_DOUBLES = ("danceability", "energy", "loudness", "instrumentalness", "tempo")
_NUMERIC = ("duration_ms", "popularity", "danceability", "energy", "key", "loudness", "mode",
            "instrumentalness", "tempo", "stream_count", "explicit")
_ALL = ("track_id", "track_name", "artist_name", "album_name", "release_date", "genre", "duration_ms",
        "popularity", "danceability", "energy", "key", "loudness", "mode", "instrumentalness", "tempo",
        "stream_count", "country", "explicit", "label")


def _value(c: str) -> str:
    """The cell with NaN read as missing."""
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if c in _DOUBLES else c


def _filled(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in _DOUBLES else f"({c} IS NOT NULL)"


_DATE = "(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
_TIER = ("(CASE WHEN {c} > -1 AND {c} <= 33 THEN 'Low' WHEN {c} > 33 AND {c} <= 66 THEN 'Medium' "
         "WHEN {c} > 66 AND {c} <= 100 THEN 'High' END)")
_ENERGY = ("(CASE WHEN {c} > -0.01 AND {c} <= 0.33 THEN 'Low' WHEN {c} > 0.33 AND {c} <= 0.66 THEN 'Medium' "
           "WHEN {c} > 0.66 AND {c} <= 1.0 THEN 'High' END)")


def _even2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


DEDUPE_TRACK_ROWS_SQL = "SELECT DISTINCT * FROM track_rows"

DROP_SPARSE_TRACK_ROWS_SQL = "SELECT * FROM track_rows WHERE " + " + ".join(f"{_filled(c)}::INT" for c in _ALL) + " >= 9"

IMPUTE_TRACK_TEXT_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'Unknown') AS {c}" if c in _TEXT else c for c in _ALL
) + " FROM track_rows"

IMPUTE_TRACK_MEDIANS_SQL = "WITH m AS (SELECT " + ", ".join(
    f"quantile_cont({_value(c)}, 0.5) AS m_{c}" for c in _NUMERIC
) + " FROM track_rows) SELECT " + ", ".join(
    f"coalesce(CAST({_value(c)} AS DOUBLE), m_{c}) AS {c}" if c in _NUMERIC else c for c in _ALL
) + " FROM track_rows, m"

COERCE_RELEASE_DATES_SQL = "SELECT " + ", ".join(
    _DATE.format(c=c) + f" AS {c}" if c == "release_date" else c for c in _ALL
) + " FROM track_rows"

COERCE_EXPLICIT_FLAG_SQL = "SELECT " + ", ".join(
    "coalesce(explicit <> 0, true) AS explicit" if c == "explicit" else c for c in _ALL
) + " FROM track_rows"

RELEASE_DATE_PARTS_SQL = (
    "SELECT track_id, {d} AS release_date, CAST(year({d}) AS INTEGER) AS release_year, "
    "CAST(month({d}) AS INTEGER) AS release_month FROM track_rows"
).format(d=_DATE.format(c="release_date"))

RESCALE_TRACK_UNITS_SQL = (
    f"SELECT track_id, duration_ms, {_even2('duration_ms / 60000.0')} AS duration_min, stream_count, "
    f"{_even2('stream_count / 1000000.0')} AS stream_millions FROM track_rows"
)

POPULARITY_TIERS_SQL = f"SELECT track_id, popularity, {_TIER.format(c='popularity')} AS popularity_tier FROM track_rows"

ENERGY_LEVELS_SQL = f"SELECT track_id, energy, {_ENERGY.format(c=_value('energy'))} AS energy_level FROM track_rows"

DANCEABLE_FLAG_SQL = f"SELECT track_id, danceability, coalesce({_value('danceability')} > 0.6, false) AS is_danceable FROM track_rows"

_FEATURES = (
    "CAST(year({d}) AS INTEGER) AS release_year, CAST(month({d}) AS INTEGER) AS release_month, "
    "{dm} AS duration_min, {tier} AS popularity_tier, {energy} AS energy_level, "
    "coalesce({dance} > 0.6, false) AS is_danceable, {sm} AS stream_millions"
)

ENGINEER_TRACK_FEATURES_SQL = "SELECT *, " + _FEATURES.format(
    d=_DATE.format(c="release_date"),
    dm=_even2("duration_ms / 60000.0"),
    tier=_TIER.format(c="popularity"),
    energy=_ENERGY.format(c=_value("energy")),
    dance=_value("danceability"),
    sm=_even2("stream_count / 1000000.0"),
) + " FROM track_rows"

# The cleaned feed: distinct rows, sparse rows dropped, medians and 'Unknown' filled, retyped,
# features derived.
CLEAN_TRACKS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM track_rows), "
    "k AS (SELECT * FROM d WHERE " + " + ".join(f"{_filled(c)}::INT" for c in _ALL) + " >= 9), "
    "m AS (SELECT " + ", ".join(f"quantile_cont({_value(c)}, 0.5) AS m_{c}" for c in _NUMERIC) + " FROM k), "
    "f AS (SELECT " + ", ".join(
        f"coalesce(CAST({_value(c)} AS DOUBLE), m_{c}) AS {c}" if c in _NUMERIC
        else f"coalesce({c}, 'Unknown') AS {c}" for c in _ALL
    ) + " FROM k, m), "
    "t AS (SELECT " + ", ".join(
        _DATE.format(c=c) + f" AS {c}" if c == "release_date"
        else "coalesce(explicit <> 0, true) AS explicit" if c == "explicit" else c for c in _ALL
    ) + " FROM f) "
    "SELECT *, " + _FEATURES.format(
        d="release_date",
        dm=_even2("duration_ms / 60000.0"),
        tier=_TIER.format(c="popularity"),
        energy=_ENERGY.format(c="energy"),
        dance="danceability",
        sm=_even2("stream_count / 1000000.0"),
    ) + " FROM t"
)

HANDLE_MISSING_TRACKS_SQL = CLEAN_TRACKS_SQL.split(" t AS (")[0].rstrip(", ") + " SELECT * FROM f"

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({_value(c)}) AS count, "
    f"sum(CAST({_value(c)} AS DECIMAL(38,12)))::DOUBLE / count({_value(c)}) AS mean, "
    f"stddev_samp({_value(c)}) AS std, min({_value(c)})::DOUBLE AS min, "
    f"quantile_cont({_value(c)}, 0.25) AS q25, quantile_cont({_value(c)}, 0.5) AS q50, "
    f"quantile_cont({_value(c)}, 0.75) AS q75, max({_value(c)})::DOUBLE AS max FROM track_rows"
    for c in _NUMERIC
)

DESCRIBE_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS unique, "
    f"(SELECT {c} FROM track_rows WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top, "
    f"(SELECT count(*) FROM track_rows WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq "
    f"FROM track_rows"
    for c in _TEXT
)

MISSING_REPORT_SQL = (
    "WITH m AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(*) FILTER (WHERE NOT {_filled(c)}) AS missing_count, "
        f"count(*) AS n FROM track_rows" for i, c in enumerate(_ALL, 1)
    ) + ") SELECT column_name, missing_count, " + _even2("missing_count * 100.0 / n")
    + " AS missing_pct, (SELECT sum(missing_count) FROM m)::BIGINT AS total_missing FROM m WHERE missing_count > 0"
)

DUPLICATE_REPORT_SQL = """
SELECT count(*) AS row_count, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_rows)) AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_rows))) * 100.0 / count(*) AS duplicate_pct
FROM track_rows
"""

CARDINALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_value(c)}) AS distinct_count FROM track_rows" for c in _ALL
)

TOP_VALUES_SQL = "SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count, "
    f"row_number() OVER (ORDER BY count(*) DESC, {c}) AS rank, count(*) OVER () AS card "
    f"FROM track_rows WHERE {c} IS NOT NULL GROUP BY {c}" for c in _TEXT
) + ") WHERE card < 500 AND rank <= 10"

REMOVE_TRACK_OUTLIERS_SQL = """
WITH a AS (SELECT * FROM track_rows),
fa AS (SELECT quantile_cont(duration_ms, 0.25) AS q1, quantile_cont(duration_ms, 0.75) AS q3 FROM a),
b AS (SELECT a.* FROM a, fa WHERE duration_ms BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
fb AS (SELECT quantile_cont(tempo, 0.25) FILTER (WHERE NOT isnan(tempo)) AS q1,
              quantile_cont(tempo, 0.75) FILTER (WHERE NOT isnan(tempo)) AS q3 FROM b),
c AS (SELECT b.* FROM b, fb WHERE NOT isnan(tempo) AND tempo BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
fc AS (SELECT quantile_cont(loudness, 0.25) FILTER (WHERE NOT isnan(loudness)) AS q1,
              quantile_cont(loudness, 0.75) FILTER (WHERE NOT isnan(loudness)) AS q3 FROM c)
SELECT c.* FROM c, fc WHERE NOT isnan(loudness) AND loudness BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

HEAD_TAIL_SQL = (
    "SELECT * FROM (SELECT 'head' AS end, CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _ALL)
    + ") AS INTEGER) AS position, * FROM track_rows) WHERE position <= 5 UNION ALL "
    "SELECT * FROM (SELECT 'tail' AS end, CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} DESC NULLS FIRST" for c in _ALL)
    + ") AS INTEGER) AS position, * FROM track_rows) WHERE position <= 5"
)

FIX_TRACK_TYPES_SQL = "SELECT " + ", ".join(
    _DATE.format(c=c) + f" AS {c}" if c == "release_date"
    else "coalesce(explicit <> 0, true) AS explicit" if c == "explicit" else c
    for c in _ALL
) + " FROM track_rows"

MARK_CATEGORICAL_COLUMNS_SQL = "SELECT * FROM track_rows"

_TYPES = {"duration_ms": "bigint", "popularity": "bigint", "key": "bigint", "mode": "bigint", "stream_count": "bigint",
          "explicit": "int", **{c: "double" for c in _DOUBLES}}

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, "
    f"(SELECT count(*) FROM track_rows) AS row_count, 19 AS column_count"
    for i, c in enumerate(_ALL, 1)
)


def _missing_sql(cols: dict[str, bool]) -> str:
    """Missing cells of a frame: null, or NaN in a floating column (cols: name -> floating)."""
    return " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if is_float else f"count(*) FILTER (WHERE {c} IS NULL)"
        for c, is_float in cols.items()
    )


_RAW_FLOATS = {c: c in _DOUBLES for c in _ALL}
_FILLED_FLOATS = {c: c in _NUMERIC for c in _ALL}
_TYPED_FLOATS = {c: c in _NUMERIC and c != "explicit" for c in _ALL}
_FINAL_FLOATS = {**_TYPED_FLOATS, "release_year": False, "release_month": False, "duration_min": True,
                 "popularity_tier": False, "energy_level": False, "is_danceable": False, "stream_millions": True}

_CTES = CLEAN_TRACKS_SQL.split(" SELECT *, ")[0]
_FINAL = "SELECT *, " + CLEAN_TRACKS_SQL.split(" SELECT *, ", 1)[1]

QUALITY_REPORT_SQL = (
    _CTES + f", fin AS ({_FINAL}), "
    f"r AS (SELECT count(*) AS n, {_missing_sql(_RAW_FLOATS)} AS miss, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_rows)) AS dup FROM track_rows), "
    f"c AS (SELECT count(*) AS n, {_missing_sql(_FINAL_FLOATS)} AS miss, "
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fin)) AS dup FROM fin) "
    "SELECT 'rows' AS metric, CAST(r.n AS VARCHAR) AS raw_value, CAST(c.n AS VARCHAR) AS cleaned_value FROM r, c "
    "UNION ALL SELECT 'columns', '19', '26' "
    "UNION ALL SELECT 'missing_cells', CAST(r.miss AS VARCHAR), CAST(c.miss AS VARCHAR) FROM r, c "
    "UNION ALL SELECT 'duplicate_rows', CAST(r.dup AS VARCHAR), CAST(c.dup AS VARCHAR) FROM r, c "
    "UNION ALL SELECT 'release_date_type', 'string', 'date'"
)

CLEANING_AUDIT_SQL = (
    _CTES + f", fin AS ({_FINAL}), "
    f"s0 AS (SELECT count(*) AS n, {_missing_sql(_RAW_FLOATS)} AS miss FROM track_rows), "
    f"s2 AS (SELECT count(*) AS n, {_missing_sql(_RAW_FLOATS)} AS miss FROM d), "
    f"sk AS (SELECT {_missing_sql(_RAW_FLOATS)} AS miss FROM k), "
    f"s3 AS (SELECT count(*) AS n, {_missing_sql(_FILLED_FLOATS)} AS miss FROM f), "
    f"s4 AS (SELECT count(*) AS n, {_missing_sql(_TYPED_FLOATS)} AS miss FROM t), "
    f"s5 AS (SELECT count(*) AS n, {_missing_sql(_FINAL_FLOATS)} AS miss FROM fin) "
    "SELECT 1 AS step_no, 'normalize_columns' AS step, s0.n, s0.n, s0.miss, s0.miss, 0, 0 FROM s0 "
    "UNION ALL SELECT 2, 'remove_duplicates', s0.n, s2.n, s0.miss, s2.miss, 0, 0 FROM s0, s2 "
    "UNION ALL SELECT 3, 'handle_missing_values', s2.n, s3.n, s2.miss, s3.miss, 0, sk.miss - s3.miss FROM s2, s3, sk "
    "UNION ALL SELECT 4, 'fix_data_types', s3.n, s4.n, s3.miss, s4.miss, 0, 0 FROM s3, s4 "
    "UNION ALL SELECT 5, 'engineer_features', s4.n, s5.n, s4.miss, s5.miss, 7, 0 FROM s4, s5"
)

TRACK_KEY_CONFLICTS_SQL = (
    "WITH v AS (SELECT *, count(*) AS copies FROM track_rows WHERE track_id IS NOT NULL GROUP BY ALL) "
    "SELECT track_id, sum(copies)::BIGINT AS delivered_rows, count(*) AS versions, list_filter(["
    + ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + (count({c}) < count(*))::INT > 1 THEN '{c}' END" for c in _ALL if c != "track_id"
    )
    + "], lambda x: x IS NOT NULL) AS differing_columns FROM v GROUP BY track_id HAVING count(*) > 1"
)

_SIDES = "SELECT {t} AS table_name, {c} AS name, is_new, popularity, stream_count FROM b"
_SIDE = (
    "count(*) FILTER (WHERE {w}) AS {p}_n, "
    + mean_half_even_sql("(CASE WHEN {w} THEN popularity END)", 2)
    + " AS {p}_pop, "
    "(sum(CAST(stream_count AS DECIMAL(38,6))) FILTER (WHERE {w}))::DOUBLE AS {p}_streams"
)
PUBLISH_PREVIEW_SQL = (
    f"WITH c AS ({CLEAN_TRACKS_SQL}), b AS ("
    "SELECT false AS is_new, track_id, artist_name, genre, popularity, stream_count FROM catalog_tracks UNION ALL "
    "SELECT true, track_id, artist_name, genre, popularity, stream_count FROM c), n AS ("
    + " UNION ALL ".join(
        _SIDES.format(t=f"'{t}'", c=c) for t, c in (("tracks", "track_id"), ("artists", "artist_name"), ("genres", "genre"))
    )
    + "), g AS (SELECT table_name, name, " + _SIDE.format(w="NOT is_new", p="old") + ", " + _SIDE.format(w="is_new", p="new")
    + " FROM n GROUP BY ALL) SELECT table_name, name, CASE WHEN old_n = 0 THEN 'added' WHEN new_n = 0 THEN 'removed' "
    "WHEN old_n = new_n AND old_pop IS NOT DISTINCT FROM new_pop AND old_streams IS NOT DISTINCT FROM new_streams "
    "THEN 'unchanged' ELSE 'changed' END AS status, old_n, new_n, old_pop, new_pop, old_streams, new_streams FROM g"
)


def _shares_sql(columns: Sequence[str], kind: str) -> str:
    """The filled values of ``columns`` in both tables, as numbers or as texts."""
    value = {"number": "CAST({c} AS DOUBLE) AS number, NULL AS text", "text": "NULL::DOUBLE AS number, {c} AS text"}[kind]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {value.format(c=c)}, {is_new} AS is_new FROM {table}"
        for c in columns
        for table, is_new in (("catalog_tracks", "false"), (RAW, "true"))
    )


_TEXT_CATEGORIES = ("genre", "country", "label")
FEED_DRIFT_SQL = (
    f"WITH v AS ({_shares_sql([*MEASURES, *[c for c in CATEGORIES if c not in _TEXT_CATEGORIES]], 'number')} UNION ALL "
    f"{_shares_sql(_TEXT_CATEGORIES, 'text')}), "
    "c AS (SELECT column_name, number, text, count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS n FROM v "
    "WHERE NOT isnan(number) OR text NOT IN ('Unknown', 'nan') GROUP BY ALL), "
    "s AS (SELECT column_name, o, n, sum(o) OVER a AS all_o, sum(n) OVER a AS all_n, sum(o) OVER u AS up_o, sum(n) OVER u AS up_n "
    "FROM c WINDOW a AS (PARTITION BY column_name), u AS (PARTITION BY column_name ORDER BY number)) "
    "SELECT column_name, any_value(all_o)::BIGINT AS stored_values, any_value(all_n)::BIGINT AS new_values, "
    f"CASE WHEN column_name IN {CATEGORIES} THEN sum(abs(o / all_o - n / all_n)) / 2 "
    "ELSE max(abs(up_o / all_o - up_n / all_n)) END AS shift FROM s GROUP BY column_name"
)
