"""Table layouts of the catalogue and the reader for stored tables.

* raw track rows: the 19-column delivered feed;
* cleaned tracks: the raw columns retyped plus seven derived columns (26);
* stored tracks: the cleaned columns in storage order, flags as 0/1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 19 raw columns, in file order, with the types the feed is read with.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.LongType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.LongType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("stream_count", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("explicit", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
TEXT_RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType))
NUMERIC_RAW_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in TEXT_RAW_COLUMNS)

# The seven derived columns, in the order they are appended.
DERIVED_COLUMNS = (
    "release_year",
    "release_month",
    "duration_min",
    "popularity_tier",
    "energy_level",
    "is_danceable",
    "stream_millions",
)
CLEANED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# Storage order of the stored tracks table.
STORAGE_COLUMNS = (
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "release_date",
    "release_year",
    "release_month",
    "genre",
    "duration_ms",
    "duration_min",
    "popularity",
    "popularity_tier",
    "danceability",
    "is_danceable",
    "energy",
    "energy_level",
    "key",
    "loudness",
    "mode",
    "instrumentalness",
    "tempo",
    "stream_count",
    "stream_millions",
    "country",
    "explicit",
    "label",
)

# Columns that are categories even when stored as numbers.
CATEGORICAL_COLUMNS = ("genre", "country", "label", "mode", "key")

# Audio features offered by the dashboard and the insight analyses.
AUDIO_FEATURES = ("danceability", "energy", "loudness", "instrumentalness", "tempo")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return spark.read.parquet(table_path(base_dir, name))
