"""Jobs that compare the artists of the stored catalogue with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunescope.functions.numeric import exact_avg
from tunescope.operators.neighbours import nearest_names
from tunescope.sources.tables import read_table

#: What an artist sounds like: the features of the artist card.
PROFILE = ("danceability", "energy", "instrumentalness")


def similar_artists(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """For every artist, the ``k`` artists that sound most alike by their mean audio features, to
    choose whom to compare or put on a playlist: artist_name, rank, similar_artist, distance."""
    tracks = read_table(spark, base_dir, "catalog_tracks")
    profiles = tracks.groupBy("artist_name").agg(*[exact_avg(f).alias(f) for f in PROFILE])
    return nearest_names(profiles, "artist_name", PROFILE, k).withColumnRenamed("neighbour", "similar_artist")


# ------------------------------------------------------------------ reference SQL (DuckDB)

SIMILAR_ARTISTS_SQL = """
WITH p AS (
  SELECT artist_name, sum(CAST(danceability AS DECIMAL(38,12)))::DOUBLE / count(danceability) AS d,
         sum(CAST(energy AS DECIMAL(38,12)))::DOUBLE / count(energy) AS e,
         sum(CAST(instrumentalness AS DECIMAL(38,12)))::DOUBLE / count(instrumentalness) AS i
  FROM catalog_tracks GROUP BY artist_name),
pairs AS (
  SELECT a.artist_name, b.artist_name AS similar_artist,
         round(sqrt((a.d - b.d) ** 2 + (a.e - b.e) ** 2 + (a.i - b.i) ** 2), 6) AS distance
  FROM p a JOIN p b ON a.artist_name <> b.artist_name)
SELECT artist_name, CAST(row_number() OVER (PARTITION BY artist_name ORDER BY distance, similar_artist) AS INTEGER) AS rank,
       similar_artist, distance
FROM pairs QUALIFY rank <= 5
"""
