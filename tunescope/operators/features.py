"""Derived track columns and the stored-table layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.functions.labels import energy_level, popularity_tier
from tunescope.functions.numeric import nan_to_null, round_half_even
from tunescope.operators.cleaning import strict_date
from tunescope.sources.tables import STORAGE_COLUMNS


def _as_date(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, T.DateType):
        return F.col(column)
    return strict_date(column)


def date_parts(df: DataFrame, column: str = "release_date") -> DataFrame:
    """release_year and release_month of the date (null for a missing or invalid date)."""
    d = _as_date(df, column)
    return df.withColumns({"release_year": F.year(d), "release_month": F.month(d)})


def rescale(c: str, divisor: float, digits: int = 2) -> Column:
    """c / divisor rounded to ``digits`` decimals, ties to even."""
    return round_half_even(F.col(c).cast("double") / F.lit(float(divisor)), digits)


def danceable(c: str = "danceability", threshold: float = 0.6) -> Column:
    """Strictly above the threshold; missing and NaN are not danceable."""
    return F.coalesce(nan_to_null(F.col(c).cast("double")) > F.lit(threshold), F.lit(False))


def engineer_features(df: DataFrame) -> DataFrame:
    """Append release_year, release_month, duration_min, popularity_tier, energy_level,
    is_danceable and stream_millions, in that order."""
    d = _as_date(df, "release_date")
    return df.withColumns(
        {
            "release_year": F.year(d),
            "release_month": F.month(d),
            "duration_min": rescale("duration_ms", 60000.0),
            "popularity_tier": popularity_tier(F.col("popularity").cast("double")),
            "energy_level": energy_level(F.col("energy").cast("double")),
            "is_danceable": danceable(),
            "stream_millions": rescale("stream_count", 1000000.0),
        }
    )


def tracks_table(df: DataFrame) -> DataFrame:
    """The stored layout: the storage columns that are present, in order, flags as 0/1."""
    cols = []
    for c in STORAGE_COLUMNS:
        if c not in df.columns:
            continue
        if isinstance(df.schema[c].dataType, T.BooleanType):
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
