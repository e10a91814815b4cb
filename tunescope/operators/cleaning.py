"""Cleaning operators for the raw track feed.

Each operator is ``DataFrame -> DataFrame`` and lazy, with two exceptions. :func:`dedupe_rows`
first finds the fingerprints that repeat. :func:`remove_outliers` computes two scalars per column
before it builds the next filter, as the fences for one column depend on the rows that survived the
previous one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.functions.numeric import nan_to_null
from tunescope.functions.text import normalize_name
from tunescope.operators.joins import join_small
from tunescope.operators.quantiles import column_quantiles
from tunescope.session import cut_lineage, stage

CATEGORICAL_KEY = "categorical"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_categorical(field: T.StructField) -> bool:
    return bool((field.metadata or {}).get(CATEGORICAL_KEY))


def numeric_columns(df: DataFrame, include_categorical: bool = False) -> list[str]:
    """Numeric columns in table order; columns marked categorical are left out by default."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and (include_categorical or not is_categorical(f))
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (see :func:`normalize_name`).

    Raises if a name normalises to nothing or two names collide.
    """
    names = [normalize_name(c) for c in df.columns]
    if any(n == "" for n in names):
        raise ValueError(f"a column name normalises to an empty name: {df.columns}")
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def _fingerprint(df: DataFrame) -> Column:
    """A hash that equal rows share. Zero has one sign, as when rows are compared."""
    floats = (T.FloatType, T.DoubleType)
    return F.xxhash64(*[F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, floats) else F.col(f.name) for f in df.schema.fields])


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that surely occur once, and those that may repeat another one.

    Only the rows' fingerprints are shuffled. Rows whose fingerprint occurs once have no equal, and
    stay where they are. ``df`` is read three times: write it first if it is costly."""
    # The optimizer rewrites what it knows of such an expression once for each set of renamed columns, which takes
    # very long. It knows nothing of one with a partition id; the shift leaves 0 of that.
    nothing = F.shiftright(F.spark_partition_id(), 31)
    marked = df.withColumn("__print", _fingerprint(df) + nothing)
    several = cut_lineage(marked.groupBy("__print").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__print"))
    return tuple(join_small(marked, several, ["__print"], how).drop("__print") for how in ("left_anti", "left_semi"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows that repeat another row in every column (null equals null, NaN equals NaN).

    Whole rows are compared only where their fingerprints are equal, see :func:`split_repeats`. A
    partial aggregate runs before their shuffle, so a row repeated a billion times is combined
    map-side instead of landing on one reducer.
    """
    once, several = split_repeats(df)
    return once.unionByName(several.dropDuplicates())


def non_null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Number of filled cells in a row; NaN counts as missing."""
    columns = list(columns or df.columns)
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    terms = []
    for c in columns:
        filled = F.col(c).isNotNull()
        if c in floats:
            filled = filled & ~F.isnan(c)
        terms.append(filled.cast("int"))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def missing_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    columns = list(columns or df.columns)
    return F.lit(len(columns)) - non_null_cells(df, columns)


def drop_sparse_rows(df: DataFrame, fraction: float = 0.5, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``floor(n_columns * fraction)`` filled cells (NaN is missing) in ``columns``
    (default: all)."""
    columns = list(columns or df.columns)
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    threshold = int(math.floor(len(columns) * fraction))
    # dropna's single AtLeastNNonNulls test counts NaN as missing, and stays one expression
    # for the optimizer (a sum of per-cell tests makes constraint inference explode).
    return df.dropna(thresh=threshold, subset=columns) if threshold > 0 else df


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """The exact median of each column, as scalars (one small result row per column)."""
    rows = column_quantiles(df, columns, [0.5]).collect()
    found = {r["column_name"]: r["quantile"] for r in rows}
    return {c: found.get(c) for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str] | None = None, medians_of: DataFrame | None = None) -> DataFrame:
    """Fill null and NaN cells with the column's exact median, in ``df`` or in the rows ``medians_of``; the
    columns become double.

    The medians are computed first (one distributed job, eleven numbers back) and applied as
    literals, so the result is a plain projection of ``df``. A column without values stays null.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    if not columns:
        return df
    medians = column_medians(df if medians_of is None else medians_of, columns)
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            med = medians[f.name]
            value = nan_to_null(F.col(f.name).cast("double"))
            filled = value if med is None else F.coalesce(value, F.lit(float(med)))
            out.append(filled.alias(f.name, metadata=f.metadata))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def impute_text(df: DataFrame, columns: Sequence[str] | None = None, fill: str = "Unknown") -> DataFrame:
    """Fill null text with ``fill``; empty strings are values and stay."""
    columns = list(columns) if columns is not None else text_columns(df)
    return df.fillna(fill, subset=columns) if columns else df


def handle_missing_values(
    df: DataFrame, fraction: float = 0.5, fill: str = "Unknown", checkpoint: bool = True
) -> DataFrame:
    """Drop sparse rows, then fill numbers with their medians and text with ``fill``."""
    kept = drop_sparse_rows(df, fraction)
    if checkpoint:
        # Both the medians and the fill read these rows: write them once to shared storage. The
        # medians read the numeric columns only.
        kept = stage(kept)
    return impute_text(impute_median(kept), fill=fill)


def strict_date(c: Column | str, fmt: str = "yyyy-MM-dd", shape: str | None = DATE_SHAPE) -> Column:
    """Parse text as a date only when it has exactly the given layout and is a real day."""
    c = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def coerce_dates(df: DataFrame, column: str = "release_date", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Turn the text column into a date; anything unparseable becomes null (never an error)."""
    if column not in df.columns:
        return df
    if isinstance(df.schema[column].dataType, T.DateType):
        return df
    return df.withColumn(column, strict_date(column, fmt))


def mark_categorical(df: DataFrame, columns: Sequence[str] = ("genre", "country", "label", "mode", "key")) -> DataFrame:
    """Mark the present columns as categorical in their metadata; values are unchanged."""
    for c in columns:
        if c in df.columns:
            meta = dict(df.schema[c].metadata or {})
            meta[CATEGORICAL_KEY] = True
            df = df.withMetadata(c, meta)
    return df


def truthy(c: str, dtype: T.DataType) -> Column:
    """Truthiness of a value: non-zero numbers (NaN and missing numbers too) and non-empty text."""
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(True))
    if isinstance(dtype, T.StringType):
        return F.coalesce(F.length(col) > 0, F.lit(False))
    return F.coalesce(col.cast("double") != 0.0, F.lit(True))


def coerce_boolean(df: DataFrame, column: str = "explicit") -> DataFrame:
    """Cast the column to a flag by truthiness; skipped when the column is absent."""
    if column not in df.columns:
        return df
    field = df.schema[column]
    return df.withColumn(column, truthy(column, field.dataType).alias(column, metadata=field.metadata))


def fix_data_types(df: DataFrame) -> DataFrame:
    """Parse release dates, mark the category columns and make explicit a flag."""
    return coerce_boolean(mark_categorical(coerce_dates(df)))


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float] | None:
    """The inclusive fences [Q1 - k IQR, Q3 + k IQR] of a column (exact quartiles)."""
    q = column_quantiles(df, [column], [0.25, 0.75]).collect()
    vals = {r["prob"]: r["quantile"] for r in q}
    if 0.25 not in vals or 0.75 not in vals:
        return None
    q1, q3 = vals[0.25], vals[0.75]
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def remove_outliers(df: DataFrame, columns: Sequence[str], method: str = "iqr", k: float = 1.5) -> DataFrame:
    """Keep rows inside the IQR fences of each column in turn.

    Each column's quartiles come from the rows that survived the columns before it; a null or
    NaN value fails the test. Columns not in the table are skipped. Only ``'iqr'`` exists.
    """
    if method != "iqr":
        raise ValueError(f"unknown outlier method: {method!r}")
    kept = df
    for c in columns:
        if c not in kept.columns:
            continue
        fences = iqr_fences(kept, c, k)
        value = nan_to_null(F.col(c).cast("double"))
        if fences is None:
            kept = kept.where(F.lit(False))
            continue
        lo, hi = fences
        kept = kept.where(value.between(F.lit(lo), F.lit(hi)))
    return kept
