"""Profiling of any flat table: shape, descriptions, missing cells, duplicates, cardinality,
frequent values, and raw-against-cleaned comparisons.

Per-column statistics are computed for all columns in one aggregate (or one long-form
group-by), never by a loop of jobs over the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.functions.numeric import nan_to_null, round_half_even
from tunescope.operators.cleaning import numeric_columns, split_repeats, text_columns
from tunescope.operators.quantiles import column_quantiles, fits_buffer, unpivot_values

_FLOATS = (T.FloatType, T.DoubleType)


def _missing(df: DataFrame, c: str) -> Column:
    """A cell is missing when null, or NaN in a floating column."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, _FLOATS):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _clean_value(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return nan_to_null(col) if isinstance(df.schema[c].dataType, _FLOATS) else col


def _positions(columns: Sequence[str], name_col: str = "column_name") -> Column:
    return F.element_at(F.create_map(*[v for i, c in enumerate(columns, 1) for v in (F.lit(c), F.lit(i))]), F.col(name_col))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, and the table's row and column counts."""
    fields = df.schema.fields
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, 1)],
        "position int, column_name string, data_type string",
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return cols.crossJoin(count).withColumn("column_count", F.lit(len(fields))).orderBy("position")


def _describe_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*")


def _with_quartiles(stats: DataFrame, q: DataFrame, columns: Sequence[str]) -> DataFrame:
    wide = q.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("q50"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q75"),
    )
    return (
        stats.join(wide, "column_name", "left")
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
        .orderBy(_positions(columns))
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_values(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))


def _long_describe(values: DataFrame, quartiles: Column, columns: Sequence[str]) -> DataFrame:
    """One aggregate per column over the long form: the statistics and the quartile array."""
    agg = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        quartiles.alias("__q"),
    )
    names = values.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(agg, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            F.col("__q")[0].alias("q25"),
            F.col("__q")[1].alias("q50"),
            F.col("__q")[2].alias("q75"),
            "max",
        )
        .orderBy(_positions(columns))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, max_buffer: int = 1_000_000) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column
    (columns marked categorical are left out by default; null and NaN are skipped).

    When no column has more than ``max_buffer`` values, everything is one aggregate per column;
    otherwise the quartiles come from the distributed exact quantile operator.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    values = _long_values(df, columns)
    if fits_buffer(values, ["column_name"], max_buffer):
        return _long_describe(values, F.percentile("value", [0.25, 0.5, 0.75]), columns)
    q = column_quantiles(df, columns, [0.25, 0.5, 0.75], max_buffer=max_buffer)
    return _with_quartiles(_describe_stats(df, columns), q, columns)


def approx_describe_numeric(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with sketch-based quartiles (rank error <= n / accuracy),
    all in one aggregate per column."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    values = _long_values(df, columns)
    return _long_describe(values, F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy), columns)


def _text_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    entries = entries.cast("array<struct<column_name: string, value: string>>")  # also without columns
    return df.select(F.explode(entries).alias("__e")).select("__e.column_name", "__e.value").where(
        F.col("value").isNotNull()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, count) for every non-null value of the text columns."""
    return _text_long(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and
    its frequency. Columns without values get null top and freq."""
    columns = list(columns) if columns is not None else text_columns(df)
    counts = value_counts(df, columns)
    best = F.min_by(F.struct(F.col("value"), F.col("count")), F.struct((-F.col("count")).alias("n"), F.col("value")))
    per_col = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("__best")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(per_col, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
            F.col("__best.value").alias("top"),
            F.col("__best.count").alias("freq"),
        )
        .orderBy(_positions(columns))
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, position, missing_count, row_count) for every column, in one aggregate."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"__m{i}").alias("missing_count"))
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.explode(entries).alias("__e"), F.col("__rows").alias("row_count")).select("__e.*", "row_count")


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing cells, most first: count, percentage (2 decimals, ties to even) and
    the table's total of missing cells."""
    m = missing_counts(df)
    total = m.agg(F.sum("missing_count").alias("total_missing"))
    return (
        m.where(F.col("missing_count") > 0)
        .crossJoin(total)
        .select(
            "column_name",
            "missing_count",
            round_half_even(F.col("missing_count") * 100.0 / F.col("row_count"), 2).alias("missing_pct"),
            F.col("total_missing").cast("long").alias("total_missing"),
            "position",
        )
        .orderBy(F.col("missing_count").desc(), "position")
        .drop("position")
    )


def _repeats(df: DataFrame) -> DataFrame:
    """One row: duplicate_rows, how many rows repeat an earlier one."""
    copies = split_repeats(df)[1].groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("__more"))
    return copies.agg(F.coalesce(F.sum("__more"), F.lit(0)).alias("duplicate_rows"))


def duplicate_report(df: DataFrame) -> DataFrame:
    """Rows, rows repeating an earlier row (all columns, null = null, NaN = NaN), and their share."""
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    share = F.when(F.col("row_count") > 0, F.col("duplicate_rows").cast("double") * 100.0 / F.col("row_count"))
    return rows.crossJoin(_repeats(df)).select("row_count", "duplicate_rows", share.alias("duplicate_pct"))


def _values_as_text(df: DataFrame) -> DataFrame:
    """(column_name, value): every non-null cell as a text that is the same for equal values only.
    NaN is no value, and -0.0 is 0.0."""

    def as_text(c: str) -> Column:
        v = _clean_value(df, c)
        if isinstance(df.schema[c].dataType, _FLOATS):
            v = v + F.lit(0.0)
        return v.cast("string")

    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in df.columns])
    return df.select(F.explode(entries).alias("__e")).select("__e.*").where(F.col("value").isNotNull())


def _most_first(df: DataFrame, found: DataFrame, figure: str, zero: Column) -> DataFrame:
    """``figure`` of every column of ``df``, also of those without values, highest first."""
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns, 1)], "column_name string, __pos int")
    return (
        names.join(found, "column_name", "left")
        .select("column_name", F.coalesce(figure, zero).alias(figure), "__pos")
        .orderBy(F.col(figure).desc(), "__pos")
        .drop("__pos")
    )


def cardinality_report(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column (NaN not counted), most first. Only narrow rows of
    column name and value are shuffled, each value once per task."""
    distinct = _values_as_text(df).distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return _most_first(df, distinct, "distinct_count", F.lit(0).cast("long"))


def approx_cardinality_report(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column (relative std ``rsd``).

    Values are hashed in long form (column name, value text), so one sketch per column is
    merged map-side; -0.0 is read as 0.0 and NaN is not a value.
    """
    sketched = _values_as_text(df).groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    return _most_first(df, sketched, "approx_distinct", F.lit(0.0))


def top_values(df: DataFrame, k: int = 10, max_cardinality: int = 500, columns: Sequence[str] | None = None) -> DataFrame:
    """The k most frequent values of each text column with fewer than ``max_cardinality``
    distinct values (ties: smaller value first).

    A sketch of each column first tells those that have far too many values, such as ids and
    titles; only the others are counted. Columns are filtered by their exact cardinality before
    ranking, so each ranking window holds fewer than ``max_cardinality`` rows.
    """
    columns = list(columns) if columns is not None else text_columns(df)
    # Twice the limit is 50 standard deviations of the sketch away from it.
    sketched = df.agg(*[F.approx_count_distinct(c, 0.02).alias(f"__d{i}") for i, c in enumerate(columns)]).first() if columns else ()
    counts = value_counts(df, [c for c, about in zip(columns, sketched) if about < 2 * max_cardinality + 10])
    card = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("__card")).where(F.col("__card") < max_cardinality)
    kept = counts.join(F.broadcast(card.select("column_name")), "column_name", "left_semi")
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count")
        .orderBy(_positions(columns), "rank")
    )


def _frame_figures(df: DataFrame) -> DataFrame:
    cols = df.columns
    missing = F.lit(0)
    for c in cols:
        missing = missing + F.count_if(_missing(df, c))
    figs = df.agg(F.count(F.lit(1)).alias("rows"), missing.alias("missing_cells"))
    return figs.crossJoin(_repeats(df))


def quality_report(raw: DataFrame, cleaned: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Raw against cleaned: rows, columns, missing cells, duplicate rows and date column type."""
    r = _frame_figures(raw).select(*[F.col(c).alias(f"r_{c}") for c in ("rows", "missing_cells", "duplicate_rows")])
    c = _frame_figures(cleaned).select(*[F.col(x).alias(f"c_{x}") for x in ("rows", "missing_cells", "duplicate_rows")])
    rtype = raw.schema[date_col].dataType.simpleString() if date_col in raw.columns else None
    ctype = cleaned.schema[date_col].dataType.simpleString() if date_col in cleaned.columns else None
    def entry(metric: str, raw_value: Column, cleaned_value: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            raw_value.cast("string").alias("raw_value"),
            cleaned_value.cast("string").alias("cleaned_value"),
        )

    entries = F.array(
        entry("rows", F.col("r_rows"), F.col("c_rows")),
        entry("columns", F.lit(len(raw.columns)), F.lit(len(cleaned.columns))),
        entry("missing_cells", F.col("r_missing_cells"), F.col("c_missing_cells")),
        entry("duplicate_rows", F.col("r_duplicate_rows"), F.col("c_duplicate_rows")),
        entry("release_date_type", F.lit(rtype), F.lit(ctype)),
    )
    return r.crossJoin(c).select(F.explode(entries).alias("__e")).select(
        F.col("__e.metric").alias("metric"),
        F.col("__e.raw_value").alias("raw_value"),
        F.col("__e.cleaned_value").alias("cleaned_value"),
    )
