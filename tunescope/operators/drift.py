"""How far the values of a table's columns have shifted against another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.functions.numeric import nan_to_null
from tunescope.operators.ordering import with_global_position
from tunescope.session import cut_lineage


def column_drift(
    old: DataFrame, new: DataFrame, numbers: Sequence[str], categories: Sequence[str], missing: Sequence[str] = ("Unknown", "nan")
) -> DataFrame:
    """One row per column: column_name, stored_values and new_values (filled values of ``old`` and ``new``), and
    shift, from 0 (the same shares of values) to 1 (nothing in common).

    For ``numbers``, shift is the largest difference between the two tables' shares of values up to any number; for
    ``categories``, half the sum of the differences between the shares of each value. It is null if either
    table has no values. Null, NaN and the texts ``missing`` are no values.
    """

    def cells(df: DataFrame, is_new: bool) -> DataFrame:
        entries = []
        for c in [*numbers, *categories]:
            is_text = isinstance(df.schema[c].dataType, T.StringType)
            text = F.when(~F.col(c).isin(list(missing)), F.col(c)) if is_text else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if is_text else nan_to_null(F.col(c).cast("double"))
            entries.append(F.struct(F.lit(c).alias("column_name"), number.alias("number"), text.alias("text")))
        return df.select(F.inline(F.array(*entries))).where("number is not null or text is not null").withColumn("is_new", F.lit(is_new))

    counts = cut_lineage(
        cells(old, False).unionByName(cells(new, True)).groupBy("column_name", "number", "text").agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    totals = counts.groupBy("column_name").agg(F.sum("old").alias("stored_values"), F.sum("new").alias("new_values"))
    # The difference of two shares over their common denominator: whole numbers, which add up to 0 in every
    # column. One running sum over all columns therefore starts each of them at 0.
    whole = lambda c: F.col(c).cast("decimal(13,0)")
    gap = whole("new") * whole("stored_values") - whole("old") * whole("new_values")
    gaps = counts.join(F.broadcast(totals), "column_name").select("column_name", "number", gap.alias("gap"))
    running = with_global_position(
        gaps.where(F.col("column_name").isin(list(numbers))), ["column_name", "number"], prefix_of="gap", prefix_col="ahead"
    )
    widest = running.groupBy("column_name").agg(F.max(F.abs("ahead")).cast("double").alias("gap"))
    moved = gaps.where(F.col("column_name").isin(list(categories))).groupBy("column_name")
    both = widest.unionByName(moved.agg((F.sum(F.abs("gap")).cast("double") / 2).alias("gap")))
    names = old.sparkSession.createDataFrame([(c,) for c in [*numbers, *categories]], "column_name string")
    filled = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    pairs = F.col("stored_values").cast("double") * F.col("new_values")
    return names.join(totals, "column_name", "left").join(both, "column_name", "left").select(
        "column_name",
        filled("stored_values").alias("stored_values"),
        filled("new_values").alias("new_values"),
        F.when(pairs > 0, F.col("gap") / pairs).alias("shift"),
    )
