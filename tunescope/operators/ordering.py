"""Global row positions and prefix sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. Instead rows
are range-partitioned on the order, numbered within each range partition, and shifted by the
totals of the partitions before them (a table with one row per partition). The numbered frame is
checkpointed to shared storage so that every consumer sees one evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.numeric import EXACT_SUM_TYPE
from tunescope.session import cut_lineage, shuffle_partitions


def with_global_position(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    position_col: str = "position",
    prefix_of: str | None = None,
    prefix_col: str = "prefix",
    checkpoint: bool = True,
) -> DataFrame:
    """Add a 0-based ``position`` in the given total order (ascending, nulls first unless the
    columns say otherwise). With ``prefix_of``, also add the exact running sum of that column
    through each row (inclusive)."""
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    if prefix_of is None:
        # Sorted within each range partition, the generated id is (partition << 33) + index:
        # positions need no further shuffle.
        ranged = (
            df.repartitionByRange(parts, *order)
            .sortWithinPartitions(*order)
            .withColumn("__mid", F.monotonically_increasing_id())
            .withColumn("__pid", F.shiftright("__mid", 33).cast("int"))
        )
        local = ranged.withColumn("__idx", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))).drop("__mid")
        ranged = ranged.drop("__mid")
        # The id depends on the physical layout: write the rows once so every consumer (the
        # partition totals and the numbered rows) sees the same layout.
        local = cut_lineage(local)
        ranged = local
    else:
        # Range bounds are sampled anew by each job: write the layout once, as above.
        ranged = cut_lineage(df.repartitionByRange(parts, *order).withColumn("__pid", F.spark_partition_id()))
        w = Window.partitionBy("__pid").orderBy(*order)
        local = ranged.withColumn("__idx", F.row_number().over(w) - 1)
    aggs = [F.count(F.lit(1)).alias("__cnt")]
    if prefix_of is not None:
        val = F.coalesce(F.col(prefix_of).cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE))
        local = local.withColumn(
            "__lsum", F.sum(val).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        aggs.append(F.sum(val).alias("__psum"))
    per_part = ranged.groupBy("__pid").agg(*aggs)
    ow = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to order in one task and to broadcast.
    offsets = per_part.withColumn("__off", F.coalesce(F.sum("__cnt").over(ow), F.lit(0)))
    if prefix_of is not None:
        offsets = offsets.withColumn(
            "__soff", F.coalesce(F.sum("__psum").over(ow), F.lit(0).cast(EXACT_SUM_TYPE))
        )
    out = local.join(F.broadcast(offsets), "__pid").withColumn(
        position_col, (F.col("__off") + F.col("__idx")).cast("long")
    )
    if prefix_of is not None:
        out = out.withColumn(prefix_col, F.col("__soff") + F.col("__lsum"))
    out = out.drop("__pid", "__idx", "__off", "__cnt", "__lsum", "__psum", "__soff")
    # Without a prefix the numbered rows are already written; a narrow projection remains.
    return cut_lineage(out) if checkpoint and prefix_of is not None else out
