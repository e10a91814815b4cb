"""Exact quantiles without gathering a column into one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, and the
final merge of a global aggregate runs in a single task. That is fine for bounded scores but not
for play counts or durations at catalogue scale. This operator stays exact and distributed:

0. bracket each quantile by a sketch, and let all values outside the brackets fall together;
1. count each distinct (group, value) - a partial aggregate, so a hot value collapses map-side;
2. range-partition the distinct values and number them within each range partition;
3. turn per-partition totals (a table of at most ``partitions x groups`` rows) into offsets;
4. look up the two order statistics around each target rank (linear interpolation, as in
   ``quantile_cont``) by an equi-join on (group, partition).

No step holds more than one range partition of distinct values, whatever the skew of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage, shuffle_partitions

_SYNTH = "__all"
#: A sketch's values are at most one part in so many of all rows away from the rank asked for.
SKETCH_ACCURACY = 10_000


def _partitions(df: DataFrame) -> int:
    return shuffle_partitions(df.sparkSession)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    max_buffer: int = 1_000_000,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    Null and NaN values are skipped. Returns ``group_cols + [prob, quantile, n]`` with one row
    per group that has values and per requested probability.

    Groups of more than ``max_buffer`` rows are sketched first, so that only values near the quantiles
    are told apart. Values are then counted per distinct (group, value). Groups with at most ``max_buffer``
    distinct values are answered by Spark's ``percentile`` over those counts (its buffer then
    holds at most ``max_buffer`` entries); larger groups take the range-partitioned path, which
    never holds more than one range partition in a task. Both paths are exact.
    """
    if not probs:
        raise ValueError("probs must not be empty")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability out of range: {p}")
    v = F.col(value) if isinstance(value, str) else value
    groups = list(group_cols)
    synthetic = not groups
    if synthetic:
        groups = [_SYNTH]
        df = df.withColumn(_SYNTH, F.lit(0))
    base = df.select(*groups, v.cast("double").alias("__v")).where(
        F.col("__v").isNotNull() & ~F.isnan("__v")
    )
    # A group with at most max_buffer rows has at most max_buffer distinct values: the cheap
    # row count settles most inputs, and then Spark's percentile reads the values directly (its
    # partial aggregation already combines repeated values map-side). Distinct values are
    # counted only when some group has more rows. Either check returns one small row at most.
    if fits_buffer(base, groups, max_buffer):
        result = _buffered_quantiles(base, groups, probs, weight=None)
    else:
        # Written once: the sizes and both branches read the same counts.
        counts = cut_lineage(_bracketed(base, groups, probs).groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__cnt")))
        result = _quantiles_of_counts(counts, groups, probs, max_buffer)
    if synthetic:
        result = result.drop(_SYNTH)
    return result


def _bracketed(base: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    """``base`` with every value that can be no quantile moved to the edge of the next bracket.

    A sketch of each group gives a bracket around each quantile, several times as wide as the
    sketch's error. Values inside stay as they are; those between two brackets all become the lower
    one's upper edge, and those before the first its lower edge. That keeps the order, so the
    quantiles are the same, and nearly all values fall together before anything is shuffled."""
    margin, last = 4 / SKETCH_ACCURACY, 2 * len(probs) - 1
    at = [min(1.0, max(0.0, p + side)) for p in sorted(probs) for side in (-margin, margin)]
    sketch = base.groupBy(*groups).agg(F.percentile_approx("__v", at, SKETCH_ACCURACY).alias("__b"), F.min("__v").alias("__min"), F.max("__v").alias("__max"))
    v = F.col("__v")
    edges = [F.col("__min") if p == 0 else F.col("__max") if p == 1 else F.col("__b")[i] for i, p in enumerate(at)]
    moved = F.when(v <= edges[0], edges[0])
    for i in range(1, last + 1, 2):
        moved = moved.when(v <= edges[i], v)
        if i < last:
            moved = moved.when(v < edges[i + 1], edges[i])
    return join_small(base, sketch, groups).select(*groups, moved.otherwise(edges[last]).alias("__v"))


def _quantiles_of_counts(counts: DataFrame, groups: list[str], probs: Sequence[float], max_buffer: int) -> DataFrame:
    sizes = counts.groupBy(*groups).agg(F.count(F.lit(1)).alias("__d"))
    large = sizes.where(F.col("__d") > F.lit(max_buffer)).select(*groups)
    if large.limit(1).count() == 0:
        return _buffered_quantiles(counts, groups, probs)
    small_counts = counts.join(F.broadcast(large), groups, "left_anti")
    large_counts = counts.join(F.broadcast(large), groups, "left_semi")
    return _buffered_quantiles(small_counts, groups, probs).unionByName(_ranged_quantiles(large_counts, groups, probs))


def quantiles_of_counts(counts: DataFrame, value: str, n: str, probs: Sequence[float], max_buffer: int = 1_000_000) -> DataFrame:
    """Exact quantiles (prob, quantile, n) of values that are given once each with how often they
    occur. ``counts`` is read several times: write it first if it is costly."""
    rows = counts.select(F.lit(0).alias(_SYNTH), F.col(value).cast("double").alias("__v"), F.col(n).alias("__cnt"))
    return _quantiles_of_counts(rows, [_SYNTH], probs, max_buffer).drop(_SYNTH)


def fits_buffer(values: DataFrame, groups: Sequence[str], max_buffer: int = 1_000_000) -> bool:
    """True when no group has more than ``max_buffer`` rows (one small job: at most one row
    comes back), so an exact ``percentile`` per group holds a bounded buffer."""
    big = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > F.lit(max_buffer))
    return big.limit(1).count() == 0


def _buffered_quantiles(
    counts: DataFrame, groups: list[str], probs: Sequence[float], weight: str | None = "__cnt"
) -> DataFrame:
    """Spark's exact ``percentile``, weighted by distinct-value counts when ``weight`` is set."""
    plist = [float(p) for p in probs]
    if weight is None:
        agg = counts.groupBy(*groups).agg(F.percentile("__v", plist).alias("__q"), F.count(F.lit(1)).alias("n"))
    else:
        agg = counts.groupBy(*groups).agg(
            F.percentile("__v", plist, F.col(weight)).alias("__q"), F.sum(weight).alias("n")
        )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("__q").alias("quantile"))
    return agg.select(*groups, F.explode(pairs).alias("__z"), "n").select(
        *groups, F.col("__z.prob").alias("prob"), F.col("__z.quantile").alias("quantile"), "n"
    )


def _ranged_quantiles(counts: DataFrame, groups: list[str], probs: Sequence[float]) -> DataFrame:
    """Order statistics located through range-partition offsets (see the module notes)."""
    ranged = counts.repartitionByRange(_partitions(counts), *groups, "__v").withColumn(
        "__pid", F.spark_partition_id()
    )
    # Three branches read the numbered values: materialise them once in shared storage, so the
    # range boundaries and partition ids are fixed for all of them and for any retried stage.
    ranged = cut_lineage(ranged)
    local_w = (
        Window.partitionBy(*groups, "__pid")
        .orderBy("__v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = ranged.withColumn("__cum", F.sum("__cnt").over(local_w))

    totals = ranged.groupBy(*groups, "__pid").agg(F.sum("__cnt").alias("__tot"))
    off_w = Window.partitionBy(*groups).orderBy("__pid")
    offsets = totals.withColumn(
        "__off",
        F.coalesce(F.sum("__tot").over(off_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("__n", F.sum("__tot").over(Window.partitionBy(*groups)))

    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        offsets.select(*groups, "__n")
        .distinct()
        .withColumn("prob", F.explode(prob_arr))
        .withColumn("__h", (F.col("__n") - 1).cast("double") * F.col("prob"))
        .withColumn("__lo", F.floor("__h").cast("long"))
        .withColumn("__hi", F.ceil("__h").cast("long"))
        .withColumn("__rank", F.explode(F.array_distinct(F.array("__lo", "__hi"))))
    )
    located = targets.join(offsets.select(*groups, "__pid", "__off", "__tot"), groups).where(
        (F.col("__rank") >= F.col("__off")) & (F.col("__rank") < F.col("__off") + F.col("__tot"))
    )
    # located holds at most two rows per group and requested quantile: broadcast after a check.
    hits = join_small(numbered, located, groups + ["__pid"]).where(
        (F.col("__rank") >= F.col("__off") + F.col("__cum") - F.col("__cnt"))
        & (F.col("__rank") < F.col("__off") + F.col("__cum"))
    )
    out = hits.groupBy(*groups, "prob").agg(
        F.first("__n").alias("n"),
        F.first("__h").alias("__h"),
        F.max(F.when(F.col("__rank") == F.col("__lo"), F.col("__v"))).alias("__vlo"),
        F.max(F.when(F.col("__rank") == F.col("__hi"), F.col("__v"))).alias("__vhi"),
        F.first("__lo").alias("__lo"),
    )
    quantile = F.col("__vlo") + (F.col("__h") - F.col("__lo")) * (F.col("__vhi") - F.col("__vlo"))
    return out.select(*groups, "prob", quantile.alias("quantile"), "n")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    name_col: str = "column_name",
    max_buffer: int = 1_000_000,
) -> DataFrame:
    """Exact quantiles of several columns at once: one row per (column, prob)."""
    longform = unpivot_values(df, columns, name_col)
    return exact_quantiles(longform, "value", probs, [name_col], max_buffer=max_buffer)


def unpivot_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Long form (name_col, value double) of the given numeric columns."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
                for c in columns
            ]
        )
    )
    return df.select(pairs.alias("__p")).select(f"__p.{name_col}", "__p.value")


def approx_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10000,
    name_col: str = "column_name",
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches, merged map-side) of several columns.

    Each result is a value of the column whose rank is within ``n / accuracy`` of the exact rank.
    """
    longform = unpivot_values(df, columns, name_col).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    agg = longform.groupBy(name_col).agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("__q")
    )
    return agg.select(
        name_col,
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]), "__q")).alias(
            "__i", "__z"
        ),
    ).select(name_col, F.col("__z.0").alias("prob"), F.col("__z.__q").alias("quantile"))
