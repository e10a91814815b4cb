"""Statistics and distributions: histograms, box figures, densities, correlations, cohorts,
trends and the moving average.

Scalars a statistic needs (extremes, counts, bandwidths) are computed by one aggregate and
joined back as a single broadcast row; nothing data-sized is collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.functions.numeric import EXACT_SUM_TYPE, exact_avg, nan_to_null
from tunescope.operators.joins import join_small
from tunescope.operators.ordering import with_global_position
from tunescope.session import cut_lineage
from tunescope.operators.quantiles import column_quantiles, exact_quantiles, quantiles_of_counts

# ----------------------------------------------------------------- histograms


def _bin_index(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin of v: [lo + (i-1)w, lo + iw), the last bin closed on the right.

    The estimate floor((v - lo) / w) is corrected against the edges as they are computed, so a
    value on an edge always lands in the bin that starts there.
    """
    est = F.floor((v - lo) / width).cast("long") + 1
    est = F.least(F.greatest(est, F.lit(1)), F.lit(bins))
    lower = lo + (est - 1) * width
    upper = lo + est * width
    fixed = F.when(v < lower, est - 1).when((v >= upper) & (est < bins), est + 1).otherwise(est)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int")


def _edges(stats: DataFrame, bins: int) -> DataFrame:
    """min/max -> (lo, width); a constant column is widened by 0.5 on each side."""
    lo = F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5).otherwise(F.col("__min"))
    hi = F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5).otherwise(F.col("__max"))
    return stats.withColumn("__lo", lo).withColumn("__w", (hi - lo) / F.lit(float(bins)))


def _bin_frame(spark, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def binned_counts(
    values: DataFrame, bins: int, group_cols: Sequence[str] = (), edge_groups: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Counts of ``values.v`` in equal-width bins; every bin is listed (count 0 when empty). With
    ``weight``, each row stands for so many values.

    ``edge_groups`` are the keys whose own min and max define the edges ("each on its own
    edges"); ``group_cols`` add further keys that share those edges. Groups without values
    get no rows.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    keys = list(edge_groups) + [g for g in group_cols if g not in edge_groups]
    eg = list(edge_groups)
    stats = values.groupBy(*eg).agg(F.min("v").alias("__min"), F.max("v").alias("__max"))
    edges = _edges(stats.where(F.col("__min").isNotNull()), bins)
    joined = values.join(F.broadcast(edges), eg) if eg else values.crossJoin(F.broadcast(edges))
    counted = (
        joined.withColumn("bin", _bin_index(F.col("v"), F.col("__lo"), F.col("__w"), bins))
        .groupBy(*keys, "bin")
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("count"))
    )
    present = values.select(*keys).distinct()
    frame = present.crossJoin(F.broadcast(_bin_frame(values.sparkSession, bins)))
    frame = frame.join(F.broadcast(edges), eg) if eg else frame.crossJoin(F.broadcast(edges))
    return (
        frame.join(counted, keys + ["bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
            (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def histogram(df: DataFrame, column: str = "popularity", bins: int = 50) -> DataFrame:
    """Equal-width histogram of the column's non-null values, every bin listed, with the exact
    mean and median repeated on each row."""
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    # The bins, the mean and the median all follow from how often each value occurs.
    counts = cut_lineage(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    hist = binned_counts(counts, bins, weight="n")
    mean = counts.agg((F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"))
    median = quantiles_of_counts(counts, "v", "n", [0.5]).select(F.col("quantile").alias("median"))
    return hist.crossJoin(F.broadcast(mean)).crossJoin(F.broadcast(median)).orderBy("bin")


def grouped_histogram(
    df: DataFrame,
    column: str = "popularity",
    by: str = "popularity_tier",
    groups: Sequence[str] = ("Low", "Medium", "High"),
    bins: int = 50,
) -> DataFrame:
    """Histogram per group on shared edges (min and max over the selected groups)."""
    values = df.where(F.col(by).isin(list(groups))).select(
        by, nan_to_null(F.col(column).cast("double")).alias("v")
    ).where(F.col("v").isNotNull())
    return binned_counts(values, bins, group_cols=[by]).orderBy(by, "bin")


# ----------------------------------------------------------------- box figures


def box_stats(
    df: DataFrame,
    features: Sequence[str] = ("danceability", "energy", "loudness", "instrumentalness", "tempo"),
    group_col: str | None = None,
    whisker: float = 1.5,
) -> DataFrame:
    """Quartiles, whisker ends (farthest values within whisker x IQR) and outlier counts per
    feature (and per group when ``group_col`` is given)."""
    keys = ["feature"] + ([group_col] if group_col else [])
    parts = [
        F.struct(
            F.lit(c).alias("feature"),
            nan_to_null(F.col(c).cast("double")).alias("v"),
            *([F.col(group_col).alias(group_col)] if group_col else []),
        )
        for c in features
    ]
    longform = (
        df.select(F.explode(F.array(*parts)).alias("__p"))
        .select("__p.*")
        .where(F.col("v").isNotNull())
    )
    q = exact_quantiles(longform, "v", [0.25, 0.5, 0.75], keys)
    wide = q.groupBy(*keys).agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q3"),
    )
    fences = wide.withColumn("__iqr", F.col("q3") - F.col("q1")).withColumn(
        "__lo", F.col("q1") - whisker * F.col("__iqr")
    ).withColumn("__hi", F.col("q3") + whisker * F.col("__iqr"))
    # One row per (feature, group): joined by key, broadcast when small.
    ends = (
        join_small(longform, fences.select(*keys, "__lo", "__hi"), keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min(F.when(F.col("v") >= F.col("__lo"), F.col("v"))).alias("whisker_low"),
            F.max(F.when(F.col("v") <= F.col("__hi"), F.col("v"))).alias("whisker_high"),
            # The values beyond a whisker's end are those beyond its fence.
            F.count_if(F.col("v") < F.col("__lo")).alias("outliers_low"),
            F.count_if(F.col("v") > F.col("__hi")).alias("outliers_high"),
        )
    )
    return (
        fences.join(ends, keys)
        .select(
            *keys,
            "count",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            "outliers_low",
            "outliers_high",
        )
    )


# ----------------------------------------------------------------- kernel densities

_SQRT_2PI = math.sqrt(2.0 * math.pi)
#: Bandwidths beyond which a kernel adds nothing: it has fallen to exp(-72) of its peak.
REACH = 12.0
#: Cells that stand for their points, as a part of the kernel's width there.
CELL = 0.125


def _near(at: Column, origin: Column, step: Column, reach: Column, points: int) -> Column:
    """Indices from 0 of the grid points within ``reach`` of ``at``; an empty array if there are none."""
    first = F.greatest(F.ceil((at - reach - origin) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((at + reach - origin) / step), F.lit(points - 1)).cast("int")
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def density_1d(
    df: DataFrame,
    column: str = "popularity",
    points: int = 200,
    cut: float = 3.0,
    group_col: str | None = None,
) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth h = s * n^(-1/5) (Scott's rule).

    The grid runs from min - cut*h to max + cut*h. Values are first collapsed to distinct
    (value, weight) pairs; each pair adds its kernel to the grid points near it, and the per-point
    sums are combined map-side, so no task ever holds more than ``points`` sums per group.
    Empty when the deviation is 0 or fewer than two values exist.
    """
    keys = [group_col] if group_col else []
    values = df.select(*keys, nan_to_null(F.col(column).cast("double")).alias("v")).where(
        F.col("v").isNotNull()
    )
    for key in keys:
        values = values.where(F.col(key).isNotNull())
    stats = cut_lineage(
        values.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.stddev_samp("v").alias("__s"),
            F.min("v").alias("__min"),
            F.max("v").alias("__max"),
        )
        .where((F.col("__n") >= 2) & (F.col("__s") > 0))
        .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
        .withColumn("__g0", F.col("__min") - cut * F.col("__h"))
        .withColumn("__step", (F.col("__max") - F.col("__min") + 2 * cut * F.col("__h")) / F.lit(float(points - 1)))
    )
    weighted = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("__w"))
    # One statistics row per group: checked before broadcasting when there are groups.
    joined = join_small(weighted, stats, keys) if keys else weighted.crossJoin(F.broadcast(stats))
    x = F.col("__g0") + (F.col("point_no") - 1) * F.col("__step")
    near = _near(F.col("v"), F.col("__g0"), F.col("__step"), REACH * F.col("__h"), points)
    sums = (
        joined.withColumn("point_no", F.explode(F.transform(near, lambda i: i + 1)))
        .withColumn("__k", F.col("__w") * F.exp(-0.5 * F.pow((x - F.col("v")) / F.col("__h"), 2)))
        .groupBy(*keys, "point_no")
        .agg(F.sum("__k").alias("__sum"))
    )
    grid = stats.withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
    return (
        grid.join(sums, [*keys, "point_no"], "left")
        .select(
            *keys,
            "point_no",
            x.alias("x"),
            (F.coalesce("__sum", F.lit(0.0)) / (F.col("__n") * F.col("__h") * F.lit(_SQRT_2PI))).alias("density"),
        )
        .orderBy(*keys, "point_no")
    )


def density_2d(
    df: DataFrame,
    x: str = "danceability",
    y: str = "energy",
    cohort_col: str = "cohort",
    grid: int = 40,
    levels: int = 8,
    thresh: float = 0.05,
    cut: float = 3.0,
) -> DataFrame:
    """Bivariate Gaussian density per cohort on a grid x grid mesh, with contour bands.

    Bandwidth: Scott's rule, covariance Cov * n^(-1/3). Points are first gathered in cells that
    are small against the kernel at any number of rows (weights keep every point), and a cell adds
    to the grid points near it only. ``band`` is the contour band of each grid point: 0
    below the level enclosing (1 - thresh) of the mass, then 1..levels for the iso-proportion
    levels from thresh to 1.
    """
    pts = df.select(
        cohort_col,
        nan_to_null(F.col(x).cast("double")).alias("__x"),
        nan_to_null(F.col(y).cast("double")).alias("__y"),
    ).where(F.col("__x").isNotNull() & F.col("__y").isNotNull() & F.col(cohort_col).isNotNull())
    stats = (
        pts.groupBy(cohort_col)
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.var_samp("__x").alias("__vx"),
            F.var_samp("__y").alias("__vy"),
            F.covar_samp("__x", "__y").alias("__cxy"),
            F.min("__x").alias("__xmin"),
            F.max("__x").alias("__xmax"),
            F.min("__y").alias("__ymin"),
            F.max("__y").alias("__ymax"),
        )
        .withColumn("__f", F.pow(F.col("__n").cast("double"), F.lit(-1.0 / 3.0)))
        .withColumn("__a", F.col("__vx") * F.col("__f"))
        .withColumn("__d", F.col("__vy") * F.col("__f"))
        .withColumn("__b", F.col("__cxy") * F.col("__f"))
        .withColumn("__det", F.col("__a") * F.col("__d") - F.col("__b") * F.col("__b"))
        .where((F.col("__n") >= 3) & (F.col("__det") > 0))
        .withColumn("__gx0", F.col("__xmin") - cut * F.sqrt("__a"))
        .withColumn("__gy0", F.col("__ymin") - cut * F.sqrt("__d"))
        .withColumn("__sx", (F.col("__xmax") + cut * F.sqrt("__a") - F.col("__gx0")) / F.lit(float(grid - 1)))
        .withColumn("__sy", (F.col("__ymax") + cut * F.sqrt("__d") - F.col("__gy0")) / F.lit(float(grid - 1)))
    )
    # The kernel's width along one axis with the other held fixed: its narrowest cut.
    cell_x = F.floor((F.col("__x") - F.col("__xmin")) / (CELL * F.sqrt(F.col("__det") / F.col("__d"))))
    cell_y = F.floor((F.col("__y") - F.col("__ymin")) / (CELL * F.sqrt(F.col("__det") / F.col("__a"))))
    # Cells carry the centroid of their points.
    stats = cut_lineage(stats)
    cells = (
        join_small(pts, stats, [cohort_col])
        .withColumn("__cx", cell_x)
        .withColumn("__cy", cell_y)
        .groupBy(cohort_col, "__cx", "__cy")
        .agg(F.count(F.lit(1)).alias("__w"), F.avg("__x").alias("__px"), F.avg("__y").alias("__py"))
    )
    near_x = _near(F.col("__px"), F.col("__gx0"), F.col("__sx"), REACH * F.sqrt("__a"), grid)
    near_y = _near(F.col("__py"), F.col("__gy0"), F.col("__sy"), REACH * F.sqrt("__d"), grid)
    gx = F.col("__gx0") + F.col("i") * F.col("__sx")
    gy = F.col("__gy0") + F.col("j") * F.col("__sy")
    sums = (
        join_small(cells, stats, [cohort_col])
        .withColumn("i", F.explode(near_x))
        .withColumn("j", F.explode(near_y))
        .withColumn("__dx", gx - F.col("__px"))
        .withColumn("__dy", gy - F.col("__py"))
        .withColumn(
            "__q",
            (F.col("__d") * F.col("__dx") * F.col("__dx") - 2 * F.col("__b") * F.col("__dx") * F.col("__dy")
             + F.col("__a") * F.col("__dy") * F.col("__dy")) / F.col("__det"),
        )
        .groupBy(cohort_col, "i", "j")
        .agg(F.sum(F.col("__w") * F.exp(-0.5 * F.col("__q"))).alias("__sum"))
    )
    line = F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))
    total = F.coalesce("__sum", F.lit(0.0))
    dens = (
        stats.withColumn("i", line)
        .withColumn("j", line)
        .join(sums, [cohort_col, "i", "j"], "left")
        .select(
            cohort_col, "i", "j", gx.alias("x"), gy.alias("y"),
            (total / (F.col("__n") * 2 * math.pi * F.sqrt("__det"))).alias("density"),
        )
    )
    # Iso-proportion levels: the mass at or above each grid density (grid x grid rows per cohort).
    w_desc = Window.partitionBy(cohort_col).orderBy(F.col("density").desc(), "i", "j")
    w_all = Window.partitionBy(cohort_col)
    ranked = dens.withColumn(
        "mass_above", F.sum("density").over(w_desc.rowsBetween(Window.unboundedPreceding, 0))
        / F.sum("density").over(w_all)
    )
    step = (1.0 - thresh) / (levels - 1) if levels > 1 else 0.0
    # A point lies inside the contour of proportion p when the mass above it is <= 1 - p.
    band = F.lit(0)
    for k in range(levels):
        p = thresh + k * step
        band = F.when(F.col("mass_above") <= F.lit(1.0 - p) + F.lit(1e-12), F.lit(k + 1)).otherwise(band)
    return ranked.select(
        cohort_col,
        F.col("i").cast("int").alias("x_index"),
        F.col("j").cast("int").alias("y_index"),
        "x",
        "y",
        "density",
        "mass_above",
        band.alias("band"),
    ).orderBy(cohort_col, "x_index", "y_index")


# ----------------------------------------------------------------- correlation


def _pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """One row with r for each (a, b) pair, over rows where both values are present.

    Two passes: the columns' means, then plain sums of the centred values per pair (centring
    keeps the sums of squares well conditioned). r is null when fewer than two rows remain or a
    side is constant on them (checked exactly with min and max), never an error.
    """
    cols = list(dict.fromkeys([c for pair in pairs for c in pair]))
    value = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    means = df.agg(*[F.avg(value[c]).alias(f"__m{i}") for i, c in enumerate(cols)])
    idx = {c: i for i, c in enumerate(cols)}
    # ``means`` is one row: attaching it by broadcast is bounded whatever the input size.
    centred = df.crossJoin(F.broadcast(means)).select(
        *[(value[c] - F.col(f"__m{i}")).alias(f"d{i}") for c, i in idx.items()],
        *[value[c].alias(f"v{i}") for c, i in idx.items()],
    )
    # Rows that lack the same columns are summed together: among their other columns, every pair is
    # complete. A task so sends one row of co-moments for each such group, whatever the number of pairs.
    present = reduce(Column.__add__, [F.when(F.col(f"d{i}").isNotNull(), 1 << i).otherwise(0) for i in idx.values()])
    products = sorted({tuple(sorted((idx[a], idx[b]))) for a, b in pairs} | {(i, i) for i in idx.values()})
    moments = centred.groupBy(present.alias("present")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"d{i}").alias(f"s{i}") for i in idx.values()],
        *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"s{i}_{j}") for i, j in products],
        *[f(f"v{i}").alias(f"{f.__name__}{i}") for i in idx.values() for f in (F.min, F.max)],
    )

    def of_pair(k: int, i: int, j: int) -> Column:
        low, high = sorted((i, j))
        fields = {"sa": f"s{i}", "sb": f"s{j}", "saa": f"s{i}_{i}", "sbb": f"s{j}_{j}", "sab": f"s{low}_{high}"}
        fields |= {"mina": f"min{i}", "maxa": f"max{i}", "minb": f"min{j}", "maxb": f"max{j}"}
        both = F.col("present").bitwiseAND(1 << i | 1 << j) == (1 << i | 1 << j)
        return F.when(both, F.struct(F.lit(k).alias("k"), "n", *[F.col(c).alias(name) for name, c in fields.items()]))

    entries = F.array(*[of_pair(k, idx[a], idx[b]) for k, (a, b) in enumerate(pairs)])
    sums = moments.select(F.explode(entries).alias("__e")).where("__e is not null").select("__e.*").groupBy("k").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        (F.min("mina") == F.max("maxa")).alias("ca"),
        (F.min("minb") == F.max("maxb")).alias("cb"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = (F.col("n") >= 2) & ~F.col("ca") & ~F.col("cb") & (var_a > 0) & (var_b > 0)
    # least/greatest skip nulls, so the clamp goes inside the condition.
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(var_a * var_b))))
    per_pair = sums.select("k", r.alias("r"))
    # Pairs without any complete row still get a (null) value.
    keys = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("k"))
    wide = keys.join(per_pair, "k", "left").groupBy().pivot("k", list(range(len(pairs)))).agg(F.first("r"))
    return wide.select(*[F.col(str(k)).alias(f"r{k}") for k in range(len(pairs))])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included): one pass for the means
    and one for all pairwise sums."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = _pair_correlations(df, pairs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        r = F.col(f"r{k}")
        if a == b:
            # A column correlates perfectly with itself unless it is constant.
            r = F.when(r.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), F.col(f"r{k}").alias("r")))
    out = row.select(F.explode(F.array(*entries)).alias("__e")).select("__e.x", "__e.y", "__e.r")
    order = F.create_map(*[v for i, c in enumerate(cols) for v in (F.lit(c), F.lit(i))])
    return out.orderBy(F.element_at(order, F.col("x")), F.element_at(order, F.col("y")))


def target_correlation(df: DataFrame, features: Sequence[str], target: str = "popularity") -> DataFrame:
    """r of each feature with the target; rank 1 is the most negative, null r ranks last."""
    row = _pair_correlations(df, [(f, target) for f in features])
    longform = row.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"r{k}").alias("r")) for k, f in enumerate(features)])).alias("__e")
    ).select("__e.feature", "__e.r")
    # One row per feature: a bounded window.
    w = Window.orderBy(F.col("r").asc_nulls_last(), F.col("feature").asc())
    return longform.select(
        "feature", "r", F.row_number().over(w).alias("rank"), F.coalesce(F.col("r") > 0, F.lit(False)).alias("positive")
    ).orderBy("rank")


# ----------------------------------------------------------------- artists and cohorts


def artist_consistency(df: DataFrame, prolific: int = 10) -> DataFrame:
    """Per artist: track count, mean popularity, sample deviation (0 for one track), cohort."""
    return (
        df.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(
            F.count(F.lit(1)).alias("track_count"),
            exact_avg("popularity").alias("avg_pop"),
            F.stddev_samp(F.col("popularity").cast("double")).alias("__std"),
        )
        .select(
            "artist_name",
            "track_count",
            "avg_pop",
            F.when(F.col("track_count") == 1, F.lit(0.0)).otherwise(F.col("__std")).alias("std_pop"),
            F.when(F.col("track_count") >= prolific, F.lit("prolific"))
            .when(F.col("track_count") == 1, F.lit("one_hit"))
            .alias("cohort"),
        )
    )


def most_consistent_artists(df: DataFrame, k: int = 10, prolific: int = 10) -> DataFrame:
    return (
        artist_consistency(df, prolific)
        .where(F.col("track_count") >= prolific)
        .orderBy(F.col("std_pop").asc_nulls_last(), F.col("artist_name").asc())
        .limit(k)
        .select("artist_name", "track_count", "avg_pop", "std_pop")
    )


def cohort_histograms(df: DataFrame, bins: int = 30, prolific: int = 10) -> DataFrame:
    """Histogram of prolific artists' std_pop and of one-hit artists' avg_pop, each on its own
    edges, with the cohort size on every row."""
    artists = artist_consistency(df, prolific)
    values = artists.where(F.col("cohort").isNotNull()).select(
        "cohort",
        F.when(F.col("cohort") == "prolific", F.col("std_pop")).otherwise(F.col("avg_pop")).alias("v"),
    ).where(F.col("v").isNotNull())
    sizes = values.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    hist = binned_counts(values, bins, edge_groups=["cohort"])
    return hist.join(F.broadcast(sizes), "cohort").select(
        "cohort", "bin", "lower", "upper", "count", "cohort_size"
    ).orderBy("cohort", "bin")


def cohort_profile(
    df: DataFrame,
    features: Sequence[str] = ("danceability", "energy", "loudness", "instrumentalness", "tempo", "duration_min"),
    high: float = 67,
    low: float = 33,
) -> DataFrame:
    """Mean of each feature in the high and the low popularity cohort."""
    pop = F.col("popularity")
    aggs = []
    for f in features:
        aggs.append(exact_avg(F.when(pop >= high, F.col(f))).alias(f"{f}__high"))
        aggs.append(exact_avg(F.when(pop <= low, F.col(f))).alias(f"{f}__low"))
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col(f"{f}__high").alias("high_mean"),
                        F.col(f"{f}__low").alias("low_mean"),
                    )
                    for f in features
                ]
            )
        ).alias("__e")
    ).select("__e.feature", "__e.high_mean", "__e.low_mean")


def sweet_spot_share(df: DataFrame, high: float = 67, min_dance: float = 0.5, min_energy: float = 0.4) -> DataFrame:
    cohort = df.where(F.col("popularity") >= high)
    return cohort.agg(
        F.count(F.lit(1)).alias("high_count"),
        F.count_if((F.col("danceability") > min_dance) & (F.col("energy") > min_energy)).alias("sweet_count"),
    ).withColumn(
        "sweet_pct",
        F.when(F.col("high_count") > 0, F.col("sweet_count").cast("double") * 100.0 / F.col("high_count")),
    )


def cohort_quartile_range(
    df: DataFrame, features: Sequence[str] = ("danceability", "energy"), high: float = 67
) -> DataFrame:
    """Exact 0.25 and 0.75 quantiles of each feature in the high cohort (null when empty)."""
    cohort = df.where(F.col("popularity") >= high)
    q = column_quantiles(cohort, features, [0.25, 0.75], name_col="feature")
    wide = q.groupBy("feature").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("q75"),
    )
    names = df.sparkSession.createDataFrame([(i, f) for i, f in enumerate(features)], "__o int, feature string")
    return names.join(wide, "feature", "left").orderBy("__o").select("feature", "q25", "q75")


def trend_slopes(yearly: DataFrame, group: str = "genre", min_points: int = 3) -> DataFrame:
    """Least-squares slope of each group's yearly values against the positions 0, 1, 2, ... of
    its years present; groups with fewer than ``min_points`` years are left out.

    ``yearly`` holds (release_year, group, avg_popularity); a group has one row per year, so
    each window partition is bounded by the number of years.
    """
    w = Window.partitionBy(group).orderBy("release_year")
    numbered = yearly.withColumn("__x", (F.row_number().over(w) - 1).cast("double"))
    slopes = (
        numbered.groupBy(group)
        .agg(F.count(F.lit(1)).alias("__n"), F.regr_slope("avg_popularity", "__x").alias("slope"))
        .where(F.col("__n") >= min_points)
    )
    # One row per group: ranking the groups is bounded by their number.
    rank_w = Window.orderBy(F.col("slope").asc_nulls_last(), F.col(group).asc())
    return slopes.select(
        group,
        "slope",
        F.when(F.col("slope") >= 0, F.lit("rising")).otherwise(F.lit("declining")).alias("trend"),
        F.row_number().over(rank_w).alias("rank"),
    ).orderBy("rank")


def yearly_band(df: DataFrame, lo: int = 2015, hi: int = 2025, value: str = "popularity") -> DataFrame:
    """Per year in [lo, hi]: mean, sample deviation, and mean -/+ one deviation."""
    return (
        df.where(F.col("release_year").isNotNull() & F.col("release_year").between(lo, hi))
        .groupBy("release_year")
        .agg(exact_avg(value).alias("mean"), F.stddev_samp(F.col(value).cast("double")).alias("std"))
        .withColumn("lower", F.col("mean") - F.col("std"))
        .withColumn("upper", F.col("mean") + F.col("std"))
        .orderBy("release_year")
    )


# ----------------------------------------------------------------- moving average


def moving_average(
    df: DataFrame,
    value: str = "popularity",
    order_by: Sequence[str] = ("duration_min", "track_id", "popularity"),
    size: int = 300,
    order_col: str = "duration_min",
    block: int = 1 << 18,
) -> DataFrame:
    """Centred moving mean over rows sorted by ``order_by``, with mirrored ends.

    Position i averages positions i - size//2 .. i + size - size//2 - 1, where a position p < 0
    reads -p-1 and p >= N reads 2N-p-1 (the sequence is extended by reflection). The ordered rows
    are cut into blocks of ``block`` positions; rows near an edge are copied to the block beyond it,
    so each block is averaged on its own. A null value counts as 0.
    """
    if size < 1:
        raise ValueError("size must be positive")
    before = size // 2
    after = size - before - 1
    rows = df.select(*dict.fromkeys(list(order_by) + [order_col, value]))
    placed = with_global_position(rows, list(order_by)).select("position", order_col, *([value] if value != order_col else []))
    n = placed.count()
    # Where a row appears in the sequence with its reflections: only rows near the ends do so twice.
    here, turn = F.col("position"), 2 * max(n, 1)
    turns = range(-(size // turn) - 1, size // turn + 2)
    images = F.array(*[here + turn * k for k in turns], *[turn * k - 1 - here for k in turns])
    images = F.filter(images, lambda p: (p >= -before) & (p < n + after))
    at_end = (here < before) | (here >= n - after)
    spread = placed.withColumn("__at", F.explode(F.when(at_end, images).otherwise(F.array(here))))
    first = F.greatest(F.floor((F.col("__at") - after) / block), F.lit(0))
    last = F.least(F.floor((F.col("__at") + before) / block), F.lit(max(n - 1, 0) // block))
    spread = spread.withColumn("__block", F.explode(F.sequence(first, last)))
    # Running sums are exact, so the difference of two of them is the sum of the rows between.
    w = Window.partitionBy("__block").orderBy("__at")
    amount = F.coalesce(F.col(value).cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE))
    summed = spread.withColumn("__sum", F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    total = F.lead("__sum", after).over(w) - F.coalesce(F.lag("__sum", before + 1).over(w), F.lit(0))
    own = (F.floor(F.col("__at") / block) == F.col("__block")) & (F.col("__at") == here)
    return (
        summed.withColumn("smoothed", total.cast("double") / F.lit(float(size)))
        .where(own)
        .select("position", *dict.fromkeys([order_col, value]), "smoothed")
        .orderBy("position")
    )
