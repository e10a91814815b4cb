"""Grouping rows by their numbers: k-means over tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.functions.numeric import nan_to_null
from tunescope.session import cut_lineage, stage

Centres = list[list[float]]

#: Centres are searched for on about this many cells at most, and the widths that cells may have.
CELLS = 50_000
WIDTHS = [2.0**e for e in range(-6, 5)]
DRIFT = 0.7


def _nearest(places: Sequence[np.ndarray], centres: Centres) -> tuple[np.ndarray, np.ndarray]:
    """The squared distance of every row to the nearest centre, and that centre's number from 0. ``places`` has
    one array for each feature."""
    nearest, group = np.full(len(places[0]), np.inf), np.zeros(len(places[0]), dtype=np.int32)
    for i, centre in enumerate(centres):
        distance = sum((x - c) ** 2 for x, c in zip(places, centre))
        closer = distance < nearest
        nearest[closer], group[closer] = distance[closer], i
    return nearest, group


def _cells(points: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sum up ``points`` in cells: the mean place of each cell's points, and their number ``n``. Cells are as narrow
    as ``CELLS`` allows; up to that many different points are cells of their own."""
    counts = points.agg(
        F.approx_count_distinct(F.xxhash64(*names)),
        *[F.approx_count_distinct(F.xxhash64(*[F.floor(F.col(c) / w) for c in names])) for w in WIDTHS],
    ).first()
    width = next((w for w, n in zip((0.0, *WIDTHS), counts) if n <= CELLS), WIDTHS[-1])
    cell = [F.floor(F.col(c) / width) if width else F.col(c) for c in names]
    means = [(F.avg(c) if width else F.first(c)).alias(c) for c in names]
    grouped = points.groupBy(*[c.alias(f"cell{i}") for i, c in enumerate(cell)])
    return cut_lineage(grouped.agg(*means, F.count(F.lit(1)).cast("double").alias("n")).select(*names, "n"))


def _search(start: int, places: np.ndarray, n: np.ndarray, k: int) -> tuple[float, np.ndarray]:
    """One k-means search over weighted places: its cost, and the centres. The first centres are drawn far apart."""
    rng = np.random.default_rng(start)
    gaps, centres = np.ones(len(n)), []
    for _ in range(k):
        chance = gaps * n
        centres.append(places[rng.choice(len(n), p=chance / chance.sum())])
        gap = ((places - centres[-1]) ** 2).sum(axis=1)
        gaps = gap if len(centres) == 1 else np.minimum(gaps, gap)
    centres, cost = np.array(centres), np.inf
    while True:
        gaps = (centres**2).sum(axis=1) - 2 * places @ centres.T
        group, before = gaps.argmin(axis=1), cost
        cost = float((n * ((places - centres[group]) ** 2).sum(axis=1)).sum())
        if not cost < before * (1 - 1e-6):
            return cost, centres
        rows = np.bincount(group, n, k)
        sums = np.column_stack([np.bincount(group, n * x, k) for x in places.T])
        centres = np.where(rows[:, None] > 0, sums / np.maximum(rows, 1)[:, None], centres)


def _settle(points: DataFrame, names: Sequence[str], centres: Centres, k: int, tolerance: float) -> Centres:
    """Move centres to the means of their points until at most a share ``tolerance`` of the rows would change
    groups. A group without points starts again at the point that is farthest from its centre.

    Means approach their goal in ever smaller steps of one direction, so centres go on by ``DRIFT`` of their last step."""
    before, means, step = None, None, np.zeros((k, len(names)))
    while True:

        def summed(batches: Iterable[pd.DataFrame], centres: Centres = centres, before: Centres | None = before, means: Centres | None = means) -> Iterator[pd.DataFrame]:
            rows, sums, changed, far = np.zeros(k), np.zeros((k, len(names))), 0, (-1.0, [])
            for batch in batches:
                places = [batch[c].to_numpy() for c in names]
                distance, group = _nearest(places, centres)
                rows += np.bincount(group, minlength=k)
                sums += np.column_stack([np.bincount(group, x, k) for x in places])
                if before is not None:
                    changed += int((_nearest(places, means)[1] != _nearest(places, before)[1]).sum())
                if len(batch):
                    at = distance.argmax()
                    far = max(far, (float(distance[at]), [float(x[at]) for x in places]))
            yield pd.DataFrame({"rows": [rows], "sums": [sums.ravel()], "changed": [changed], "distance": [far[0]], "farthest": [far[1]]})

        parts = points.mapInPandas(summed, "rows array<double>, sums array<double>, changed long, distance double, farthest array<double>").collect()
        rows = np.sum([p["rows"] for p in parts], axis=0)
        if before is not None and sum(p["changed"] for p in parts) <= tolerance * rows.sum():
            return before
        sums = np.sum([p["sums"] for p in parts], axis=0).reshape(k, len(names))
        means = [(s / n).tolist() for s, n in zip(sums, rows) if n]
        if len(means) < k:
            before, centres = None, [*means, max((p["distance"], p["farthest"]) for p in parts)[1]]
            step = np.zeros((k, len(names)))
        else:
            step = np.array(means) - np.array(centres) + DRIFT * step
            before, centres = centres, (np.array(centres) + step).tolist()


def group_alike(df: DataFrame, features: Sequence[str], k: int, group: str, starts: int = 6, tolerance: float = 0.001) -> DataFrame:
    """Add ``group``, a number from 1 to ``k``: rows in a group are close to each other in ``features``, each
    divided by its standard deviation. The best of ``starts`` searches counts.

    Equal rows share a group, and no group is empty unless there are fewer than ``k`` different rows. Rows with a
    null or NaN feature have no group and no influence; features with one value only have none either.
    """
    values = {f: nan_to_null(F.col(f).cast("double")) for f in features}
    complete = F.lit(True)
    for value in values.values():
        complete = complete & value.isNotNull()
    stats = df.where(complete).agg(*[g(v).alias(f"{g.__name__}_{f}") for f, v in values.items() for g in (F.min, F.max, F.stddev_pop)]).first()
    used = [f for f in features if stats[f"min_{f}"] is not None and stats[f"min_{f}"] < stats[f"max_{f}"]]
    if not used:
        return df.withColumn(group, F.when(complete, F.lit(1)))
    places = [values[f] / F.lit(stats[f"stddev_pop_{f}"]) for f in used]
    names = [f"x{i}" for i in range(len(used))]
    points = stage(df.where(complete).select(*[p.alias(c) for p, c in zip(places, names)]))
    cells = _cells(points, names)
    few = [list(r) for r in cells.select(*names).limit(k + 1).collect()]
    if k == 1:
        centres = few[:1]
    elif len(few) <= k:
        centres = _settle(points, names, few, len(few), tolerance)
    else:
        # The searches only need the cells; all rows then settle what they found.
        def search(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
            found = found.sort_values(names)
            cost, best = _search(int(key[0]), found[names].to_numpy(), found["n"].to_numpy(), k)
            return pd.DataFrame({"cost": [cost], "centres": [best.tolist()]})

        each = cells.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
        searches = each.repartition(starts, "start").groupBy("start").applyInPandas(search, "cost double, centres array<array<double>>")
        centres = _settle(points, names, min(searches.collect(), key=lambda r: r["cost"])["centres"], k, tolerance)

    @F.pandas_udf("int")
    def number(*places: pd.Series) -> pd.Series:
        return pd.Series(_nearest([p.to_numpy(float) for p in places], centres)[1] + 1)

    return df.withColumn(group, F.when(complete, number(*places)))
