"""Nearest neighbours of all points of a table, exactly, without comparing all with all.

Space is cut into boxes that hold about ``LEAF`` points each, by a tree of medians. A first look
inside its own box tells how far a point has to search; it then visits only the boxes within that
distance. Points at the same place are searched for once, and each place offers only the names
that can be listed, so a third of all names at one place are no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunescope.session import cut_lineage

#: Points of a box, about.
LEAF = 2000
#: Points that the boxes are cut by, at most about: the only rows that leave the executors.
CUT_BY = 200_000
_DECIMALS = 6

#: A box's number, or the axis and value of a cut with the trees at or below and above it.
Tree = int | tuple[int, float, "Tree", "Tree"]


def cut_space(points: np.ndarray, leaf: float, first: int = 0) -> tuple[Tree, int]:
    """A tree of boxes, numbered from ``first``, with at most ``leaf`` of ``points`` in each unless
    they are equal; and the next free number."""
    spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    if len(points) <= leaf or not spread.max() > 0:
        return first, first + 1
    axis = int(spread.argmax())
    values = np.sort(points[:, axis])
    middle = values[(len(values) - 1) // 2]
    value = float(middle if middle < values[-1] else values[values < middle][-1])
    low = points[:, axis] <= value
    below, first = cut_space(points[low], leaf, first)
    above, first = cut_space(points[~low], leaf, first)
    return (axis, value, below, above), first


def boxes_within(tree: Tree, points: np.ndarray, reach: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, int]]:
    """The boxes that lie at most ``reach`` from each point along every cut: (rows, box)."""
    rows = np.arange(len(points)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(tree, int):
        yield rows, tree
        return
    axis, value, below, above = tree
    ahead = points[rows, axis] - value
    yield from boxes_within(below, points, reach, rows[ahead <= reach[rows]])
    yield from boxes_within(above, points, reach, rows[ahead > -reach[rows]])


def _closest(asking: np.ndarray, points: np.ndarray, k: int, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each asking point, the places of the ``k`` closest of ``points`` by rounded distance and
    then by place, and these distances."""
    n = len(points)
    for start in range(0, len(asking), step):
        gaps = asking[start : start + step, None, :] - points[None, :, :]
        steps = np.rint(np.sqrt((gaps**2).sum(axis=2)) * 10**_DECIMALS).astype(np.int64)
        ranked = steps * n + np.arange(n)
        if k < n:
            ranked = np.partition(ranked, k - 1, axis=1)[:, :k]
        for row in np.sort(ranked, axis=1):
            yield row % n, row // n / 10**_DECIMALS


def nearest_names(named: DataFrame, name: str, features: Sequence[str], k: int) -> DataFrame:
    """For every row of ``named`` (a distinct name and numeric features), the ``k`` other names with
    the smallest Euclidean distance, rounded to six decimals; ties go to the smaller name.

    Returns name, rank (from 1), neighbour and distance. Rows that lack a name or a feature are left
    out. With fewer than ``k`` others, all are listed; a single row or an empty table gives none."""
    axes, listed = [f"x{i}" for i in range(len(features))], k + 1
    # Adding 0.0 makes -0.0 the same place as 0.0.
    named = named.select(F.col(name).alias("name"), *[(F.col(f).cast("double") + F.lit(0.0)).alias(a) for f, a in zip(features, axes, strict=True)])
    named = cut_lineage(named.filter(" and ".join(f"{c} is not null" for c in ["name", *axes])))
    # The names that any list can show: the smallest k + 1 of each place.
    offered = named.withColumn("at", F.row_number().over(Window.partitionBy(*axes).orderBy("name"))).filter(F.col("at") <= listed)
    offered = cut_lineage(offered)
    total = offered.count()
    rate = min(1_000_000, -(-1_000_000 * CUT_BY // max(total, 1)))
    cut_by = offered.filter(F.pmod(F.xxhash64("name"), F.lit(1_000_000)) < rate).select(*axes).toPandas().to_numpy(dtype=np.float64)
    tree, _ = cut_space(cut_by, max(LEAF * len(cut_by) / max(total, 1), 1))
    place = ", ".join(f"{a} double" for a in axes)

    def to_boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, box in boxes_within(tree, batch[axes].to_numpy(), batch["reach"].to_numpy()):
                yield batch.iloc[rows].assign(box=box)

    def reach(box: pd.DataFrame) -> pd.DataFrame:
        points, asking = box[axes].to_numpy(), box.loc[box["at"] == 1, axes]
        far = [d[-1] if len(d) == listed else np.inf for _, d in _closest(asking.to_numpy(), points, listed)]
        # Farther by a rounding step, for others at the same rounded distance.
        return asking.assign(reach=np.array(far, dtype=np.float64) + 2 * 10.0**-_DECIMALS)

    def search(asking: pd.DataFrame, box: pd.DataFrame) -> pd.DataFrame:
        box = box.sort_values("name", key=lambda names: names.str.encode("utf-8"))
        names, found = box["name"].to_numpy(), []
        if len(asking) and len(box):
            found = list(_closest(asking[axes].to_numpy(), box[axes].to_numpy(), listed))
        out = asking.loc[asking.index[: len(found)], axes].assign(
            found=[[{"distance": float(d), "name": names[i]} for i, d in zip(at, far, strict=True)] for at, far in found]
        )
        return out

    own = offered.withColumn("reach", F.lit(0.0)).mapInPandas(to_boxes, f"name string, {place}, at int, reach double, box int")
    own = cut_lineage(own.drop("reach"))
    asking = own.groupBy("box").applyInPandas(reach, f"{place}, reach double").mapInPandas(to_boxes, f"{place}, reach double, box int")
    found = asking.groupBy("box").cogroup(own.groupBy("box")).applyInPandas(search, f"{place}, found array<struct<distance: double, name: string>>")
    lists = found.groupBy(*axes).agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, listed).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["name"] != F.col("name")), 1, k)
    ranked = named.join(lists, axes).select("name", F.posexplode(others).alias("rank", "near"))
    return ranked.select(F.col("name").alias(name), (F.col("rank") + 1).alias("rank"), F.col("near.name").alias("neighbour"), F.col("near.distance").alias("distance"))
