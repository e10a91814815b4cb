"""Joining a large frame with a small-or-unknown one without hot reducers.

The small side of the joins here is keyed by few values (a feature name, a genre, a gram), so
a shuffle join would send every large-side row of one key to one task. ``join_small`` writes
the small side to the checkpoint folder and measures it (one cheap job, and the join then reads
the written rows). Within the bounds it is broadcast, and the large side never moves. Beyond them
both sides are sorted and merged. Keys that fill a large part of the large side are found by a
sketch of fixed size and salted: their rows are spread over ``salts`` tasks, and only their rows of
the small side are copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.session import cut_lineage

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> Column:
    """Approximate size of a row: the length of text and nested values, 8 bytes for any other."""
    size = F.lit(0).cast("long")
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            size = size + F.octet_length(F.to_json(F.struct(field.name)))
        else:
            size = size + F.lit(8)
    return size


def row_salt(df: DataFrame, salts: int) -> Column:
    """A salt from the row's content and its partition. Equal rows of different partitions get
    different salts, and a task that runs again gives every row the same salt as before."""
    return F.pmod(F.xxhash64(*df.columns) + F.spark_partition_id(), F.lit(salts))


def hot_keys(df: DataFrame, on: Sequence[str], share: float = 0.005) -> list[int]:
    """``xxhash64`` of the keys that hold at least ``share`` of the rows of ``df``, at most 1 / share."""
    top = F.expr(f"approx_top_k(key, {int(1 / share)}, {int(16 / share)})")
    rows, found = df.select(F.xxhash64(*on).alias("key")).agg(F.count(F.lit(1)), top).first()
    return [r["item"] for r in found or () if r["count"] >= share * rows]


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
    salts: int = 16,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``large.join(small, on, how)`` with the small side broadcast when it has at most
    ``max_rows`` rows and ``max_bytes`` bytes, else a shuffle join with hot keys salted (same rows
    either way). Pass ``salts=1`` if no key of ``large`` is hot: the search for them is left out then."""
    on = list(on)
    # The small side is usually an aggregate: write it once so that the size check and the
    # join read the same rows instead of computing it twice.
    small = cut_lineage(small)
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes(small)), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return large.join(F.broadcast(small), on, how)
    # Spark would still broadcast the small side by its own estimate, which counts no copies.
    hot = hot_keys(large, on) if salts > 1 else []
    if not hot:
        return large.join(small.hint("merge"), on, how)
    is_hot, none = F.xxhash64(*on).isin(hot), F.lit(0).cast("long")
    copies = F.when(is_hot, F.sequence(none, F.lit(salts - 1).cast("long"))).otherwise(F.array(none))
    salted_large = large.withColumn("__salt", F.when(is_hot, row_salt(large, salts)).otherwise(none))
    salted_small = small.withColumn("__salt", F.explode(copies))
    return salted_large.join(salted_small.hint("merge"), on + ["__salt"], how).drop("__salt")
