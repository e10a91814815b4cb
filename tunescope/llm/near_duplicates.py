"""Near-duplicate documents: bottom-k sketches, inverted lists, exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold; linked documents form groups.

1. One hash function maps shingles to 64 bits. A document keeps the ``retained`` smallest hashes
   of its set: a uniform sample of it, and the whole set of a short document.
2. Documents with equal sets are represented by the one with the smallest id.
3. Every retained hash has an inverted list of documents. Linked documents share most of what
   they retain, so they meet in a list even if each enters only the lists of its few rarest
   hashes. Common phrases and passages that unrelated documents share are thereby left out,
   without dropping any link.
4. The lists are merged under one document each, their leader, and cut into blocks of bounded
   size; a long list becomes several blocks, so that each pair still meets in one.
5. In a block, union sketches estimate all similarities. Documents without any promising partner
   leave. For the others, whole sets are compared exactly, and a block returns no pairs but a
   forest that joins what is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.llm.components import connected_components
from tunescope.llm.tokens import longs, mix, pieces, shingle_hashes, text_buffer, words_of
from tunescope.session import cut_lineage

#: Documents and shingles that a block takes from a group, about; it holds two such parts.
BLOCK = 128
BLOCK_SHINGLES = 1 << 21
#: Standard deviations of a sketch's estimate that candidate search allows for.
DEVIATIONS = 6


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    hashes, firsts = shingle_hashes(words_of(*text_buffer(batch.column("text"))), width)
    return (np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True))


def shingle_sketches(docs: DataFrame, width: int, retained: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the size of its set, two sums that identify the set, and
    its ``retained`` smallest hashes in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = list(_sets(batch, width))
            least = [s[:retained] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(longs(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64))),
                    pa.array(longs(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64))),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, least)], dtype=np.int32), pa.array(longs(np.concatenate(least)))),
                ],
                names=["doc_id", "n_shingles", "sum_a", "sum_b", "retained"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, sum_a long, sum_b long, retained array<long>")


def _prefix(kept: Column, percent: int, retained: int) -> Column:
    """How many of its ``kept`` hashes a document must enter lists for, rarest first, to meet each
    linked document. Those of a whole set may lack what the threshold allows; those of a sample
    may lack more by chance."""
    share = percent / 100
    chance = F.sqrt(kept * share * (1 - share)) * DEVIATIONS
    least = F.when(kept <= share * retained, F.ceil(kept * percent / 100)).otherwise(F.floor(kept * share - chance))
    return kept - F.greatest(least, F.lit(1)) + 1


def _groups_to_compare(sets: DataFrame, percent: int, retained: int) -> DataFrame:
    """(leader, node): every two linked nodes have a leader in common."""
    posted = sets.select("node", F.size("retained").alias("kept"), F.explode("retained").alias("hash"))
    frequency = posted.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    lists = posted.join(frequency, "hash").groupBy("node", "kept").agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("shared"))
    alone = F.col("kept") - F.size("shared")
    entered = F.greatest(_prefix(F.col("kept"), percent, retained) - alone, F.lit(0)).cast("int")
    lists = cut_lineage(lists.select("node", alone.alias("alone"), F.explode(F.slice("shared", F.lit(1), entered)).alias("at")).select("node", "alone", "at.hash"))
    # The document with the fewest hashes of its own is closest to what a group has in common; it
    # leads most of the group's lists, which so become one.
    leaders = lists.groupBy("hash").agg(F.min(F.struct("alone", "node")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return lists.join(leaders, "hash").select(F.col("first.node").alias("leader"), "node").distinct()


def _in_blocks(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of every group's nodes (leader, node, size), dealt into blocks (leader, low, high) of bounded
    size so that each pair of a group is in at least one."""
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    parts = groups.groupBy("leader").agg(needed.alias("parts"), F.count("*").alias("n")).filter("n > 1").drop("n")
    dealt = groups.drop("size").join(parts, "leader").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).join(rows, "node")
    other = F.explode(F.when(F.col("parts") < 3, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("other", other)
    whole = F.col("parts") < 3
    return dealt.select(
        "leader",
        F.when(whole, 0).otherwise(F.least("part", "other")).alias("low"),
        F.when(whole, 0).otherwise(F.greatest("part", "other")).alias("high"),
        "node",
        *[c for c in rows.columns if c != "node"],
    )


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of some sorted sets have in common."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, counts = np.unique(flat, return_inverse=True, return_counts=True)
    shared = counts > 1
    at, owner = (np.cumsum(shared) - 1)[at[shared[at]]], owner[shared[at]]
    order = np.argsort(at, kind="stable")
    at, owner, out = at[order], owner[order], np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(at, [start, start + columns])
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[owner[a:b], at[a:b] - start] = 1
        out += has @ has.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out.astype(np.int64)


def _promising(percent: int, retained: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """The nodes whose union sketch with another one lets both be linked."""
        # In the order that they were retained by: without a sign.
        sets = [np.sort(np.asarray(x, dtype=np.int64).view(np.uint64)) for x in block["retained"]]
        most = np.array([s[-1] if len(s) == retained else np.iinfo(np.uint64).max for s in sets], dtype=np.uint64)
        below = np.array([np.searchsorted(s, most, side="right") for s in sets])  # [i, j]: of i, up to j's largest
        sizes = np.array([len(s) for s in sets])
        mine = np.minimum(below, sizes[:, None])
        common = common_counts(sets)
        estimate = common / np.maximum(mine + mine.T - common, 1)
        share = percent / 100
        np.fill_diagonal(estimate, 0)
        likely = estimate >= share - DEVIATIONS * math.sqrt(share * (1 - share) / retained)
        return block.loc[likely.any(axis=1), ["leader", "node"]]

    return run


def _forest(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Each node of a block with the least node that exact links lead to."""
        sets = [np.frombuffer(x, dtype=np.int64) for x in block["whole"]]
        sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        nodes = block["node"].to_numpy()
        least, before = nodes, None
        while before is None or (least != before).any():
            before, least = least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1)
        return pd.DataFrame({"a": nodes, "b": least})[nodes != least]

    return run


def _whole_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            whole = pa.array([np.sort(longs(s)).tobytes() for s in _sets(batch, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), whole], names=["node", "whole"])

    return docs.mapInArrow(run, "node long, whole binary")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, retained: int = 64) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. Returns one row per row
    of ``docs``: doc_id, n_shingles (size of the set), component_id (smallest doc_id of the group)
    and kept (doc_id = component_id: one document of each group).

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer words
    than ``width`` is one shingle. A null or empty text has none and is a group of its own, as is a
    row without doc_id (its component_id is null, and it is kept). Rows that repeat a doc_id are
    one document: all of them get its group. An empty table gives an empty result.
    """
    sketches = cut_lineage(shingle_sketches(docs, width, retained))
    identity = ["n_shingles", "sum_a", "sum_b"]
    sets = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(identity).agg(F.min("doc_id").alias("node"), F.min_by("retained", "doc_id").alias("retained"))
    sets = cut_lineage(sets)
    groups = cut_lineage(_groups_to_compare(sets, percent, retained))
    promising = _in_blocks(groups.withColumn("size", F.lit(retained)), sets.select("node", "retained"))
    promising = promising.groupBy("leader", "low", "high").applyInPandas(_promising(percent, retained), "leader long, node long").distinct()
    promising = cut_lineage(promising.join(sets.select("node", F.col("n_shingles").alias("size")), "node"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    whole = _whole_sets(texts.join(promising.select("node").distinct(), "node", "left_semi"), width).dropDuplicates(["node"])
    links = _in_blocks(promising, whole).groupBy("leader", "low", "high").applyInPandas(_forest(percent), "a long, b long")
    components = connected_components(links)
    return (
        sketches.select("doc_id", *identity)
        .join(sets.select("node", *identity), identity, "left")
        .join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
