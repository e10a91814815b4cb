"""Benchmark decontamination: find test items inside documents.

A short item is a small part of a long document, so their Jaccard similarity says nothing. What
counts is the share of the item's word shingles that the document contains. The search is
therefore built on the items: each keeps the shingles with its smallest hashes, which are a uniform
sample of it. A document that contains most of the item contains most of that sample. How many
of them it must have depends on the item's size class: all that the threshold asks for if the
sample is the whole item, and fewer, by the sample's possible deviation, for larger items. The
documents so found are compared with the items' whole sets.

Everything is a join or an aggregate of built-in functions. Documents are split into shingles where
they are read and meet a table of samples there; only matches are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage

SAMPLE = 16
#: Standard deviations of a sample's estimate that the search allows for.
DEVIATIONS = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), "")


def shingles(rows: DataFrame, key: str, width: int) -> DataFrame:
    """(key, hash) of every run of ``width`` words of every text, repeats included."""
    words = rows.select(key, _words(F.col("text")).alias("w"))
    shifted = [F.slice("w", k + 1, F.greatest(F.size("w") - width + 1, F.lit(0))).alias(f"w{k}") for k in range(width)]
    runs = words.filter(F.size("w") >= width).select(key, *shifted).select(key, F.inline(F.arrays_zip(*[f"w{k}" for k in range(width)])))
    return runs.select(key, F.xxhash64(*[f"w{k}" for k in range(width)]).alias("hash"))


def _least_hits(size: Column, percent: int) -> Column:
    share = percent / 100
    by_chance = SAMPLE * share - DEVIATIONS * (SAMPLE * share * (1 - share)) ** 0.5
    return F.when(size <= SAMPLE, F.ceil(size * percent / 100)).otherwise(F.lit(max(1, int(by_chance))))


def _found(docs: DataFrame, items: DataFrame, width: int, percent: int) -> DataFrame:
    sets = cut_lineage(shingles(items, "item_id", width).distinct())
    ordered = sets.groupBy("item_id").agg(F.sort_array(F.collect_list("hash")).alias("all"))
    sizes = ordered.select("item_id", F.size("all").alias("n_shingles"))
    samples = ordered.select("item_id", F.explode(F.slice("all", 1, SAMPLE)).alias("hash"))
    samples = samples.groupBy("hash").agg(F.collect_list("item_id").alias("items"))
    hits = join_small(shingles(docs, "doc_id", width), samples, ["hash"]).groupBy("doc_id", "hash").agg(F.first("items").alias("items"))
    hits = hits.select("doc_id", F.explode("items").alias("item_id")).groupBy("doc_id", "item_id").count()
    likely = cut_lineage(hits.join(sizes, "item_id").filter(F.col("count") >= _least_hits(F.col("n_shingles"), percent)).select("doc_id", "item_id", "n_shingles"))
    texts = join_small(docs, likely.select("doc_id").distinct(), ["doc_id"], "left_semi")
    wanted = sets.join(likely.select("item_id").distinct(), "item_id", "left_semi").select("hash").distinct()
    present = join_small(shingles(texts, "doc_id", width), wanted, ["hash"], "left_semi").distinct()
    common = likely.join(sets, "item_id").join(present, ["doc_id", "hash"]).groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_found"))
    return common.filter(100 * F.col("n_found") >= percent * F.col("n_shingles"))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the ``items`` (item_id, text) that documents (doc_id, text) contain: at least ``percent``
    of an item's distinct shingles of ``width`` words.

    Returns a row for each document and item: doc_id, item_id, n_shingles, n_found, containment. Words
    are runs of anything but ASCII white space, in lower case. An item of fewer words than ``width`` is
    found where its words stand in the same order next to each other. Null or empty texts contain
    nothing and are found nowhere, and rows without an id are left out. Rows that repeat an id count as
    one text with all their shingles. Other columns are ignored. Empty tables give an empty result."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id is not null")
    items = items.withColumn("width", F.least(F.size(_words(F.col("text"))), F.lit(width))).filter("width > 0")
    widths = [r["width"] for r in items.select("width").distinct().collect()]
    found = [_found(docs, items.filter(F.col("width") == w), w, percent) for w in sorted(widths)]
    out = found[0] if found else docs.selectExpr("doc_id", "doc_id as item_id", "0 as n_shingles", "0L as n_found").limit(0)
    for other in found[1:]:
        out = out.unionByName(other)
    return out.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all columns, that contain none of the ``items``. Rows are told apart by
    their texts, so doc_id may be missing or repeated."""
    text = F.xxhash64(F.col("text").cast("string"))
    found = find_contamination(docs.select(text.alias("doc_id"), "text"), items, width, percent)
    found = found.select(F.col("doc_id").alias("__text")).distinct()
    return join_small(docs.withColumn("__text", text), found, ["__text"], "left_anti").drop("__text")
