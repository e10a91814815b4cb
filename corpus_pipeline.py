"""The corpus pipeline: from raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of the stored
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.llm import contamination, language, mixing, near_duplicates, repeated_lines
from tunescope.llm.jobs import mixing_targets
from tunescope.operators.joins import join_small
from tunescope.session import checkpoint_root, cut_lineage, stage


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and all others in one, so that none of theirs is replaced."""
    return docs.select(*needed, F.struct(F.lit(None).alias("none"), *[c for c in docs.columns if c not in needed]).alias("others"))


def _unpacked(docs: DataFrame, packed: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, some with ``new`` values."""
    others = packed.schema["others"].dataType.names
    own = lambda c: F.col("others")[c] if c in others else F.col(c)
    return packed.select(*[new.get(c, own(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents in none of the known languages go, and so do those
    without a letter. Other columns stay as they are. An empty table gives an empty one."""
    found = language.identify_languages(_packed(docs, "text"), language.fit_languages(docs)).filter("not rejected")
    return _unpacked(docs, found, lang=F.col("lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove boilerplate lines that many documents share, and set ``n_chars`` anew. A document that
    has nothing else left goes; null and empty texts stay as they are."""
    left = repeated_lines.drop_repeated_lines(_packed(docs, "doc_id", "text")).filter("n_dropped = 0 or trim(text) <> ''")
    return _unpacked(docs, left, n_chars=F.length("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id: five-word
    shingles, similarity 0.8. Every row counts by itself, also if its doc_id is null or repeated."""
    keyed = stage(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"))
    groups = cut_lineage(groups.select(F.col("doc_id").alias("__row"), "component_id"))
    several = groups.filter("__row <> component_id").select("component_id").distinct()
    members = join_small(groups, several, ["component_id"], "left_semi", salts=1)
    members = cut_lineage(members.join(keyed.select("__row", "doc_id"), "__row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    copies = join_small(members, members.groupBy("component_id").agg(first).select("first.__row"), ["__row"], "left_anti", salts=1)
    return join_small(keyed, copies.select("__row"), ["__row"], "left_anti", salts=1).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whatever their doc_id. Null and empty texts stay."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return contamination.drop_contaminated(docs, items).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw half of the tokens to the usual mix of sources, languages and topics. Adds topic,
    n_tokens and probability, in place of columns of these names. Documents without a word go."""
    counted = mixing.with_topics(docs)
    cells = mixing.token_cells(counted)
    return mixing.mix_sources(counted, cells, mixing_targets(cells)).filter("drawn").drop("drawn")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``base_dir``. Each stage's result is written
    to a new folder on shared storage, so that a lost executor never costs more than one stage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
