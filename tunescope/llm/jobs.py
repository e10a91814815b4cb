"""The jobs: one function of the session and the folder of the tables for each question.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunescope.llm import collocations, contamination, language, merkle, mixing, near_duplicates, quality_classifier, quality_rules, repeated_lines, token_files, urls, warc
from tunescope.operators.joins import join_small
from tunescope.session import checkpoint_root, cut_lineage

HOST_RULES = (
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and a similarity of 0.85:
    doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"), width=3, percent=85)


def mixing_targets(cells: DataFrame) -> dict[str, DataFrame]:
    """The usual mix: sources by the square root of their size, languages by its power of 0.7, and
    topics alike."""
    powers = {"source": 0.5, "lang": 0.7, "topic": 0.0}
    return {column: mixing.tempered_shares(cells, column, power) for column, power in powers.items()}


def mix_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of the corpus's tokens, drawn to the usual mix: every document with source, lang, topic,
    n_tokens, probability and drawn."""
    docs = mixing.with_topics(_table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang"))
    docs = cut_lineage(docs.drop("text"))
    cells = mixing.token_cells(docs)
    return mixing.mix_sources(docs, cells, mixing_targets(cells))


def verdicts_on_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule: page_id, host, path, rule,
    verdict, strict_terms, soft_terms."""
    return urls.judge_urls(_table(spark, base_dir, "pages"), HOST_RULES)


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept, with all documents labelled as good
    as the trusted ones: doc_id, the statistics, base_failed, kept, score."""
    good = _table(spark, base_dir, "labels").filter("quality = 1").select("doc_id")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    # Text moves, once, only if there are too many ids to send to every task.
    return quality_rules.judge_quality(docs, join_small(docs, good, ["doc_id"], "left_semi", salts=1))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page in a new folder on shared storage and read the archives back: page_id,
    payload_bytes, payload_digest, record_type, refers_to."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    index = warc.archive_pages(_table(spark, base_dir, "pages"), folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, n_shingles, n_found, containment."""
    return contamination.find_contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them: doc_id, held_out,
    lang_pred, score, rejected."""
    docs, held_out = _table(spark, base_dir, "documents"), _held_out(4, 2)
    found = language.identify_languages(docs, language.fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated lines leaves of every document: doc_id, n_lines, n_dropped and the
    SHA-256 of the rest."""
    left = repeated_lines.drop_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels: doc_id, held_out,
    score, predicted."""
    docs, held_out = _table(spark, base_dir, "documents").select("doc_id", "text"), _held_out(5, 0)
    labelled = docs.join(_table(spark, base_dir, "labels").select("doc_id", "quality").filter(~held_out), "doc_id")
    found = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labelled))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def proofs_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on a copy of the table in which a fifth of the texts have
    lost their capitals: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(changed, merkle.row_digest([*fields, merkle.ascii_lowered(F.col("text"))]))
    leaves = _table(spark, base_dir, "documents").select("doc_id", "source", merkle.row_digest([*fields, "text"]).alias("leaf"), found.alias("found"))
    proofs = merkle.merkle_proofs(leaves, "source", ["doc_id"])
    proofs = proofs.withColumn("folded_root", merkle.folded_root(F.coalesce("found", "leaf"), F.col("path")))
    digests = [merkle.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")]
    return proofs.select("doc_id", "leaf", "subroot", "root", *digests)


def token_ids_of_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in a new folder on shared storage and read them back: doc_id, start,
    n_tokens, ids_crc32. ``tokenizer`` is a tokenizer's JSON file, else byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names; the driver alone reads it."""
    text = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    found = token_files.read_documents(token_files.write_token_files(_table(spark, base_dir, "documents"), folder, text))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def collocations_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 collocations of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(_table(spark, base_dir, "documents"))
