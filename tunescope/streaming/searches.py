"""Answering artist searches as they are asked, against the stored catalogue.

Searches are read as a file stream; each micro-batch is answered with the batch operator
against an artist index built once per run from the catalogue (distinct names with track
counts, and their gram postings) and written to shared storage, so batches reuse it instead of
re-indexing the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunescope.operators.search import artist_index, artist_search_counts
from tunescope.sources.tables import read_table, table_path
from tunescope.streaming.common import BATCH_BYTES, as_glob, read_batches, stream_paths, write_batch

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)
ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("matched_tracks", T.LongType()),
        T.StructField("matched_artists", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_search_stream(
    spark: SparkSession, terms_path: str, catalogue: DataFrame, out_dir: str, checkpoint: str, bytes_per_batch: int = BATCH_BYTES
) -> None:
    """Answer every search available now (resuming from ``checkpoint``), then stop."""
    artists, postings = artist_index(catalogue)
    artists.write.mode("overwrite").parquet(f"{out_dir}/index/artists")
    postings.write.mode("overwrite").parquet(f"{out_dir}/index/postings")
    index = (spark.read.parquet(f"{out_dir}/index/artists"), spark.read.parquet(f"{out_dir}/index/postings"))

    stream = spark.readStream.schema(TERMS_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(as_glob(terms_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(artist_search_counts(None, batch, index=index), f"{out_dir}/answers", batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_artist_searches(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Answer the recorded searches as a stream until caught up; return every answer."""
    terms = table_path(base_dir, "search_terms")
    out, ckpt = stream_paths(spark, "searches", terms, out_dir, checkpoint)
    run_search_stream(spark, terms, read_table(spark, base_dir, "catalog_tracks"), out, ckpt)
    return read_batches(spark, f"{out}/answers", ANSWER_SCHEMA).drop("batch_id")
