"""Lines that many documents repeat: menus, notices, boilerplate.

Per distinct line, Spark counts the documents that hold it and finds the largest doc_id among
them. The lines over the limit go into an index of minimal perfect hash functions, one for each
shard of the hash space, beside compact arrays of fingerprints, counts and keepers. Documents then
look their lines up in those arrays; lines are never joined with lines. An index of bounded size is
sent to every task. A larger one stays distributed, and the documents' hashes go to the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.llm.line_index import LineIndex
from tunescope.llm.tokens import lines_of, longs, pieces, text_buffer
from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage

SHARD_LINES = 1 << 16
#: An index of at most so many lines is sent to every task: 24 bytes a line and a few bits.
SENT_LINES = 2_000_000
#: Lookups in one shard that one task does at a time.
LOOKUPS = 1 << 20
_PARTS = ["sizes", "taken", "fingerprints", "counts", "keepers"]
_NO_ID = np.iinfo(np.int64).min


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy(zero_copy_only=False)


def _long_lines(batch: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every line of at least ``min_chars`` code points, once per row."""
    lines = lines_of(*text_buffer(batch.column("text")))
    rows = np.repeat(np.arange(batch.num_rows), np.diff(lines.firsts))
    long = lines.lengths >= min_chars
    rows, keys = rows[long], lines.keys[long]
    order = np.lexsort((rows, keys))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(key, n, keeper) of each line of at least ``min_chars`` code points that at least
    ``min_docs`` rows hold: hash, number of rows, largest doc_id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows, keys = _long_lines(batch, min_chars)
            if len(keys):
                starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                counts = np.diff(np.append(starts, len(keys)))
                yield pa.RecordBatch.from_arrays([pa.array(longs(keys[starts])), pa.array(counts), pa.array(np.maximum.reduceat(_ids(batch)[rows], starts))], names=["key", "n", "keeper"])

    found = docs.select("doc_id", "text").mapInArrow(run, "key long, n long, keeper long")
    return found.groupBy("key").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper")).filter(F.col("n") >= min_docs)


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    columns = (lines[c].to_numpy() for c in ("n", "keeper"))
    index = LineIndex.build(lines["key"].to_numpy().view(np.uint64), *columns)
    return pd.DataFrame([(lines["shard"].iloc[0], *index.pack())], columns=["shard", *_PARTS])


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the hash space, with the packed index of its lines."""
    schema = "shard int, " + ", ".join(f"{c} binary" for c in _PARTS)
    return lines.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(_build_shard, schema)


def _schema(docs: DataFrame) -> T.StructType:
    """The columns of ``docs``, with the counts in place of any of the same names."""
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("n_lines", "n_dropped", "to_drop")]
    return T.StructType([*kept, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


def _without(batch: pa.RecordBatch, names: list[str], drops: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """The batch without the lines for which ``drops`` (row and key of each line) is true."""
    data, offsets = text_buffer(batch.column("text"))
    lines = lines_of(data, offsets)
    counts = np.diff(lines.firsts)
    rows = np.repeat(np.arange(batch.num_rows), counts)
    dropped = drops(rows, lines)
    gone = np.bincount(rows[dropped], minlength=batch.num_rows)
    texts = batch.column("text")
    if gone.any():
        texts, raw = texts.to_pylist(), data.tobytes()
        for i in np.flatnonzero(gone).tolist():
            kept = np.flatnonzero(~dropped[lines.firsts[i] : lines.firsts[i + 1]]) + lines.firsts[i]
            texts[i] = b"\n".join(raw[a:b] for a, b in zip(lines.starts[kept].tolist(), lines.ends[kept].tolist(), strict=True)).decode()
        texts = pa.array(texts, batch.schema.field("text").type)
    columns = {name: texts if name == "text" else batch.column(name) for name in names[:-2]}
    return pa.RecordBatch.from_arrays([*columns.values(), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], names=names)


def _drop_by_sent_index(docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int) -> DataFrame:
    packed = {row["shard"]: tuple(bytes(row[c]) for c in _PARTS) for row in shards.collect()}
    sent = docs.sparkSession.sparkContext.broadcast(packed)
    schema = _schema(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {k: LineIndex.unpack(*parts) for k, parts in sent.value.items()}
        for batch in pieces(batches, "text"):
            ids = _ids(batch)

            def drops(rows: np.ndarray, lines, ids: np.ndarray = ids) -> np.ndarray:
                out, shard = lines.lengths >= min_chars, np.mod(longs(lines.keys), n_shards)
                for k in np.unique(shard[out]).tolist():
                    here = np.flatnonzero(out & (shard == k))
                    at = indexes[k].find(lines.keys[here]) if k in indexes else np.full(len(here), -1)
                    out[here] = at >= 0
                    here, at = here[at >= 0], at[at >= 0]
                    if len(here):
                        out[here] = indexes[k].keepers[at] != ids[rows[here]]
                return out

            yield _without(batch, schema.names, drops)

    return docs.mapInArrow(run, schema)


def lookup_parts(asked: DataFrame, lookups: int = LOOKUPS) -> DataFrame:
    """Into how many parts the lookups (column shard) of each shard are dealt: shard, parts."""
    return asked.groupBy("shard").agg(F.ceil(F.count("*") / lookups).cast("int").alias("parts"))


def _drop_by_asking_shards(docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int) -> DataFrame:
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows, keys = _long_lines(batch, min_chars)
            yield pa.RecordBatch.from_arrays([pa.array(_ids(batch)[rows]), pa.array(longs(keys))], names=["asker", "key"])

    def answer(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(shard):
            return asked.loc[[], ["asker", "key"]]
        index = LineIndex.unpack(*(shard[c].iloc[0] for c in _PARTS))
        at = index.find(asked["key"].to_numpy().view(np.uint64))
        gone = (at >= 0) & (index.keepers[at] != asked["asker"].to_numpy())
        return asked.loc[gone, ["asker", "key"]]

    schema = _schema(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            gone = batch.column("to_drop")
            per_row = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            pairs = set(zip(np.repeat(np.arange(batch.num_rows), per_row).tolist(), gone.flatten().to_pylist(), strict=True))

            def drops(rows: np.ndarray, lines, pairs: set = pairs) -> np.ndarray:
                long = lines.lengths >= min_chars
                return np.fromiter(((r, k) in pairs if x else False for r, k, x in zip(rows.tolist(), longs(lines.keys).tolist(), long.tolist(), strict=True)), dtype=bool, count=len(rows))

            yield _without(batch, schema.names, drops)

    asked = docs.select("doc_id", "text").mapInArrow(ask, "asker long, key long")
    asked = cut_lineage(asked.select("asker", "key", F.pmod("key", F.lit(n_shards)).cast("int").alias("shard")))
    # A line that very many documents hold is asked for by all of them. A shard with many lookups is copied,
    # once for each part of them, so copies grow with the lookups alone.
    parts = lookup_parts(asked)
    part = F.pmod(F.xxhash64("asker"), F.col("parts")).cast("int").alias("part")
    asked = join_small(asked, parts, ["shard"]).select("asker", "key", "shard", part)
    copies = join_small(shards, parts, ["shard"], salts=1).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    gone = asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(answer, "asker long, key long")
    gone = gone.groupBy("asker").agg(F.collect_set("key").alias("to_drop"))
    asking = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID)))
    return docs.drop("to_drop").join(gone, asking == F.col("asker"), "left").drop("asker").mapInArrow(run, schema)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, sent_lines: int = SENT_LINES) -> DataFrame:
    """Remove lines of at least ``min_chars`` code points that at least ``min_docs`` documents hold,
    except from the document with the largest doc_id among them.

    ``docs`` needs doc_id (an integer) and text. Returns its rows and columns with ``text`` changed,
    n_lines (lines before) and n_dropped; columns that already have these names are replaced.

    Lines are equal if they are so without ASCII white space at both ends and with A-Z lower-cased.
    A null or empty text has one empty line and stays as it is. Every row counts as a document; if
    rows share the largest doc_id, each of them keeps the line. A missing doc_id counts as the
    smallest. An empty table gives an empty result.
    """
    lines = cut_lineage(repeated_lines(docs, min_chars, min_docs))
    n = lines.count()
    n_shards = max(1, -(-n // SHARD_LINES))
    shards = build_shards(lines, n_shards)
    drop = _drop_by_sent_index if n <= sent_lines else _drop_by_asking_shards
    return drop(docs, shards, n_shards, min_chars)
