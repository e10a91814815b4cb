"""Quality rules: plain text statistics, and how much a text reads like trusted documents.

Word unigrams and bigrams are hashed into buckets. Two multinomials are counted over all
documents: one of the raw corpus, one of its trusted part. A document's score is the mean log
ratio of its n-grams under the two, so its length has no influence. Every document is judged by
the same threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.llm.tokens import WHITE_SPACE, Words, lines_of, mix, pieces, shingle_hashes, text_buffer, words_of

BUCKETS = 1 << 18
#: N-grams of each bucket that are taken to be as common in trusted as in all documents. A rare
#: n-gram that the trusted documents happen to lack so says little, a frequent one says much.
NEUTRAL = 20.0
THRESHOLD = -0.2

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _equal_in_text(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry, whether its text has an equal one, and whether an equal one comes earlier."""
    own = mix(hashes ^ mix(rows.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, any_equal = np.zeros(len(own), dtype=bool), np.zeros(len(own), dtype=bool)
    earlier[order[1:]] = same
    any_equal[order[1:]] |= same
    any_equal[order[:-1]] |= same
    return any_equal, earlier


def text_statistics(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Per text of a buffer: words, code points in them, symbols, lines with a word that repeat an
    earlier line, and words in runs of three that the text has more than once."""
    texts = len(offsets) - 1
    counts = np.diff(words.firsts)
    total = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[offsets])
    lines = lines_of(data, offsets, lower=False, stripped=False)
    rows = np.repeat(np.arange(texts), np.diff(lines.firsts))
    filled = lines.lengths > 0
    _, repeats = _equal_in_text(lines.keys[filled], rows[filled])
    windows, firsts = shingle_hashes(words, 3)
    per_text = np.where(counts >= 3, np.diff(firsts), 0)
    windows = windows[np.repeat(counts >= 3, np.diff(firsts))]
    owner = np.repeat(np.arange(texts), per_text)
    repeated, _ = _equal_in_text(windows, owner)
    at = np.arange(len(windows)) + np.repeat(words.firsts[:-1] - np.concatenate(([0], np.cumsum(per_text)[:-1])), per_text)
    covered = np.zeros(words.firsts[-1] + 3, dtype=bool)
    for k in range(3):
        covered[at[repeated] + k] = True
    return {
        "n_words": counts,
        "word_chars": total(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": np.bincount(rows[filled][repeats], minlength=texts),
        "n_repeat_words": np.diff(np.concatenate(([0], np.cumsum(covered, dtype=np.int64)))[words.firsts]),
    }


def _ngram_buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and every two neighbouring words."""
    rows = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[rows[1:] == rows[:-1]] if len(rows) else words.hashes
    grams = np.concatenate((words.hashes, pairs)) % np.uint64(buckets)
    return grams.astype(np.int64), np.concatenate((rows, rows[1:][rows[1:] == rows[:-1]]))


def _ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often the n-grams of each bucket occur in ``docs``. Each task sums its rows into an array
    of fixed length before anything moves."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets)
        for batch in pieces(batches, "text"):
            sums += np.bincount(_ngram_buckets(words_of(*text_buffer(batch.column("text")), lower=False), buckets)[0], minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n double").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets)
    out[counts["bucket"]] = counts["n"]
    return out


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> np.ndarray:
    """Per bucket, the log of its share in the trusted documents over its share in all documents."""
    raw, good = _ngram_counts(docs, buckets), _ngram_counts(trusted, buckets)
    if not good.sum():
        return np.zeros(buckets, dtype=np.float32)
    share = good.sum() / raw.sum()
    return np.log((good + NEUTRAL * share) / (raw + NEUTRAL) / share).astype(np.float32)


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, min_words: int = 50, max_repeated: int = 50, buckets: int = BUCKETS) -> DataFrame:
    """Judge every document by plain rules and by its likeness to trusted documents.

    ``docs`` needs doc_id (an integer) and text, ``trusted`` (some of them) text; other columns are
    ignored. Returns per row: doc_id; n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (see ``text_statistics``); base_failed (fewer than ``min_words`` words, or more
    than ``max_repeated`` percent of them in repeated runs); kept (not base_failed, and a score of
    at least ``threshold``); score.

    A null or empty text has no words, fails and scores 0. Without any trusted text all scores are
    0 and only the plain rules decide. Repeated rows are judged alike.
    An empty table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(ngram_log_ratios(docs, trusted, buckets))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            words = words_of(data, offsets, lower=False)
            found = text_statistics(data, offsets, words)
            grams, rows = _ngram_buckets(words, buckets)
            score = np.bincount(rows, weights=ratios.value[grams], minlength=batch.num_rows) / np.maximum(np.bincount(rows, minlength=batch.num_rows), 1)
            failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeated * found["n_words"])
            columns = [batch.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in _STATISTICS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score)], names=["doc_id", *_STATISTICS, "base_failed", "kept", "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _STATISTICS) + ", base_failed boolean, kept boolean, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
