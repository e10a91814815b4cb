"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of its hashed byte trigrams, with letters in lower case and
everything else as blanks. Each language has several centroids, found by clustering example texts,
so that prose, lists and headlines need not share one. The language of the centroid with the
largest cosine wins; a text that is far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.llm.tokens import pieces, text_buffer, trigram_counts

SIZE = 2048
#: Example texts of each language that the centroids are fitted on, about.
EXAMPLES = 400
CENTROIDS = 4
UNDETERMINED = "und"
#: Size classes of texts, each twice the size of the one before.
CLASSES = 24

_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128][[not chr(i).isalpha() for i in range(128)]] = 32


class LanguageModel(NamedTuple):
    """Inverse document frequencies, unit centroids, and for each of those its language and the smallest
    cosine that it accepts from texts of every size class."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest: np.ndarray


def _counts(column: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(pc.utf8_lower(column))
    return np.sqrt(trigram_counts(_LETTER[data], offsets, SIZE))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine: start far apart, then move to the means."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack((centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]))
    for _ in range(10):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.stack([vectors[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def _size_class(counts: np.ndarray) -> np.ndarray:
    """The power of two below each text's number of trigrams."""
    return np.log2(np.clip((counts**2).sum(axis=1), 1, 2 ** (CLASSES - 1))).astype(np.int64)


def _limits(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Per size class, a third of the cosine that examples of about that size usually have. The longer a text, the
    closer it is to its language; texts in another one stay as far away as before. Larger classes than the
    examples have take the limit of the largest, smaller ones less by the root of two for each class."""
    out = np.full(CLASSES, np.nan)
    for k in range(CLASSES):
        alike = cosines[abs(sizes - k) <= 1]
        if len(alike) >= min(10, len(cosines)):
            out[k] = np.median(alike) / 3
    known = np.flatnonzero(~np.isnan(out))
    if not len(known):
        return np.zeros(CLASSES)
    out = np.interp(np.arange(CLASSES), known, out[known])
    return out / np.sqrt(2) ** np.maximum(known[0] - np.arange(CLASSES), 0)


def fit_languages(labelled: DataFrame, examples: int = EXAMPLES, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from rows of doc_id, text and lang. Rows without text or lang are left out. About
    ``examples`` rows of each language are drawn by a hash of doc_id; only their vectors (8 kB each)
    reach the driver. The number of languages must be one that a label set has, not one that grows
    with the corpus."""
    rows = labelled.select(F.col("doc_id").cast("string"), F.col("text").cast("string"), F.col("lang").cast("string")).filter("length(text) > 0 and lang is not null")
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(np.ones(SIZE, dtype=np.float32), np.zeros((0, SIZE), dtype=np.float32), [], np.zeros((0, CLASSES)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rates = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1_000_000, -(-1_000_000 * examples // n)))])
    drawn = rows.filter(part < rates[F.col("lang")]).select("lang", "text")

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", rows=1024):
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([v.tobytes() for v in _counts(batch.column("text"))], pa.binary())], names=["lang", "vector"])

    found = drawn.mapInArrow(vectors, "lang string, vector binary").orderBy("lang", "vector").collect()
    counts = np.stack([np.frombuffer(r["vector"], dtype=np.float32) for r in found]) if found else np.zeros((0, SIZE), dtype=np.float32)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    unit, of = _unit(counts * idf), np.array([r["lang"] for r in found])
    own = {lang: _clustered(unit[of == lang], centroids) for lang in sorted(set(of.tolist()))}
    sizes = _size_class(counts)
    nearest = {lang: _limits(sizes[of == lang], (unit[of == lang] @ c.T).max(axis=1)) for lang, c in own.items()}
    return LanguageModel(idf, np.vstack(list(own.values())), [lang for lang, c in own.items() for _ in c], np.stack([nearest[lang] for lang, c in own.items() for _ in c]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row of ``docs`` (text).

    Returns its rows and columns with lang_pred, score (cosine to the nearest centroid, 0 to 1) and
    rejected (no letter, or farther from the centroid than texts of its size in that language), in place of columns
    of these names. A text that is null or has no letter is ``und`` with score 0. Ties go to the
    language first in the alphabet. Repeated rows are judged alike; an empty table gives an empty
    result. A model without languages rejects all.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}
    schema = T.StructType([*(f for f in docs.schema.fields if f.name.lower() not in added), *(T.StructField(k, v) for k, v in added.items())])
    kept = schema.names[: -len(added)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, centroids, languages, nearest = sent.value
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for batch in pieces(batches, "text", rows=1024):
            text = batch.column("text").cast(pa.string())
            letters = pc.match_substring_regex(text, r"\pL").fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            best, score, far = np.full(len(letters), -1), np.zeros(len(letters)), np.ones(len(letters), dtype=bool)
            if languages:
                counts = _counts(text)
                cosines = _unit(counts * idf) @ centroids.T
                best = np.where(letters, cosines.argmax(axis=1), -1)
                score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
                far = ~letters | (score < nearest[best, _size_class(counts)])
            columns = [*(batch.column(n) for n in kept), pa.array(names[best], pa.string()), pa.array(score), pa.array(far)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
