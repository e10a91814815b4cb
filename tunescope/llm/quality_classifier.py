"""A quality classifier learnt from trusted documents and unlabelled web text.

Nobody labels bad documents here. The classifier minimises the non-negative unbiased risk of
positive-unlabelled learning: the error on unlabelled text, less the part that its good documents
are expected to cause, which can't fall below zero. The share of good documents, the class prior,
is estimated beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.llm.quality_rules import text_statistics
from tunescope.llm.tokens import pieces, text_buffer, trigram_counts, words_of

SIZE = 512
#: Documents of each kind, positive and unlabelled, that the classifier is fitted on, about.
EXAMPLES = 4000
STEPS = 400


class QualityModel(NamedTuple):
    """Means and scales of the features, their weights and the intercept."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(column: pa.Array) -> np.ndarray:
    """Trigram frequencies, and rates of repetition, symbols and word length, per text."""
    data, offsets = text_buffer(column)
    words = words_of(data, offsets, lower=False)
    found = text_statistics(data, offsets, words)
    n, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    rates = (found["n_repeat_words"] / n, found["n_symbols"] / n, np.minimum(found["word_chars"] / n, 20) / 20, found["n_symbols"] / chars, 1 / n)
    grams = trigram_counts(data, offsets, SIZE)
    grams = np.sqrt(grams / np.maximum(grams.sum(axis=1, keepdims=True), 1))
    return np.hstack((grams, np.stack(rates, axis=1).astype(np.float32)))


def _sample(docs: DataFrame, total: int) -> np.ndarray:
    """Features of about ``EXAMPLES`` of ``total`` rows, drawn by a hash of doc_id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", rows=2048):
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in _features(batch.column("text"))], pa.binary())], names=["features"])

    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000))
    drawn = docs.filter(part < min(1_000_000, -(-1_000_000 * EXAMPLES // max(total, 1)))).select(F.col("text").cast("string"))
    rows = drawn.mapInArrow(run, "features binary").orderBy("features").collect()
    return np.stack([np.frombuffer(r["features"], dtype=np.float32) for r in rows]) if rows else np.zeros((0, SIZE + 5), dtype=np.float32)


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of the logistic model with the least non-negative unbiased risk
    ``prior * E_p[l(+)] + max(0, E_u[l(-)] - prior * E_p[l(-)])``, by Adam on all rows at once.
    Where the second part is negative, steps lead back up to zero."""
    p, u = (np.hstack((x, np.ones((len(x), 1), dtype=x.dtype))) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        good = -prior * (1 - chance(zp)) @ p / len(p)
        bad = chance(zu) @ u / len(u) - prior * chance(zp) @ p / len(p)
        value = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gradient = (good + bad if value >= 0 else -bad) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among ``unlabelled`` ones, by trusted rows alone.

    A model learns to tell the two apart on half of the rows. Among the other half, every region of high scores
    holds a share of the unlabelled rows that is at least the prior times its share of the trusted ones. The
    region where this says the most gives the estimate; it is seldom too low."""
    found = []
    for k in (0, 1):
        weights, intercept = minimise_risk(positive[k::2], unlabelled[k::2], 0.5)
        trusted, others = (np.sort(x[1 - k :: 2] @ weights + intercept) for x in (positive, unlabelled))
        if not len(trusted) or not len(others):
            return 0.5
        limits = np.quantile(trusted, np.linspace(0, 0.9, 91))
        above = [1 - np.searchsorted(x, limits) / len(x) for x in (trusted, others)]
        found.append((above[1] / np.maximum(above[0], 1e-9)).min())
    return float(np.mean(found))


def fit_quality(docs: DataFrame, labelled: DataFrame) -> QualityModel:
    """Learn from the texts of ``docs`` (doc_id, text), which are taken as unlabelled, and from the
    trusted ones of ``labelled`` (doc_id, text, quality 0 or 1). The class prior is the share of
    trusted rows among the labelled ones, or, if no row is labelled as bad, estimated from trusted and
    unlabelled texts. Texts of bad rows are not used. About ``EXAMPLES``
    rows of each kind reach the driver, as features of 2 kB. Without trusted or unlabelled texts,
    the model gives every text the prior (a half if that is unknown too)."""
    rows = labelled.filter("quality is not null")
    total, good = rows.agg(F.count("*"), F.sum(F.expr("int(quality = 1)"))).first()
    positive, unlabelled = _sample(rows.filter("quality = 1"), good or 0), _sample(docs, docs.count())
    prior = min(max((good or 0) / total if total else 0.5, 0.01), 0.99)
    if not len(positive) or not len(unlabelled):
        width = SIZE + 5
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    means, scales = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    positive, unlabelled = (positive - means) / scales, (unlabelled - means) / scales
    if good == total:
        prior = min(max(estimated_prior(positive, unlabelled), 0.01), 0.99)
    return QualityModel(means, scales, *minimise_risk(positive, unlabelled, prior))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; other columns are ignored): doc_id, score (0 to 1,
    the estimated chance that the document is good) and predicted (1 from ``threshold`` on, else 0).

    A null text is scored as an empty one. Repeated rows get the same score; an empty table gives an
    empty result."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        means, scales, weights, intercept = sent.value
        for batch in pieces(batches, "text", rows=2048):
            z = ((_features(batch.column("text")) - means) / scales) @ weights + intercept
            score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score.astype(np.float64)), pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")
