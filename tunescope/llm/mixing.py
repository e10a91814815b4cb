"""Mixing a corpus to target weights.

Tokens are counted per cell of source, language and topic. Iterative proportional fitting (raking)
scales the cells until the totals of every source, language and topic have their target shares.
Documents are then drawn with the probabilities that give the mix at the wanted size.

The cells are an aggregate with as many rows as there are combinations; they stay distributed and
so do the targets, so a web crawl may have millions of sources.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunescope.llm.tokens import mix, pieces, text_buffer, words_of
from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage

MARGINS = ("source", "lang", "topic")
TOPICS = 8
SWEEPS = 12
#: The fitting ends when no value of a margin moves farther than this against another.
CLOSE = 0.01
_ADDED = {"n_tokens": T.LongType(), "topic": T.IntegerType()}
_TOPIC_SIZE = 512


def _topic_centres(topics: int) -> np.ndarray:
    """Fixed directions, as far as random ones are, in the space of hashed words."""
    bits = mix(np.arange(1, topics * _TOPIC_SIZE + 1, dtype=np.uint64)).reshape(topics, _TOPIC_SIZE)
    return np.where(bits & np.uint64(1), 1.0, -1.0)


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Add n_tokens (words of the text) and topic to every row of ``docs`` (text), in place of columns
    of these names.

    Texts with a similar choice of longer words get the same topic: that of ``topics`` fixed random
    directions which their vector of hashed words is closest to. A text without such words has
    topic 0."""
    schema = T.StructType([*(f for f in docs.schema.fields if f.name.lower() not in _ADDED), *(T.StructField(k, v) for k, v in _ADDED.items())])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = _topic_centres(topics)
        for batch in pieces(batches, "text", rows=2048):
            data, offsets = text_buffer(batch.column("text").cast(pa.string()))
            words = words_of(data, offsets)
            counts = np.diff(words.firsts)
            long = np.diff(np.append(words.starts, len(data))) > 6
            cells = np.repeat(np.arange(batch.num_rows), counts) * _TOPIC_SIZE + (words.hashes % np.uint64(_TOPIC_SIZE)).astype(np.int64)
            vectors = np.sqrt(np.bincount(cells[long], minlength=batch.num_rows * _TOPIC_SIZE).reshape(-1, _TOPIC_SIZE))
            topic = ((vectors - vectors.mean(axis=1, keepdims=True)) @ centres.T).argmax(axis=1)
            columns = [batch.column(n) for n in names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(topic, pa.int32())], names=names)

    return docs.mapInArrow(run, schema)


def tempered_shares(docs: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (value, share) of a column: its token shares to the ``power``, so that small
    values gain on large ones. 1 keeps the corpus as it is, 0 makes all values equal."""
    totals = docs.groupBy(F.col(column).cast("string").alias("value")).agg(F.sum("n_tokens").alias("n")).filter("n > 0")
    return totals.select("value", F.pow("n", F.lit(power)).alias("share"))


def fixed_shares(docs: DataFrame, shares: Mapping[str | None, float]) -> DataFrame:
    """Target shares (value, share) as given."""
    return docs.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "value string, share double")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """Scale the tokens of ``cells`` (columns of the margins, n_tokens) until the shares of every
    margin are those of its target (value, share): adds ``weight``, with a sum of 1.

    Shares are relative to those of the values that occur; a value without a target gets no weight.
    Ends after ``sweeps`` passes if the targets contradict each other; the last margin then fits."""
    fitted = cells
    for margin, target in targets.items():
        wanted = target.filter("share > 0").select(F.col("value").alias("goal_of"))
        fitted = fitted.join(wanted, F.col(margin).eqNullSafe(F.col("goal_of")), "left_semi")
    fitted = cut_lineage(fitted.withColumn("weight", F.col("n_tokens").cast("double")))
    goals = {}
    for margin, target in targets.items():
        present = fitted.select(F.col(margin).alias("present")).distinct()
        goal = target.join(present, F.col("value").eqNullSafe(F.col("present")), "left_semi")
        whole = goal.agg(F.sum("share")).first()[0]
        goals[margin] = cut_lineage(goal.select("value", (F.col("share") / F.lit(whole)).alias("share")))
    for _ in range(sweeps):
        moved = 0.0
        # Every step is written, so that no plan holds more than one.
        for margin, goal in goals.items():
            totals = fitted.groupBy(F.col(margin).alias("value_of")).agg(F.sum("weight").alias("total"))
            factors = cut_lineage(goal.join(totals, F.col("value").eqNullSafe(F.col("value_of"))).select("value", (F.col("share") / F.col("total")).alias("factor")))
            low, high = factors.agg(F.min("factor"), F.max("factor")).first()
            moved = max(moved, high / low - 1) if low else moved
            fitted = fitted.join(factors, F.col(margin).eqNullSafe(F.col("value")))
            fitted = cut_lineage(fitted.withColumn("weight", F.col("weight") * F.col("factor")).drop("value", "factor"))
        if moved < CLOSE:
            break
    else:
        logging.getLogger(__name__).warning("after %d sweeps, the last one still moved shares by up to %.2f %%", sweeps, 100 * moved)
    return fitted


def calibrated(cells: DataFrame, share: float) -> DataFrame:
    """Add the ``probability`` of drawing each document of a cell, so that the expected tokens are
    ``share`` of all and follow the weights. A cell that has too few tokens for its weight is taken
    whole, and the others make up for it."""
    need = F.col("weight") / F.col("n_tokens")
    wanted = share * (cells.agg(F.sum("n_tokens")).first()[0] or 0)
    low, high = -2.0, 40.0  # powers of ten of the factor on a token's weight
    for _ in range(4):
        steps = np.linspace(low, high, 33).tolist()
        sums = cells.agg(*[F.sum(F.least(need * 10.0**s, F.lit(1.0)) * F.col("n_tokens")) for s in steps]).first()
        below = [i for i, x in enumerate(sums) if x is not None and x < wanted]
        at = min(max(below, default=0), 31)
        low, high = steps[at], steps[at + 1]
    return cells.withColumn("probability", F.least(need * 10.0**high, F.lit(1.0)))


def _cell(margins: Iterable[str]) -> Column:
    """One text for the values of all margins that tells a null from any other value."""
    return F.concat_ws("\x1f", *[F.coalesce(F.concat(F.lit("="), F.col(m).cast("string")), F.lit("-")) for m in margins])


def token_cells(docs: DataFrame, margins: Iterable[str] = MARGINS) -> DataFrame:
    """Tokens (n_tokens) of ``docs`` for each combination of the margins' values."""
    cells = docs.groupBy(*[F.col(m).cast("string").alias(m) for m in margins]).agg(F.sum("n_tokens").alias("n_tokens"))
    return cut_lineage(cells.filter("n_tokens > 0"))


def mix_sources(docs: DataFrame, cells: DataFrame, targets: Mapping[str, DataFrame], share: float = 0.5, seed: int = 0) -> DataFrame:
    """Draw documents so that the tokens of the sample have the target shares.

    ``docs`` needs doc_id, n_tokens and the columns that ``targets`` names (value, share each);
    ``cells`` are its ``token_cells`` of these. Returns all rows and columns of ``docs`` with
    ``probability`` and ``drawn``, in place of columns of these names.

    A null is a value of its own, which needs a target like any other. Rows whose values lack a
    target, and rows without tokens, have probability 0. The draw is a hash of doc_id and ``seed``: it
    can be repeated, and rows that share an id are drawn together. An empty table gives an empty
    result."""
    odds = calibrated(rake(cells, targets), share).select(_cell(targets).alias("mixing_cell"), "probability")
    found = join_small(docs.drop("probability", "drawn").withColumn("mixing_cell", _cell(targets)), odds, ["mixing_cell"], "left").drop("mixing_cell")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), F.lit(1 << 40)) / float(1 << 40)
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0)
    return found.withColumn("probability", probability).withColumn("drawn", chance < F.col("probability"))
