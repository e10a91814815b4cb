"""Collocations: words that stand together more often than their parts alone suggest.

Texts repeat themselves, so counting phrases in every text repeats work. Texts are parsed without a fixed
grid instead: wherever the hash of a few neighbouring words meets a condition, one chunk ends and the next
begins. Equal passages therefore fall into equal chunks wherever they stand. The distinct chunks form a
dictionary with their frequencies; phrases are counted in the dictionary, each chunk once, with its
frequency as weight.

Neighbouring chunks overlap by the words of the condition, one fewer than the longest phrase has. So every
phrase lies within a chunk, and it belongs to the one in which it starts before the overlap. Chunks reach over
punctuation, and phrases do not: what separates two words of a chunk is a space, or a full stop where a phrase ends.

A phrase is never more frequent than its parts. Phrases are counted by length, and only those are counted
whose parts were frequent. Which ones were is noted in a bit array of fixed size that every task gets; a
wrong bit costs some counting but changes no result. Hashes serve to leave phrases out: those that are
left are counted by their texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunescope.llm.tokens import LOWER, WHITE_SPACE, Words, mix, pieces, text_buffer, words_of
from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage, stage

#: One word in so many ends a chunk, on average.
CHUNK_WORDS = 12
#: Size of the array of frequent phrases: 16 MB.
FILTER_BITS = 1 << 27

#: Separates the words of a chunk that no phrase may span. No word contains it.
STOP = np.uint8(ord("."))
TAB, NOTHING = pa.scalar("\t", pa.large_string()), pa.scalar("", pa.large_string())
_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of a buffer as texts. Spans may overlap."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _chunk_spans(data: np.ndarray, offsets: np.ndarray, overlap: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The chunks of all texts of a buffer, words joined by single spaces or full stops: chunk, whether it is the
    last of its text, and row."""
    breaks = _BREAK[data]
    data = np.where(breaks, np.uint8(10), LOWER[data])
    words = words_of(data, offsets, lower=False)
    n, filled = len(words.starts), ~WHITE_SPACE[data]
    # Keep the words' bytes and the first white space after each.
    kept = filled.copy()
    kept[1:] |= filled[:-1]
    places = np.concatenate(([0], np.cumsum(kept)))
    closes = filled.copy()
    closes[:-1] &= ~filled[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    closes[edges] = filled[edges]
    after = np.flatnonzero(closes) + 1
    starts, ends = places[words.starts], places[after]

    row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.firsts))
    opens = np.ones(n, dtype=bool)
    opens[1:] = row[1:] != row[:-1]
    breaks_before = np.concatenate(([0], np.cumsum(breaks)))
    broken = ~opens[1:] & (breaks_before[words.starts[1:]] > breaks_before[after[:-1]])
    data = np.where(filled, data, np.uint8(32))
    data[after[:-1][broken]] = STOP
    data = data[kept]
    if n > overlap:
        window = words.hashes[: n - overlap + 1]
        for k in range(1, overlap):
            window = mix(window * np.uint64(3) + words.hashes[k : n - overlap + 1 + k])
        within = row[: n - overlap + 1] == row[overlap - 1 :]
        opens[: n - overlap + 1] |= within & (window % np.uint64(CHUNK_WORDS) == 0)
    first = np.flatnonzero(opens)
    following = np.append(first[1:], n)
    last = np.append(row[first[1:]] != row[first[:-1]], True)[: len(first)]
    final = np.where(last, following - 1, np.minimum(following + overlap - 1, n - 1))
    return _texts(data, starts[first], ends[final]), last, row[first]


def _keyed(langs: pa.Array, texts: pa.Array) -> pa.Array:
    """Language and text as one key. It takes half of the room that several columns take while it moves. The
    texts here hold no tab."""
    key = pc.binary_join_element_wise(langs.cast(pa.large_string()), texts.cast(pa.large_string()), TAB)
    return key.cast(pa.string())


def _key_text() -> Column:
    return F.substring_index("key", "\t", -1)


def _key_lang() -> Column:
    return F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)")


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of the texts of ``docs`` (lang, text): lang, chunk, last (nothing follows it in its
    text) and n, how often it was parsed."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            chunks, last, row = _chunk_spans(*text_buffer(batch.column("text")), overlap)
            langs = batch.column("lang").take(pa.array(row))
            ends = pa.array(["", " "], pa.large_string()).take(pa.array((~last).astype(np.int8)))
            chunks = pc.binary_join_element_wise(chunks, ends, NOTHING)
            yield pa.RecordBatch.from_arrays([_keyed(langs, chunks)], names=["key"])

    # A chunk ends with a space if its text goes on.
    counted = docs.mapInArrow(run, "key string").groupBy("key").agg(F.count("*").alias("n"))
    chunk = _key_text()
    return stage(counted.select(_key_lang().alias("lang"), F.rtrim(chunk).alias("chunk"), (~chunk.endswith(" ")).alias("last"), "n"))


def _chunk_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of chunks, and how many are left from each to the next full stop or the end of its chunk."""
    stops = data == STOP
    words = words_of(np.where(stops, np.uint8(32), data), offsets, lower=False)
    opens = np.concatenate(([0], np.cumsum(stops)))[words.starts]
    opens = np.diff(opens, prepend=-1) > 0
    opens[words.firsts[:-1][np.diff(words.firsts) > 0]] = True
    first = np.flatnonzero(opens)
    sizes = np.diff(np.append(first, len(opens)))
    return words, np.repeat(first + sizes, sizes) - np.arange(len(opens))


class _Phrases(NamedTuple):
    """Phrases of one length in a batch of chunks: hash, first word and weight of each."""

    hashes: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def _phrases(batch: pa.RecordBatch, words: Words, left: np.ndarray, length: int, overlap: int, frequent: np.ndarray) -> Iterator[_Phrases]:
    """The phrases of 1 to ``length`` words that start before a chunk's overlap, shortest first. Of each length
    but the last, only the frequent ones; of the others, those whose parts are frequent."""
    counts = np.diff(words.firsts)
    owned = np.where(batch.column("last").to_numpy(zero_copy_only=False), counts, counts - overlap)
    row = np.repeat(np.arange(batch.num_rows), counts)
    place = np.arange(len(row)) - words.firsts[row]
    seed = mix(batch.column("seed").to_numpy().view(np.uint64))[row]
    weights = batch.column("n").to_numpy()[row]
    hashes, likely = words.hashes ^ seed, np.ones(len(row), dtype=bool)
    for n in range(1, length + 1):
        if n > 1:
            hashes = mix(hashes[:-1] * np.uint64(3) + words.hashes[n - 1 :])
            likely = likely[:-1] & likely[1:]
        fits = likely & (left[: len(hashes)] >= n)
        if n < length:
            fits &= _noted(frequent, hashes)
            likely = fits
        here = np.flatnonzero(fits & (place < owned[row])[: len(hashes)])
        yield _Phrases(hashes[here], here, weights[here])


def _large(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Put batches together until they have ``size`` bytes, so that more phrases combine in each."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def _noted(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(FILTER_BITS)
    return (frequent[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _combined(phrases: _Phrases) -> _Phrases:
    """Every phrase once, with the sum of its weights."""
    order = np.argsort(phrases.hashes, kind="stable")
    hashes = phrases.hashes[order]
    new = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    sums = np.add.reduceat(phrases.weights[order], new) if len(new) else phrases.weights
    return _Phrases(hashes[new], phrases.starts[order[new]], sums)


def _note_frequent(chunks: DataFrame, length: int, overlap: int, min_count: int, frequent: np.ndarray) -> np.ndarray:
    """Add the frequent phrases of ``length`` words to the bit array. What comes back to the driver is that
    array, whatever the number of phrases."""
    sent = chunks.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(_large(batches), "chunk", rows=1 << 18):
            *_, found = _phrases(batch, *_chunk_words(*text_buffer(batch.column("chunk"))), length, overlap, sent.value)
            at = (found.hashes % np.uint64(FILTER_BITS)).astype(np.int32)
            found = _combined(found._replace(hashes=at))
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes), pa.array(found.weights)], names=["at", "n"])

    # Phrases that share a bit are counted together: it may be set for less, but never missing.
    counted = chunks.mapInArrow(run, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    bits = counted.select(F.shiftright("at", 6).alias("cell"), F.expr("shiftleft(1L, at & 63)").alias("bit"))
    bits = bits.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = frequent.copy()
    out[bits["cell"].to_numpy(np.int64)] |= bits["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, longest: int = 4, min_count: int = 30) -> DataFrame:
    """How often phrases occur in ``docs`` (lang, text): lang, phrase, words and f for each phrase of up to
    ``longest`` words that occurs at least ``min_count`` times in its language. The empty phrase has 0 words; its
    frequency is the number of all words."""
    overlap = longest - 1
    chunks = chunk_dictionary(docs, overlap).withColumn("seed", F.xxhash64("lang"))
    frequent = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    for length in range(1, longest):
        frequent = _note_frequent(chunks, length, overlap, min_count, frequent)
    sent = chunks.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(_large(batches), "chunk", rows=1 << 18):
            data, offsets = text_buffer(batch.column("chunk"))
            (words, left), langs = _chunk_words(data, offsets), batch.column("lang")
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.firsts))
            # Words of a chunk are one byte apart.
            ends = np.append(words.starts[1:] - 1, len(data))
            ends[words.firsts[1:] - 1] = offsets[1:]
            for n, phrases in enumerate(_phrases(batch, words, left, longest, overlap, sent.value)):
                found = _combined(phrases)
                texts = _texts(data, words.starts[found.starts], ends[found.starts + n])
                key = _keyed(langs.take(pa.array(row[found.starts])), texts)
                yield pa.RecordBatch.from_arrays([key, pa.array(found.weights)], names=["key", "f"])

    counted = chunks.mapInArrow(run, "key string, f long").groupBy("key").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)
    counted = counted.select(_key_lang().alias("lang"), _key_text().alias("phrase"), "f").withColumn("words", F.size(F.split("phrase", " ")))
    size = F.size(F.split("chunk", "[ .]")) - F.when(F.col("last"), 0).otherwise(overlap)
    total = chunks.groupBy("lang").agg(F.lit("").alias("phrase"), F.lit(0).alias("words"), F.sum(size * F.col("n")).alias("f"))
    return cut_lineage(counted.unionByName(total))


def _exact(count: str | Column) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def _parts(words: Column, size: Column) -> Column:
    """All phrases of at least two words within a longer one."""
    of_size = lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda start: F.array_join(F.slice(words, start, m), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), of_size))


def collocations(docs: DataFrame, longest: int = 4, min_count: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (lang, text; other columns are ignored).

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs, with A-Z
    lower-cased. A phrase of 2 to ``longest`` words is a candidate if it occurs at least ``min_count`` times
    within pieces. Cut in two, it has the score floor(2000000 * a / (l + r)), where a, l and r are the frequencies of the
    phrase and its two parts; the cut with the lowest score counts, the first of several. A candidate is left
    out if a longer one around it has at least ``covered`` percent of its frequency.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, ordered by score and a from the
    largest, then by phrase. A null lang is ``und``; a null or empty text has no words. Repeated rows count each
    time. An empty table gives an empty result."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counts = phrase_counts(docs, longest, min_count)
    candidates = counts.filter("words > 1").withColumnRenamed("f", "a")
    k = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "a", "words", k)
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - words)")})
    known = counts.filter((F.col("words") > 0) & (F.col("words") < longest))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = join_small(cuts, known.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    around = candidates.filter("words > 2").select("lang", F.explode(_parts(F.split("phrase", " "), F.col("words"))).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    return join_small(ranked, totals, ["lang"]).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
