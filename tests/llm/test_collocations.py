"""Collocations against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from plain_words import lowered

from tunescope.llm.collocations import collocations, phrase_counts


def _counts(rows: list[tuple], longest: int) -> Counter:
    out = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                out.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return out


def _expected(rows: list[tuple], min_count: int, covered: int, top: int) -> list[tuple]:
    f, out = _counts(rows, 4), []
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= min_count}
    inside = Counter()
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, words[i : i + n])
                inside[part] = max(inside[part], a)
    for lang in {lang for lang, _ in f}:
        total, scored = sum(n for (at, words), n in f.items() if at == lang and len(words) == 1), []
        for (at, words), a in candidates.items():
            if at == lang and 100 * inside[at, words] < covered * a:
                parts = [(f[at, words[:k]], f[at, words[k:]]) for k in range(1, len(words))]
                score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
                scored.append((-score, -a, " ".join(words).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, x, y, total, -s) for rank, (s, a, phrase, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng, out = random.Random(5), []
    words = ["New", "york", "the", "of", "é", "straße", "x-y", "a", "b", "c's"]
    fixed = ["in the City of new york today", "to be or not to be"]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 9, 40]))) for _ in range(rng.randrange(6))]
        out.append((rng.choice(["en", "en", "de", None]), rng.choice([". ", " \t ", "\n", "!?", ","]).join(parts)))
    odd = [("en", None), ("en", ""), ("xx", " \t\n.,"), ("en", "a"), (None, "b" * 5000), ("de", "the of " * 3000)]
    return out + odd + [("en", "the same line again and again")] * 40


def test_phrases_are_counted_in_every_text(spark, texts):
    docs = spark.createDataFrame([(lang or "und", text) for lang, text in texts], "lang string, text string").repartition(4)
    expected = {key: n for key, n in _counts(texts, 4).items() if n >= 30}
    found = {(r.lang, tuple(r.phrase.split(" "))): r.f for r in phrase_counts(docs, 4, 30).filter("words > 0").collect()}
    assert found == expected


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (5, 7)])
def test_collocations_are_those_of_plain_counting(spark, texts, min_count, top):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, n int, phrase string").repartition(3)
    found = collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(tuple(r) for r in found) == _expected(texts, min_count, 80, top)
    assert len(found) > 10


def test_an_empty_table_has_no_collocations(spark, none):
    assert collocations(none).collect() == []
