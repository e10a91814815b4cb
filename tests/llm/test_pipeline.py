"""The stages of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, rejected int, n_lines string, n_dropped string, others string"
OWN = ["score", "lang_pred", "rejected", "n_lines", "n_dropped", "others"]
ITEM = "which of these seven made up rivers flows north through the old town of nowhere"
NOTICE = "this made up notice stands at the end of every single page"


def _text(rng: random.Random, lang: str) -> str:
    words = {"en": "the cat house where with that and there", "de": "und straße nicht über schön auch wird mit"}[lang].split()
    return " ".join(rng.choice(words) + rng.choice(["", "s", "en", "ly"]) for _ in range(80))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        rows.append([i, _text(rng, lang), lang])
    for row in rows[:10]:
        row[1] += f"\n{NOTICE}"
    rows += [[None, f"{_text(rng, 'en')} {ITEM} {_text(rng, 'en')}", "en"], [100, f"{ITEM} {_text(rng, 'de')}", "de"]]
    rows += [[101, rows[20][1], "en"], [None, rows[21][1], None], [102, None, None], [103, "", None], [104, "12 34", None]]
    return spark.createDataFrame([(*r, "s", 1, "own", "x", 7, "y", "z", "w") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def base(spark, corpus, scratch) -> str:
    corpus.write.parquet(f"{scratch}/pipeline/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/pipeline/benchmark.parquet")
    return f"{scratch}/pipeline"


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:4]], ids=[n for n, _ in corpus_pipeline.STAGES[:4]])
def test_every_stage_returns_the_columns_of_its_documents(spark, corpus, base, stage):
    found = stage(spark, corpus, base)
    assert found.schema.simpleString() == corpus.schema.simpleString()
    rows = found.collect()
    assert rows and {tuple(r[c] for c in OWN) for r in rows} == {("own", "x", 7, "y", "z", "w")}
    assert stage(spark, corpus.limit(0), base).count() == 0


def test_what_each_stage_removes(spark, corpus, base):
    languages, lines, copies, items = (f(spark, corpus, base) for _, f in corpus_pipeline.STAGES[:4])
    ids = lambda df: sorted(r.doc_id for r in df.collect() if r.doc_id is not None)
    everything = ids(corpus)
    assert ids(languages) == [i for i in everything if i not in (102, 103, 104)]
    assert ids(lines) == everything and lines.filter(lines.text.contains(NOTICE)).count() == 1
    assert ids(copies) == [i for i in everything if i != 101] and copies.filter("doc_id is null").count() == 1
    # Also the document without an id that holds the item.
    assert ids(items) == [i for i in everything if i != 100] and items.filter("doc_id is null").count() == 1
