"""Quality rules, language identification, the quality classifier and source mixing."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from plain_words import words
from pyspark.sql import functions as F

from tunescope.llm import language, mixing, quality_classifier
from tunescope.llm.jobs import quality_of_documents
from tunescope.llm.quality_rules import judge_quality


def _statistics(text: str | None) -> tuple[int, ...]:
    w, seen, repeats = words(text or ""), set(), 0
    for line in (text or "").split("\n"):
        repeats += bool(words(line)) and line in seen
        seen.add(line)
    runs = list(zip(w, w[1:], w[2:], strict=False))
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_text_statistics_are_those_of_a_plain_count(spark, docs, rows, none):
    more = [(1000, "a b c a b c\nx\nx\n \n \nX", *[None] * 6), (1001, "# a| <b> a a a a", *[None] * 6)]
    found = judge_quality(docs.unionByName(spark.createDataFrame(more, docs.schema)), docs.limit(20)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == {r[0]: _statistics(r[1]) for r in [*rows, *more]}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert judge_quality(none, none).count() == 0
    assert {r.score for r in judge_quality(docs, none).collect()} == {0.0}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    return read("documents").join(read("labels"), "doc_id", "left").cache()


def test_rules_part_good_from_bad_labels(tables):
    found = judge_quality(tables, tables.filter("quality = 1 and doc_id % 2 = 0")).join(tables.select("doc_id", "quality"), "doc_id")
    rates = {r.quality: r.kept for r in found.filter("not base_failed and doc_id % 2 = 1 and quality is not null").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.3


def test_all_good_documents_are_counted(spark, scratch):
    docs = spark.range(250_000).selectExpr("id as doc_id", "concat('w', id % 1000, ' x', id % 77) as text")
    docs.write.parquet(f"{scratch}/all-good/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{scratch}/all-good/labels.parquet")
    # Where all documents are good, trusted and raw counts are equal.
    assert quality_of_documents(spark, f"{scratch}/all-good").filter("abs(score) > 1e-6").count() == 0


def test_languages_of_unseen_documents(tables, docs, none):
    model = language.fit_languages(tables.filter("doc_id % 4 <> 2"))
    unseen = language.identify_languages(tables.filter("doc_id % 4 = 2"), model)
    assert unseen.filter("lang = lang_pred").count() >= 0.97 * unseen.count()
    found = language.identify_languages(docs, model)
    assert found.columns == [*(c for c in docs.columns if c != "score"), "lang_pred", "score", "rejected"]
    for r in found.collect():
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not letters) and 0 <= r.score <= 1 and (letters or r.rejected)
    assert language.identify_languages(none, model).count() == 0
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(none)).collect()} == {"und"}


def test_a_text_in_another_script_is_rejected(spark, tables):
    model = language.fit_languages(tables)
    texts = spark.createDataFrame([("Это предложение написано для проверки и не похоже на другие",)], "text string")
    assert language.identify_languages(texts, model).first().rejected


@pytest.mark.parametrize("unknown", ["es", "fr", "de"])
def test_longer_texts_in_an_unlearnt_language_are_rejected(tables, unknown):
    texts = tables.filter("lang is not null and length(text) > 400")
    model = language.fit_languages(texts.filter(F.col("lang") != unknown).filter("doc_id % 4 <> 2"))
    unseen = texts.filter((F.col("lang") == unknown) | F.expr("doc_id % 4 = 2"))
    rates = {r[0]: r[1] for r in language.identify_languages(unseen, model).groupBy(F.col("lang") == unknown).agg(F.avg(F.col("rejected").cast("int"))).collect()}
    assert rates[True] > 0.9 and rates[False] < 0.02


def test_quality_needs_no_bad_labels(tables):
    good = tables.filter("quality = 1")
    model = quality_classifier.fit_quality(tables, good.filter("doc_id % 5 <> 0"))
    found = quality_classifier.score_quality(tables.filter("doc_id % 5 = 0"), model).join(tables.select("doc_id", "quality"), "doc_id")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.3


def test_quality_of_unseen_documents(tables, docs, none):
    labelled = tables.filter("quality is not null")
    model = quality_classifier.fit_quality(tables, labelled.filter("doc_id % 5 <> 0"))
    unseen = quality_classifier.score_quality(labelled.filter("doc_id % 5 = 0"), model).join(labelled.select("doc_id", "quality"), "doc_id").collect()
    pairs = [(a.score, b.score) for a in unseen for b in unseen if a.quality > b.quality]
    assert sum(a > b for a, b in pairs) > 0.95 * len(pairs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality_classifier.score_quality(docs, model).collect())
    assert quality_classifier.score_quality(none, model).count() == 0
    assert {r.score for r in quality_classifier.score_quality(docs, quality_classifier.fit_quality(none, none.selectExpr("doc_id", "text", "1 as quality"))).collect()} == {0.5}


def test_raking_meets_the_targets(spark):
    cells = [(s, g, t, 100 + 37 * i) for i, (s, g, t) in enumerate((s, g, t) for s in ("a", "b", None) for g in ("x", "y") for t in ("0", "1"))]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, n_tokens long")
    shares = {"source": {"a": 2, "b": 1, None: 1}, "lang": {"x": 0.7, "y": 0.3, "absent": 5}, "topic": {"0": 0.5, "1": 0.5}}
    fitted = mixing.rake(cells, {k: mixing.fixed_shares(cells, v) for k, v in shares.items()}).toPandas()
    assert fitted.weight.sum() == pytest.approx(1)
    assert fitted.groupby("source", dropna=False).weight.sum().to_dict()["a"] == pytest.approx(0.5, abs=0.01)
    assert fitted.groupby("lang").weight.sum().to_dict() == pytest.approx({"x": 0.7, "y": 0.3}, abs=0.01)


def test_a_mix_has_the_wanted_size_and_repeats(docs, rows, none):
    counted = mixing.with_topics(docs)
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {r[0]: len(words(r[1] or "")) for r in rows}
    cells = mixing.token_cells(counted)
    targets = {m: mixing.tempered_shares(cells, m, 1.0) for m in mixing.MARGINS}
    found = mixing.mix_sources(counted, cells, targets, share=0.5).toPandas()
    assert len(found) == len(rows)
    assert (found.probability * found.n_tokens).sum() == pytest.approx(found.n_tokens.sum() / 2, rel=0.02)
    assert not found[found.n_tokens == 0].drawn.any()
    again = mixing.mix_sources(counted.repartition(3), cells, targets, share=0.5).toPandas()
    assert set(again[again.drawn].doc_id) == set(found[found.drawn].doc_id)
    nothing = mixing.with_topics(none)
    cells = mixing.token_cells(nothing)
    assert mixing.mix_sources(nothing, cells, {m: mixing.tempered_shares(cells, m, 1.0) for m in mixing.MARGINS}).count() == 0
