"""Near duplicates, repeated lines and benchmark items against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from plain_words import lowered, words

from corpus_pipeline import drop_near_duplicates
from tunescope.llm.components import connected_components
from tunescope.llm.contamination import drop_contaminated, find_contamination
from tunescope.llm.line_index import LineIndex
from tunescope.llm.near_duplicates import _promising, near_duplicate_groups
from tunescope.llm.repeated_lines import drop_repeated_lines, lookup_parts


def _shingles(text: str | None, width: int) -> set[tuple]:
    w = words(lowered(text or ""))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def _groups(rows: list[tuple], width: int, percent: int) -> dict[int, int]:
    sets, group = {r[0]: _shingles(r[1], width) for r in rows}, {r[0]: r[0] for r in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_are_those_of_all_pairs(docs, rows, width, percent):
    found = near_duplicate_groups(docs, width, percent).collect()
    expected = _groups(rows, width, percent)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {r[0]: len(_shingles(r[1], width)) for r in rows}
    assert len(set(expected.values())) < len(rows)


def test_sketches_that_reach_the_upper_half_of_the_hashes_are_compared_in_order():
    whole = np.arange(125, dtype=np.uint64) * np.uint64((1 << 64) // 125)
    # 100 of 125 hashes are at the threshold; 40 of them are among the 64 smallest.
    part = np.concatenate((whole[24:64], whole[64:124]))
    block = pd.DataFrame({"leader": 0, "node": [0, 1], "retained": [s[:64].view(np.int64) for s in (whole, part)]})
    assert _promising(80, 64)(block)["node"].tolist() == [0, 1]


def test_a_group_larger_than_a_block_is_found_whole(spark):
    text = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*text[:k], f"new{i}", *text[k + 1 :]])) for i in range(300) for k in [i % 150]]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_large_sets_are_compared_in_smaller_blocks(spark, monkeypatch):
    monkeypatch.setattr("tunescope.llm.near_duplicates.BLOCK_SHINGLES", 300)
    text = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join([*text[:i], f"new{i}", *text[i + 1 :]])) for i in range(30)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.component_id for r in found} == {0}


def test_rows_without_id_and_repeated_rows_have_groups(spark, none):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (5, None)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found if r.doc_id) == [(4, 4, True), (4, 4, True), (5, 5, True), (9, 4, False)]
    assert len(found) == 5
    assert near_duplicate_groups(none).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f"), (9, "g h i j k l"), (None, "m n o p q r"), (None, "m n o p q r"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(4, "a b c d e f"), (9, "g h i j k l"), (None, "m n o p q r"), (5, None), (5, None)], key=str)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 4), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def _without_repeats(rows: list[tuple], min_chars: int, min_docs: int) -> dict[int, tuple]:
    key = lambda line: lowered(line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(r[0])
    stays = lambda line, i: len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == i
    out = {}
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [line for line in lines if stays(line, r[0])]
        out[r[0]] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("sent_lines", [1000, 0])
def test_repeated_lines_go_by_either_way(docs, rows, none, sent_lines):
    found = drop_repeated_lines(docs, sent_lines=sent_lines)
    expected = _without_repeats(rows, 40, 5)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == expected
    assert sum(x[1] for x in expected.values()) > 20
    assert set(found.columns) == {*docs.columns, "n_dropped"}
    assert drop_repeated_lines(none, sent_lines=sent_lines).count() == 0


def test_copies_of_the_index_grow_with_the_lookups(spark):
    copies = lambda n: lookup_parts(spark.range(n).selectExpr("id % 4 as shard"), lookups=100).agg({"parts": "sum"}).first()[0]
    assert [copies(n) for n in (4, 4000, 8000, 16_000)] == [4, 40, 80, 160]


def test_the_line_index_is_minimal_perfect_and_survives_packing():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    known, other = keys[::2], keys[1::2]
    index = LineIndex.unpack(*LineIndex.build(known, np.arange(len(known)), -np.arange(len(known))).pack())
    at = index.find(known)
    assert sorted(at.tolist()) == list(range(len(known)))
    assert (index.counts[at] == np.arange(len(known))).all() and (index.keepers[at] == -np.arange(len(known))).all()
    assert (index.find(other) == -1).all()
    assert (LineIndex.build(keys[:0], keys[:0], keys[:0]).find(other) == -1).all()


def test_items_are_found_as_by_comparing_all(spark, docs, rows, none):
    long = rows[4][1] if len(words(rows[4][1])) > 30 else max((r[1] for r in rows[:120]), key=len)
    texts = [long, " ".join(words(long)[3:20]).upper(), "two words", "one", "not in any text at all", "", None, " ".join([*words(long)[:28], "x", "y"])]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    expected = set()
    for i, item in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (item or "").lower())
        width = min(5, len(w))
        wanted = _shingles((item or "").lower(), width) if w else set()
        for r in rows:
            has = _shingles((r[1] or "").lower(), width) if len(words(r[1] or "")) >= width else set()
            if wanted and 100 * len(wanted & has) >= 80 * len(wanted):
                expected.add((r[0], i))
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()} == expected
    assert len(expected) > 5
    left = drop_contaminated(docs, items)
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows} - {d for d, _ in expected}
    assert left.columns == docs.columns
    assert find_contamination(none, items).count() == find_contamination(docs, items.limit(0)).count() == 0
