"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tunescope.llm.jobs import proofs_of_documents
from tunescope.llm.merkle import folded_root, merkle_proofs, proof_digest, row_digest


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _field(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _climb(nodes: list[tuple[str, list[int]]], paths: list[list[str]], fanout: int) -> str:
    """The digest over ``nodes``, each with the rows below it, whose siblings are added to ``paths``."""
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for row in below:
                    paths[row] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(_h(*[d for d, _ in run]), [r for _, below in run for r in below]) for run in runs]
    return nodes[0][0]


def _expected(rows: list[tuple], fanout: int) -> dict[str, tuple[str, str, str]]:
    """Leaf -> (subroot, root, digest of the siblings) of rows (group, id)."""
    leaves, paths = [_h(_field(g), _field(i)) for g, i in rows], [[] for _ in rows]
    order = lambda r: (rows[r][1] is not None, rows[r][1] or 0, leaves[r])
    groups = sorted({g for g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in range(len(rows)) if rows[r][0] == g), key=order) for g in groups]
    subroots = [_climb([(leaves[r], [r]) for r in m], paths, fanout) for m in members]
    root = _climb(list(zip(subroots, members, strict=True)), paths, fanout)
    of = {r: s for s, m in zip(subroots, members, strict=True) for r in m}
    return {leaves[r]: (of[r], root, _h(*paths[r])) for r in range(len(rows))}


CASES = {
    "one row": [("a", 1)],
    "one group": [("a", i) for i in range(3)],
    "groups of one": [(g, 1) for g in "dcab"],
    "odd rows": [(None, 4), (None, None), ("", 2), ("-", 2), ("é", 7), ("z", None), ("z", None), ("z", 5)],
    "many levels": [("hot", i * 7 % 331) for i in range(300)] + [(f"s{i % 11}", i) for i in range(40)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES.keys())
def test_proofs_are_those_of_a_plain_tree(spark, rows):
    table = spark.createDataFrame(rows, "source string, id long").repartition(3)
    table = table.withColumn("leaf", row_digest(["source", "id"])).withColumn("root", F.lit("clash"))
    proofs = merkle_proofs(table, "source", ["id"], fanout=3)
    found = proofs.select("leaf", "subroot", "root", proof_digest(F.col("path")), folded_root(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert len(found) == len(rows)
    assert all(r.again == r.root for r in found)
    assert {r[0]: tuple(r[1:4]) for r in found} == _expected(rows, 3)


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "source string, id long, leaf string")
    assert merkle_proofs(table, "source", ["id"]).collect() == []


def test_changed_documents_do_not_verify(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = proofs_of_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and len({r.root for r in found}) == 1
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        text = texts[r.doc_id]
        capitals = any("A" <= c <= "Z" for c in text or "")
        assert r.verified == (crc32(str(r.doc_id).encode()) % 5 != 0 or not capitals)
        assert (r.folded_root == r.root) == r.verified
