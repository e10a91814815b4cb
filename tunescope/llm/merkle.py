"""Merkle manifests: one digest for a whole dataset, and for every row a proof that it belongs to it.

Rows are hashed where they are read; only digests move. The rows of a group (a source, say) stand in
order and are hashed together in runs of ``fanout``, the runs' digests again, and so on up to the
group's own digest. The groups' digests are combined in the same way to the root.

A proof is the list of a node's siblings on every level up to the root. Proofs grow by pointer
jumping: a node first holds the siblings of its own run and points to its parent. In each round it
appends what the node it points to holds, and points to where that one points, so the distance
covered doubles. The inner nodes do this, a fifteenth of all; rows then take over their run's proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small
from tunescope.operators.ordering import with_global_position
from tunescope.session import cut_lineage

FANOUT = 16
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` if null. No two
    different rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ascii_lowered(text: Column) -> Column:
    """The text with only A-Z in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _joined(members: Column) -> Column:
    return F.array_join(members, "")


def _siblings(digests: Column, at: Column) -> Column:
    """The digests before and after place ``at`` of a run."""
    before = _joined(F.slice(digests, F.lit(1), at))
    return F.struct(before.alias("left"), _joined(F.slice(digests, at + 2, F.size(digests))).alias("right"))


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row for each run of ``nodes`` (tree, i, size, digest, content): tree, i, size of the next
    level, the members' digests and contents in order, and the run's own digest."""
    members = F.sort_array(F.collect_list(F.struct("i", "digest", "content")))
    runs = nodes.groupBy("tree", F.expr(f"i div {fanout}").alias("run")).agg(members.alias("members"), F.first("size").alias("size"))
    runs = runs.select("tree", F.col("run").alias("i"), F.ceil(F.col("size") / fanout).alias("size"), F.col("size").alias("below"), F.col("members.digest").alias("digests"), F.col("members.content").alias("contents"))
    return runs.withColumn("digest", F.sha2(_joined("digests"), 256))


def _climb(nodes: DataFrame, level: int, fanout: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Combine ``nodes`` (id, tree, i, size, digest) to one node per tree. Returns those, the links of all
    others (id, up, path), and the highest level reached."""
    tops, links = nodes.filter("size = 1"), None
    height = nodes.agg(F.max("size")).first()[0] or 0
    while height > 1:
        runs = _runs(nodes.filter("size > 1").withColumnRenamed("id", "content"), fanout)
        level, height = level + 1, -(-height // fanout)
        runs = cut_lineage(runs.withColumn("id", F.struct(F.lit(level).alias("level"), "tree", "i")))
        members = runs.select("id", "digests", F.posexplode("contents").alias("at", "child"))
        found = members.select(F.col("child").alias("id"), F.col("id").alias("up"), F.array(_siblings(F.col("digests"), F.col("at"))).alias("path"))
        links = found if links is None else links.unionByName(found)
        nodes = runs.select("id", "tree", "i", "size", "digest")
        tops = tops.unionByName(nodes.filter("size = 1"))
    return tops, links, level


def _jump(links: DataFrame, levels: int) -> DataFrame:
    """Extend the path of every link (id, up, path) to the root."""
    links, distance = cut_lineage(links), 1
    while distance < levels:
        # A node at such a distance above another stands on a higher level than that.
        ahead = links.filter(F.col("id.level") > distance).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        further = F.concat("path", F.coalesce("more", F.expr(f"cast(array() as {_PATH})")))
        links = cut_lineage(join_small(links, ahead, ["up"], "left").select("id", F.coalesce("next", "up").alias("up"), further.alias("path")))
        distance *= 2
    return links


def merkle_proofs(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Build the tree over ``leaves`` and prove every row.

    ``leaves`` holds a digest in the column ``leaf``. Rows stand in groups by the column ``group``, in a
    group by ``order``. Returns all columns of ``leaves`` with subroot (the group's digest), root and path:
    the siblings on each level, from the row's own run upwards. Columns of these names are replaced.

    Nulls are a group of their own and come first, in ``order`` too. Rows that are equal in ``order`` stand
    by their digests, so the root does not depend on how the table is stored. A group of one row has that
    row's digest, and so has a table of one row. An empty table gives an empty result."""
    leaves = leaves.drop("subroot", "root", "path")
    tree = F.when(F.col(group).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = cut_lineage(leaves.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct(*leaves.columns).alias("content")))
    placed = with_global_position(rows, ["tree", *[F.col(f"content.{c}") for c in order], "digest"])
    spans = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    placed = join_small(placed, spans, ["tree"]).withColumn("i", F.col("position") - F.col("first"))

    alone = F.col("below") == 1
    runs = _runs(placed, fanout).withColumn("digest", F.when(alone, F.col("digests")[0]).otherwise(F.col("digest")))
    runs = cut_lineage(runs.withColumn("id", F.struct(F.lit(1).alias("level"), "tree", "i")))
    tops, links, level = _climb(runs.select("id", "tree", "i", "size", "digest"), 1, fanout)
    tops = with_global_position(tops.select("id", "tree", "digest"), ["tree"])
    above = tops.select("id", F.lit("").alias("tree"), F.col("position").alias("i"), F.lit(tops.count()).alias("size"), "digest")
    roots, more, level = _climb(above, level, fanout)
    root = roots.first()
    links = [x for x in (links, more) if x is not None]
    if links:
        runs = runs.join(_jump(reduce(DataFrame.unionByName, links), level).select("id", "path"), "id", "left")
    else:
        runs = runs.withColumn("path", F.lit(None).cast(_PATH))
    runs = join_small(runs, tops.select("tree", F.col("digest").alias("subroot")), ["tree"])
    members = runs.select("subroot", "digests", "below", F.coalesce("path", F.expr(f"cast(array() as {_PATH})")).alias("path"), F.posexplode("contents").alias("at", "content"))
    path = F.when(alone, F.col("path")).otherwise(F.concat(F.array(_siblings(F.col("digests"), F.col("at"))), "path"))
    return members.select("content.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), path.alias("path"))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level, from left to right."""
    return F.sha2(_joined(F.transform(path, lambda s: F.concat(s["left"], s["right"]))), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest gives with the siblings of its path. It equals the manifest's root only
    if the row is unchanged."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["left"], below, s["right"]))
