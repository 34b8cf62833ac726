"""Merkle manifest of a table: one digest for all of it, and a short proof for every row.

Every row is hashed to a leaf. The leaves of a group, in order, form a tree in
which up to 16 neighbours are hashed to their parent; the tops of the groups, in
order, form one more tree, whose top names the whole table. Whoever knows that
root can check any row with the siblings on its way up, without the other rows.

A block of 256 neighbours keeps each of its levels as one string of hexadecimal
digests. Parents are hashes of substrings of fixed width, siblings are the
substrings on both sides of a node. The tops of the blocks are the nodes of the
next step, so a group of any size is spread over many blocks and each step has
256 times fewer nodes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavel.llm.tables import read_table, stored

FAN_OUT = 16
BLOCK = FAN_OUT**2
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_HEX = 64
_PATH = "array<struct<before: string, after: string>>"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or `-` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; differs from the table's root if the row has changed."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one string, from the leaf's level up, each level left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _match(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Inner join on equal columns, where nulls are equal too."""
    right = right.withColumnsRenamed({name: f"right_{name}" for name in names})
    equal = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"right_{name}")) for name in names])
    return left.join(right, equal).drop(*[f"right_{name}" for name in names])


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> tuple[DataFrame, int]:
    """`rows` with their position in their tree (`at`, from 0) and its number of rows (`size`); the largest size.

    Rows are dealt by ranges of (tree, order), so a large tree lies in many
    partitions. Only the counts of each partition are added up across them.
    """
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = stored(placed.withColumn("mark", F.monotonically_increasing_id()), "merkle-order").withColumn("part", F.shiftright("mark", 33))
    parts = placed.groupBy(tree, "part").agg(F.min("mark").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        parts.select(
            tree,
            "part",
            (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy(tree)).alias("size"),
        ),
        "merkle-parts",
    )
    numbered = _match(placed, parts, [tree, "part"]).select(*rows.columns, (F.col("mark") + F.col("shift")).alias("at"), "size")
    return numbered, parts.agg(F.max("size")).first()[0] or 0


def _parents(level: Column) -> Column:
    width = FAN_OUT * _HEX
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(level), F.lit(width)), lambda i: F.sha2(F.substring(level, i, F.lit(width)), 256)), "")


def _beside(level: Column, at: Column) -> Column:
    """The siblings of the node at a position of a level, to its left and to its right."""
    at = at.cast("int")
    nth = at % FAN_OUT
    before = F.substring(level, (at - nth) * _HEX + 1, nth * _HEX)
    after = F.substring(level, (at + 1) * _HEX + 1, (FAN_OUT - 1 - nth) * _HEX)
    return F.struct(before.alias("before"), after.alias("after"))


def _paths(nodes: DataFrame, tree: str, largest: int, over_tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """nodes(tree, at, size, digest, row) with `path` and `ends`.

    `over_tops` gets the one node that is left of each tree and gives it the
    path above it and the ends, which all nodes below it share.
    """
    if largest <= 1:
        return over_tops(nodes)
    blocks = nodes.groupBy(tree, "size", F.expr(f"at div {BLOCK}").alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
    blocks = blocks.withColumn("leaves", F.array_join(F.transform("nodes", lambda node: node["digest"]), ""))
    blocks = blocks.withColumn("parents", F.when(F.col("size") > 1, _parents(F.col("leaves"))))
    blocks = stored(blocks.withColumn("top", F.when(F.col("size") > FAN_OUT, _parents(F.col("parents")))), "merkle-blocks")
    tops = blocks.select(
        tree,
        F.col("block").alias("at"),
        F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"),
        F.coalesce("top", "parents", "leaves").alias("digest"),
        F.lit(None).cast("string").alias("row"),
    )
    above = _paths(tops, tree, -(-largest // BLOCK), over_tops).select(tree, F.col("at").alias("block"), F.col("path").alias("above"), "ends")
    each = _match(blocks, above, [tree, "block"]).select(tree, "size", "leaves", "parents", "above", "ends", F.explode("nodes").alias("node"))
    at = F.col("node.at") % BLOCK
    levels = F.array(
        F.when(F.col("size") > 1, _beside(F.col("leaves"), at)),
        F.when(F.col("size") > FAN_OUT, _beside(F.col("parents"), F.floor(at / FAN_OUT))),
    )
    return each.select(tree, "node.at", "size", "node.digest", "node.row", F.concat(F.array_compact(levels), "above").alias("path"), "ends")


def manifest(rows: DataFrame, group: Column, order: Column, digest: Column, kept: list[Column]) -> DataFrame:
    """leaf, subroot, root and path of every row, with the columns `kept`.

    Leaves ascend by `order` within `group`, groups by their name, nulls first.
    Rows of equal order ascend by digest, so equal rows are neighbours and
    exchangeable. A null group is a group. A group of one row has its leaf as
    subroot; the path of the only row of a table is empty. An empty table gives
    no rows.
    """
    # A repartition by range reads its input twice, so the texts are hashed before it.
    leaves = stored(rows.select(group.alias("tree"), order.alias("order"), digest.alias("digest"), F.struct(*kept).alias("row")), "merkle-leaves")
    numbered, largest = _numbered(leaves, "tree", ["order", "digest"])

    def over_table(tops: DataFrame) -> DataFrame:
        ends = F.struct(F.col("digest").alias("subroot"), F.col("digest").alias("root"))
        return tops.select("*", F.array().cast(_PATH).alias("path"), ends.alias("ends"))

    def over_groups(tops: DataFrame) -> DataFrame:
        tops = stored(tops, "merkle-subroots")
        groups = tops.select(F.lit(0).alias("whole"), F.col("tree").alias("row"), "digest")
        ordered, count = _numbered(groups, "whole", ["row"])
        roots = _paths(ordered, "whole", count, over_table).select(F.col("row").alias("tree"), "path", F.col("ends.root").alias("root"))
        ends = F.struct(F.col("digest").alias("subroot"), "root")
        return _match(tops, roots, ["tree"]).select(*tops.columns, "path", ends.alias("ends"))

    if not largest:
        return leaves.select("row.*", F.col("digest").alias("leaf"), F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_PATH).alias("path"))
    found = _paths(numbered.drop("order"), "tree", largest, over_groups)
    return found.select("row.*", F.col("digest").alias("leaf"), "ends.subroot", "ends.root", "path")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, subroot, root and proof of every document in `folder`, and whether the proofs notice a change.

    Documents whose `doc_id` has a checksum that 5 divides are read again with
    the capital letters A-Z of their text in lower case. `verified` tells whether
    the root still follows from such a text, which it does if it has no capitals.
    """
    docs = read_table(spark, folder, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = [F.translate("text", upper, upper.lower()) if name == "text" else F.col(name) for name in FIELDS]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(changed))
    found = manifest(docs, F.col("source"), F.col("doc_id"), row_digest([F.col(name) for name in FIELDS]), [F.col("doc_id"), tampered.alias("tampered")])
    found = found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
