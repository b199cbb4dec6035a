"""Merkle manifest of a dataset: one root digest, and per document the proof that it belongs.

Documents are leaves. Per source, in order of doc_id, every ARITY neighbouring nodes hash
into one parent until one is left; these subroots, in order of source, form a tree of the
same kind. A tree is cut into blocks of ARITY ** LEVELS neighbouring leaves, each a window
of its own, so a source with very many documents is spread over many tasks. In a window, a
node lives on the row of its first leaf. At each level, lag and lead columns at a fixed
offset hold the neighbouring nodes; a node's slot in its run, and where the run ends, tell
which of them are its siblings, and the rows in the first slot hash the parents. The
blocks' tops are the leaves of the next, much smaller table.

Null values have a leaf encoding of their own, and documents without a source come first.
Rows equal in source and doc_id are ordered by their leaf. An empty table gives an empty
manifest. Texts are only read for the leaves. Columns other than those of a document are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewell.llm.tables import DOCUMENT_COLUMNS, stored
from tracewell.operators.ordering import add_serial

ARITY = 3
LEVELS = 7
HASHED = ["doc_id", "source", "lang", "n_chars", "text"]
_SIBLINGS = "array<struct<before:string,after:string>>"


def leaf(**changed: Column) -> Column:
    """Digest of a document; ``changed`` gives other values for some of its columns."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, HASHED)), 256)


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings from the leaf's level to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf with this digest leads to with the given siblings."""
    return F.aggregate(path, digest, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _climb(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``block``, ``path`` (siblings on each level inside the block) and, on a block's
    first row, ``top``, its topmost node."""
    block = Window.partitionBy(*keys, "block")
    order = block.orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / ARITY**LEVELS)).withColumns(
        {"_size": F.count(F.lit(1)).over(block), "_node": F.col("digest")})
    for level in range(LEVELS):
        width = ARITY**level
        slot = F.floor(F.col("place") / width) % ARITY

        def neighbour(by: int) -> Column:
            other = F.lead("_node", by * width) if by > 0 else F.lag("_node", -by * width)
            in_run = slot + by < ARITY if by > 0 else slot + by >= 0
            return F.when(in_run, F.coalesce(other.over(order), F.lit(""))).otherwise("")

        around = F.struct(F.concat(*map(neighbour, range(1 - ARITY, 0))).alias("before"), F.concat(*map(neighbour, range(1, ARITY))).alias("after"))
        # A tree ends with its only node; further blocks show that there are more.
        grows = (F.col("block") > 0) | (F.col("_size") > width)
        rows = rows.withColumn(f"_around{level}", F.when(grows & F.col("_node").isNotNull(), around))
        parent = F.when(slot == 0, F.sha2(F.concat("_node", f"_around{level}.after"), 256))
        rows = rows.withColumn("_node", F.when(grows, parent).otherwise(F.col("_node")))
    # The node above a row is the last one that begins at or before it.
    path = F.array_compact(F.array(*[F.last(f"_around{level}", True).over(order) for level in range(LEVELS)]))
    return rows.select(*nodes.columns, "block", path.alias("path"), F.col("_node").alias("top"))


def _trees(nodes: DataFrame, keys: list[str], above_tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One tree per key over nodes (keys, place from 0, digest): adds each node's path and
    what ``above_tops`` adds to the trees' topmost nodes."""
    climbed = _climb(nodes, keys)
    tops = climbed.where("top is not null").select(*keys, F.col("block").alias("place"), F.col("top").alias("digest"))
    tops = stored(tops, "merkle-nodes")
    above = above_tops(tops) if tops.where("place > 0").isEmpty() else _trees(tops, keys, above_tops)
    above = above.drop("digest").withColumnsRenamed({"place": "block", "path": "path_above"})
    joined = climbed.drop("top").join(above, [*keys, "block"]).withColumn("path", F.concat("path", "path_above"))
    return joined.drop("block", "path_above")


def _places(leaves: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``, counted from 0 per key. A key's first number is joined to each block
    of numbers on its own, so that a very frequent key is spread over many tasks."""
    numbered = add_serial(leaves, [*keys, *order], out="number", start=0)
    block = F.floor(F.col("number") / ARITY**LEVELS)
    spans = numbered.groupBy(*keys).agg(F.min("number").alias("first"), F.min(block).alias("low"), F.max(block).alias("high"))
    firsts = spans.select(*keys, "first", F.explode(F.sequence("low", "high")).alias("block"))
    placed = numbered.withColumn("block", block).join(firsts, [*keys, "block"])
    return placed.withColumn("place", F.col("number") - F.col("first")).drop("number", "first", "block")


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, ``path`` (per level, its siblings'
    digests before and after it) and the ``carried`` columns, computed from the document."""
    source = ["has_source", "source"]
    leaves = docs.select(*DOCUMENT_COLUMNS).select(
        "doc_id", F.col("source").isNotNull().alias("has_source"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        leaf().alias("digest"), *[column.alias(name) for name, column in carried.items()])
    placed = _places(stored(leaves, "merkle-leaves"), source, ["doc_id", "digest"])

    def root(top: DataFrame) -> DataFrame:
        return top.withColumns({"root": F.col("digest"), "path": F.array().cast(_SIBLINGS)})

    def above_subroots(subroots: DataFrame) -> DataFrame:
        in_order = add_serial(subroots.select(*source, "digest", F.col("digest").alias("subroot")), source, out="place", start=0)
        return _trees(in_order, [], root).withColumn("place", F.lit(0).cast("long"))

    found = _trees(placed, source, above_subroots)
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *carried)
