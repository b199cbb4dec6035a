"""Near-duplicates by SimHash: fingerprints within a few differing bits are linked.

Fingerprints are cut into six blocks. Two that differ in at most three bits agree on
at least three whole blocks, so each fingerprint is filed under all twenty choices of
three blocks and only fingerprints filed together are compared. A file too large for
one comparison is filed again by blocks of its remaining bits, which leaves at most
some 17 free bits, so no group grows with the data. Groups yield the edges of a
spanning forest, never all pairs; large-star/small-star rounds join the forests.

Equal fingerprints are collapsed first, so copies cost nothing beyond their own row.
Null and empty texts have fingerprint zero and are linked like any other. Repeated
rows and null ids are kept; a component of null ids only has a null component_id.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewell.llm.tables import stored, text_key

SEED = 42
BITS = 64
BLOCKS = 6
# A group with more distinct fingerprints than this is filed again by finer blocks.
GROUP_LIMIT = 4096


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """Signed 64-bit SimHash over the text's word shingles, repeats included.
    A-Z are lower-cased; words end at ASCII white space."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = [tokens[i:] for i in range(words)] if len(tokens) >= words else [[t] for t in tokens]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(SEED)), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and the fingerprint (long) of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column(1).cast(pa.binary()))
            prints = pa.array([fingerprint(t, words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=[id_col, "fingerprint"])

    narrow = df.select(id_col, F.col(text_col).cast("string"))
    return narrow.mapInArrow(run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, fingerprint long")


def block_masks(bits: int, blocks: int, distance: int) -> list[int]:
    """Masks over the set bits of ``bits``: two values that differ there in at most
    ``distance`` places agree under at least one mask."""
    places = [i for i in range(BITS) if bits >> i & 1]
    cut = [places[len(places) * k // blocks : len(places) * (k + 1) // blocks] for k in range(blocks)]
    masks = [sum(1 << i for part in kept for i in part) for kept in combinations(cut, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _filed(prints: DataFrame, masks: list[int], keep: list[str]) -> DataFrame:
    """One row per fingerprint and mask, with the bits under the mask as its key."""
    files = F.explode(F.array(*[F.struct(F.lit(k).alias("t"), F.lit(m).alias("m")) for k, m in enumerate(masks)]))
    return prints.select("fingerprint", *keep, files.alias("f")).select(
        "fingerprint", *keep, F.col("f.t").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("f.m")).alias("key")
    )


def forest(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """(member, smallest member) for every non-smallest member of each set of
    fingerprints that links within ``distance`` bits connect."""
    rest, edges = np.unique(group), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= distance
            edges += [(int(x), int(root)) for x in rest[near]]
            frontier += list(rest[near])
            rest = rest[~near]
    return edges


def links(prints: DataFrame, distance: int = 3, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Edges (a > b) that connect the same fingerprints as all links within
    ``distance`` bits do. ``prints`` holds distinct fingerprints."""
    blocks = distance + 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for g in batch.column(0) for e in forest(np.asarray(g.values, dtype=np.int64), distance)]
            a, b = zip(*edges) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    masks = block_masks((1 << BITS) - 1, blocks, distance)
    filed = _filed(prints, masks, [])
    sizes = filed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(filed.join(sizes, ["mask", "key"]), "simhash-files")
    groups = shared.where(F.col("n") <= group_limit).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("g"))
    found = groups.select("g").mapInArrow(run, "a long, b long")
    crowded = shared.where(F.col("n") > group_limit)
    for k, mask in enumerate(masks if crowded.limit(1).count() else []):
        finer = block_masks(~mask & ((1 << BITS) - 1), blocks, distance)
        again = _filed(crowded.where(F.col("mask") == k).select("fingerprint", F.col("key").alias("outer")), finer, ["outer"])
        inner = again.groupBy("mask", "outer", "key").agg(F.collect_list("fingerprint").alias("g")).where(F.size("g") > 1)
        found = found.union(inner.select("g").mapInArrow(run, "a long, b long"))
    return found.distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has an edge.
    ``edges`` holds pairs a > b. Alternates large-star and small-star steps, each a
    minimum per node and a join, until the edges no longer change."""
    state = None
    edges = stored(edges.select("a", "b"), "edges")
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        state = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.distinct(), "edges")


def near_duplicates(df: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    group_limit: int = GROUP_LIMIT) -> DataFrame:
    """One row per input row: id_col, fingerprint (16 hex digits) and component_id,
    the smallest id among all texts that links of at most ``distance`` bits reach."""
    rows = stored(fingerprints(df, words, id_col, text_col), "fingerprints")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    roots = components(links(firsts.select("fingerprint"), distance, group_limit))
    linked = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    merged = linked.join(linked.groupBy("root").agg(F.min("first").alias("smallest")), "root").select("fingerprint", "smallest")
    names = firsts.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return rows.join(names, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(df: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without near-duplicates: of each component the row with the smallest
    id stays (a null id is smallest), and of rows equal in id and text only one."""
    key = F.struct(F.col(id_col).alias("id"), text_key(text_col).alias("text"))
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_duplicates(packed.select("key", F.col(f"row.{text_col}").alias("text")), words, distance, "key", "text")
    first = stored(groups.where("key = component_id").groupBy("key").count(), "kept-documents")
    kept = packed.join(first.where("count = 1"), "key", "left_semi")
    repeated = first.where("count > 1")
    if repeated.limit(1).count():
        kept = kept.union(packed.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")
