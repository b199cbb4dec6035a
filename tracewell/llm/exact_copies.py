"""Exact duplicates by sorting contents: equal texts become neighbours and one row of each stays.

Sampled splitters deal the texts to ranges of their bytes, and Spark's external sort puts
equal texts next to each other. A splitter holds a text's first HEAD bytes, its digest and
an id: texts that begin alike are ordered by digest, so the sample is small however long
the texts are, and a text with very many copies is split over several ranges by id. Within
a range, every text is compared as a whole with the one before it. Copies that continue in
the next range are joined up afterwards over one or two rows per range.

A null text counts as empty, so null and empty texts are copies of each other. Of rows
that are equal in text and id, one is kept. A null id loses to any other. An empty table
gives an empty result; other columns are not read. A task holds one batch of rows, and the
ids of one group of copies in its range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewell.llm.tables import stored

HEAD = 64


def _number_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted rows (doc_id, digest, content): the group of equal contents that each row
    is in, its size, and the id of its last row. The first and the last group of the range
    also show their content, on one row."""
    part, group, before = TaskContext.get().partitionId(), 0, None
    waiting: list[pa.RecordBatch] = []  # ids and digests of the group that the last batch ended in

    def numbered(rows: pa.RecordBatch, sizes: np.ndarray, edge: pa.Scalar | None) -> pa.RecordBatch:
        ends = np.cumsum(sizes)
        last = np.zeros(len(rows), bool)
        last[ends - 1] = True
        edges = pa.nulls(len(rows), pa.binary()) if edge is None else pa.array([edge.as_py()] + [None] * (len(rows) - 1), pa.binary())
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], rows["digest"], pa.array(np.full(len(rows), part, np.int32)),
             pa.array(np.repeat(np.arange(group, group + len(sizes)), sizes)), pa.array(np.repeat(sizes, sizes)),
             rows["doc_id"].take(pa.array(np.repeat(ends - 1, sizes))), pa.array(last), edges],
            names=["doc_id", "digest", "part", "copies", "size", "last_id", "is_last", "edge"])

    def whole(edge: pa.Scalar | None) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        return numbered(rows, np.array([len(rows)]), edge)

    for batch in batches:
        if not len(batch):
            continue
        content, ids = batch["content"], batch.select(["doc_id", "digest"])
        new = np.append(before is None or not content[0].equals(before), ~pc.equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(new)
        if not len(starts):
            waiting.append(ids)
            continue
        if before is not None:
            if starts[0]:
                waiting.append(ids[: starts[0]])
            yield whole(before if group == 0 else None)
            group += 1
        # Groups that begin and end in this batch; the range's first one is passed on alone.
        if before is None and len(starts) > 1:
            yield numbered(ids[: starts[1]], starts[1:2], content[0])
            group, starts = 1, starts[1:]
        if len(starts) > 1:
            yield numbered(ids[starts[0] : starts[-1]], np.diff(starts), None)
            group += len(starts) - 1
        waiting, before = [ids[starts[-1] :]], content[len(content) - 1]
    if before is not None:
        yield whole(before)


def _across_ranges(numbered: DataFrame) -> DataFrame:
    """For every range's first and last group: size and kept id of all its copies, and
    whether the kept row is here. One or two rows per range."""
    edges = numbered.where("edge is not null").select("part", "copies", "size", "last_id", "edge")
    order = Window.orderBy("part", "copies")
    pairs = edges.select("part", "copies", "size", "last_id", F.lag(F.struct("part", "copies")).over(order).alias("before"))
    ahead = edges.select(F.struct("part", "copies").alias("before"), F.col("edge").alias("edge_before"))
    joined = pairs.join(edges.select("part", "copies", "edge"), ["part", "copies"]).join(ahead, "before", "left")
    goes_on = F.coalesce((F.col("before.part") != F.col("part")) & (F.col("edge_before") == F.col("edge")), F.lit(False))
    linked = joined.select("part", "copies", "size", "last_id", (~goes_on).cast("long").alias("starts"))
    groups = linked.withColumn("text", F.sum("starts").over(order))
    copies = Window.partitionBy("text").orderBy("part", "copies").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return groups.select(
        "part", "copies", F.sum("size").over(copies).alias("all_size"), F.last("last_id").over(copies).alias("all_last_id"),
        (F.last("part").over(copies) == F.col("part")).alias("ends_here"))


def find_copies(docs: DataFrame, text: Column | None = None, largest: bool = False) -> DataFrame:
    """One row per document: the id that stays of all documents with its text, how many
    they are, whether this row is the one kept, and the text's digest. ``text`` is the
    text to compare, normalised as the caller wishes; the smallest id stays unless
    ``largest`` is set."""
    value = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    keyed = docs.select("doc_id", F.unhex(F.sha2(value, 256)).alias("digest"), value.cast("binary").alias("content"))
    own = F.col("doc_id").asc_nulls_first() if largest else F.col("doc_id").desc_nulls_first()
    order = [F.substring("content", 1, HEAD), F.col("digest"), own]
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("digest", T.BinaryType()), T.StructField("part", T.IntegerType()),
        T.StructField("copies", T.LongType()), T.StructField("size", T.LongType()), T.StructField("last_id", id_type),
        T.StructField("is_last", T.BooleanType()), T.StructField("edge", T.BinaryType())])
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(ranges.mapInArrow(_number_copies, schema), "exact-copies")
    # At most two rows per range.
    found = numbered.join(F.broadcast(_across_ranges(numbered)), ["part", "copies"], "left")
    return found.select(
        "doc_id", F.when(F.col("all_size").isNull(), F.col("last_id")).otherwise(F.col("all_last_id")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"), (F.col("is_last") & F.coalesce("ends_here", F.lit(True))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
