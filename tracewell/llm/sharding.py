"""Deal documents into shards by a consistent-hash ring with bounded loads.

Every shard has virtual nodes on a ring. A document's hash falls into one of CELLS
equal cells of the ring, and a cell belongs to the next node clockwise. No shard takes
more than BOUND times the mean size: a cell that would overflow its shard goes on
clockwise to the next one with room. So sizes are near equal, and another document or
shard moves little. Larger cells choose first, which lets small ones fill the gaps; a
cell that fits nowhere (a document larger than a shard's share) goes to the emptiest.

The documents are only summed per cell. Which shard each cell gets is decided over
that table of at most CELLS rows, whatever the input's size. Null texts count one byte,
like empty ones. Null and repeated ids are allowed; rows equal in id and text share a
cell. An empty table gives an empty result. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096
VIRTUAL_NODES = 64
BOUND = 1.002


def _ring(shards: int, nodes: int, cells: int) -> Column:
    """The virtual nodes, clockwise: arrays of (cell, shard)."""

    def node(i: Column) -> Column:
        shard = F.floor(i / nodes).cast("int")  # its places don't depend on the number of shards
        return F.struct(F.pmod(F.xxhash64(shard, i % nodes), F.lit(cells)).alias("cell"), shard.alias("shard"))

    return F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(shards * nodes - 1)), node))


def assign_cells(cells: DataFrame, shards: int, nodes: int = VIRTUAL_NODES, total: int = CELLS, bound: float = BOUND) -> DataFrame:
    """(cell, shard) for a table of (cell, bytes) with at most ``total`` rows."""
    ring = cells.sparkSession.range(1).select(_ring(shards, nodes, total).alias("ring"))
    # Each cell's shards in clockwise order: the nodes from its own place on, then the rest.
    after = F.filter("ring", lambda n: n["cell"] >= F.col("cell"))
    order = F.array_distinct(F.transform(F.concat(after, F.col("ring")), lambda n: n["shard"]))
    asked = cells.join(F.broadcast(ring)).select("bytes", "cell", order.alias("order"))
    listed = asked.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("bytes", "cell", "order")), asc=False).alias("cells"),
        (F.sum("bytes") * bound / shards).alias("most"),
    )

    def place(state: Column, cell: Column) -> Column:
        loads = state["loads"]
        room = F.filter(cell["order"], lambda s: F.get(loads, s) + cell["bytes"] <= F.col("most"))
        emptiest = F.array_position(loads, F.array_min(loads)).cast("int") - 1
        shard = F.coalesce(F.get(room, F.lit(0)), emptiest)
        return F.struct(
            F.transform(loads, lambda load, i: F.when(i == shard, load + cell["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["placed"], F.struct(cell["cell"].alias("cell"), shard.alias("shard"))).alias("placed"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<cell:bigint,shard:int>>").alias("placed"),
    )
    return listed.select(F.inline(F.aggregate(F.coalesce("cells", F.array()), start, place, lambda s: s["placed"])))


def shard_documents(df: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id_col, size (UTF-8 bytes plus 1), text_crc32, shard and
    slot, the row's place in its shard without gaps."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(CELLS)).alias("cell"),
    )
    sums = docs.groupBy("cell").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = sums.join(assign_cells(sums.select("cell", "bytes"), shards), "cell").select(
        "cell", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")
    )
    within = F.row_number().over(Window.partitionBy("cell").orderBy(id_col, "text_crc32", "size")) - 1
    # At most CELLS rows.
    return docs.withColumn("within", within).join(F.broadcast(placed), "cell").select(
        id_col, "size", "text_crc32", "shard", (F.col("first") + F.col("within")).cast("long").alias("slot")
    )
