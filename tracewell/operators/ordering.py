"""Gap-free serial numbers and ranks without a single-partition window.

A global ``row_number()`` over the whole table would pull every row into one
task. Instead the table is range-partitioned on the order key and checkpointed
(so partition boundaries are fixed), each partition is numbered locally, and a
tiny table of per-partition row counts (one row per partition, a proven bound)
is broadcast as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewell.workspace import cut_lineage

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33


def add_serial(df: DataFrame, order: list[str | Column], out: str = "sr_no", start: int = 1,
               partitions: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... in the given order, with no gap or repeat,
    independent of how the input is partitioned. The order must be total."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_SHIFT)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + local + F.lit(start)).cast("long"))
        .drop("_pid", "_mid", "_off")
    )


def add_serial_by_key(df: DataFrame, order: list[str], key: list[str], out: str = "sr_no") -> DataFrame:
    """Like add_serial, for wide or costly rows that ``key`` names uniquely: only the
    order and key columns are sorted and stored, and the numbers are joined back."""
    narrow = df.select(*dict.fromkeys([*order, *key]))
    return df.join(add_serial(narrow, order, out).select(*key, out), key)


def add_serial_within(df: DataFrame, key: list[str], order: list[str | Column], out: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each key in the given order, without a
    window per key: one global serial over (key, order), minus the first serial
    of the key (a per-key minimum, one row per key, joined back)."""
    numbered = add_serial(df, [*key, *order], out="_serial")
    first = numbered.groupBy(*key).agg(F.min("_serial").alias("_first"))
    return (
        numbered.join(first, key)
        .withColumn(out, (F.col("_serial") - F.col("_first") + F.lit(1)).cast("long"))
        .drop("_serial", "_first")
    )
