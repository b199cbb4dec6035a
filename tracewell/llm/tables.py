"""Input tables, stored intermediate tables and text patterns shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.sources.tables import read_table
from tracewell.workspace import checkpoint_dir, output_root

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = f"{(checkpoint_dir(spark) or output_root(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def steps(sizes: Sequence[int], most: int) -> list[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` characters or tokens each, so that a task
    needs little memory beside its batch."""
    group = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return list(zip(cuts, cuts[1:]))


def text_key(text: str | Column = "text") -> Column:
    """Stands for a whole text in joins: null and empty texts share a key."""
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(value).alias("hash"), F.octet_length(value).alias("bytes"))
