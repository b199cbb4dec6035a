"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (aliases, phrases, district lists) are broadcast only below this
# many rows; above it the join falls back to a shuffle join and AQE decides.
LOOKUP_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup table after checking its size; larger tables are
    returned unhinted so Spark plans a shuffle join instead.

    ``bound`` is a table at least as large as df (typically the stored table df
    is derived from by filters and projections); counting it is a metadata-only
    Parquet count, so the check does not run df's own transformations."""
    n = (bound if bound is not None else df).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
