"""Aggregations shared by the report jobs.

All figures are exact counts or ratios of counts, computed with one grouped
aggregation (partial aggregation on the map side, so a district holding a large
share of rows does not overload one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.operators import labels as L

BUCKETS = [
    ("studying", L.B_STUDYING),
    ("not_studying", L.B_NOT_STUDYING),
    ("unclear", L.B_UNCLEAR),
    ("deceased", L.B_DECEASED),
]


def bucket_count_exprs(bucket: str = "bucket") -> list[Column]:
    return [F.count_if(F.col(bucket) == label).alias(name) for name, label in BUCKETS]


def bucket_counts(df: DataFrame, group: list[str], bucket: str = "bucket", total: bool = True) -> DataFrame:
    aggs = ([F.count(F.lit(1)).alias("total")] if total else []) + bucket_count_exprs(bucket)
    if group:
        return df.groupBy(*group).agg(*aggs)
    return df.agg(*aggs)


def reporting_bucket() -> Column:
    """Bucket of a classified answer: Deceased by death flag, else its status,
    with garbage and unclear merged."""
    sc = F.col("status_category")
    return (
        F.when(F.col("death_flag") == L.DEATH_REPORTED, F.lit(L.B_DECEASED))
        .when(sc == L.STUDYING, F.lit(L.B_STUDYING))
        .when(sc == L.NOT_STUDYING, F.lit(L.B_NOT_STUDYING))
        .otherwise(F.lit(L.B_UNCLEAR))
    )
