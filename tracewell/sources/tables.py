"""Access to the stored input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Columns are listed
explicitly so that scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SURVEY_TEXT_COLUMNS = [
    "district_name",
    "block_name",
    "student_name",
    "father_name",
    "gender",
    "category",
    "class_name",
    "dropout_year",
    "address",
    "mobile_no",
    "current_status",
    "remark",
]

# District exports: an id, the file name and every answer as text, so that
# phone numbers and codes keep their leading zeros.
SURVEY_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SURVEY_TEXT_COLUMNS]
    + [T.StructField("status_category", T.StringType())]
)

ROSTER_COLUMNS = [
    "district",
    "block",
    "udise",
    "school",
    "pen",
    "student_name",
    "sex",
    "mobile",
    "mother_name",
    "father_name",
    "sub_status",
    "last_class",
    "eligible_class",
    "academic_year",
]

ROSTER_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in ROSTER_COLUMNS]
)

FORM_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least the cluster's default parallelism.

    A large table arrives in many file splits and is returned unchanged; a
    table stored as one or a few row groups would otherwise run all its per-row
    work (regular expressions, Unicode normalisation, JSON parsing) in as many
    tasks, so it is spread round-robin first."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= want else df.repartition(want)


def survey_responses(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "survey_responses", SURVEY_SCHEMA))


def tab_cells(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "tab_cells"))


def target_students(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "target_students", ROSTER_SCHEMA))


def form_posts(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "form_posts", FORM_POSTS_SCHEMA))


def rule_patterns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_patterns")


def confirmed_phrases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "confirmed_phrases")


def district_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "district_aliases")


def district_master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "district_master")


# Marker for null on CSV read-back: an unquoted empty field is null, a quoted
# empty field ("") is the empty string.
_CSV_NULL_MARKER = "\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by the export jobs (header, UTF-8, quotes doubled),
    keeping '' and null apart."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _CSV_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
