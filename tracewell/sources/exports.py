"""CSV lists whose headers differ from file to file.

Districts send back spreadsheets saved as CSV, and the state sends the roster the same way.
Spellings and order of the header vary, columns may be missing, and some files start with a
byte-order mark. A whole folder is parsed once, every value as text, so phone numbers and
codes keep their leading zeros. Each file's first record is its header; it tells where the
standard columns are, and a row takes its values from those places. So files of any number
of layouts are read together, without a pass per file or layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.functions.text import strip_ws
from tracewell.operators.joins import bounded_broadcast
from tracewell.operators.ordering import add_serial
from tracewell.sources.tables import ROSTER_COLUMNS, SURVEY_TEXT_COLUMNS
from tracewell.workspace import cut_lineage, qualified

# Standard column -> header spellings seen in exports.
HEADER_VARIANTS = {
    "district_name": ["District Name"],
    "block_name": ["Block Name"],
    "student_name": ["Student Name"],
    "father_name": ["Father Name"],
    "gender": ["Gender"],
    "category": ["Category", "Social Category"],
    "class_name": ["Class", "Last Class"],
    "dropout_year": ["Droupout Year"],
    "address": ["Address"],
    "mobile_no": ["Mobile No."],
    "current_status": ["current Status", "Student Sub Status", "Current Status", "Current Status (Study/Not Study)"],
    "remark": ["Remark", "Remarks", "Remark (Verbatim)"],
    "status_category": ["Status_Category", "Status Category"],
}
# The roster's headers are the column names, with blanks or underscores, in any case.
ROSTER_VARIANTS = {c: list(dict.fromkeys([c, c.upper(), c.replace("_", " ").title(), c.replace("_", " ").upper()])) for c in ROSTER_COLUMNS}

# Cells read from each row; sheets have a few dozen columns at most.
WIDTH = 128


def _relative(folder: str) -> Column:
    """A file's path below folder."""
    def plain(path: Column) -> Column:
        return F.regexp_replace(path, "^file:/+", "/")

    path = plain(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    base = plain(F.lit(folder.rstrip("/")))
    return F.when(path == base, F.regexp_extract(path, "[^/]+$", 0)).otherwise(F.substring(path, F.length(base) + 2, F.length(path)))


def read_by_header(spark: SparkSession, folder: str, variants: dict[str, list[str]]) -> DataFrame:
    """source_file (path below folder), record (rises with the rows of a file) and the columns
    of ``variants``. Where a header holds several spellings of a column, the first one listed
    that has a value counts. Missing columns and empty values are ''; other text is kept
    exactly."""
    raw = (
        spark.read.schema(", ".join(f"c{i} string" for i in range(WIDTH)))
        .options(header=False, multiLine=True, escape='"', encoding="UTF-8", recursiveFileLookup=True,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )
    cells = F.array(*[F.coalesce(c, F.lit("")) for c in raw.columns])
    rows = cut_lineage(raw.select(_relative(qualified(spark, folder)).alias("source_file"), F.monotonically_increasing_id().alias("record"), cells.alias("cells")))
    # Finding the places first keeps the cells out of the grouping, which would sort them all.
    starts = rows.groupBy("source_file").agg(F.min("record").alias("record"))
    first = rows.join(bounded_broadcast(starts), ["source_file", "record"]).select("source_file", F.col("record").alias("header_record"), F.col("cells").alias("header"))
    header = F.transform("header", lambda h: strip_ws(F.replace(h, F.lit("\ufeff"), F.lit(""))))
    # Places from 0; -1 for a spelling that the file does not use.
    places = [(F.array_position(F.col("header"), name) - 1).cast("int").alias(f"{column}_{i}") for column, names in variants.items() for i, name in enumerate(names)]
    where = first.withColumn("header", header).select("source_file", "header_record", F.struct(*places).alias("at"))
    joined = rows.join(bounded_broadcast(where), "source_file").where(F.col("record") > F.col("header_record"))
    values = [
        F.coalesce(*[F.nullif(F.get("cells", F.col(f"at.{column}_{i}")), F.lit("")) for i in range(len(names))], F.lit("")).alias(column)
        for column, names in variants.items()
    ]
    return joined.select("source_file", "record", *values)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All district exports under folder: source_file and the answer columns."""
    return read_by_header(spark, folder, HEADER_VARIANTS).drop("record")


def read_survey_csv(spark: SparkSession, folder: str, id_col: str = "row_id") -> DataFrame:
    """All district exports under folder in the survey_responses layout, with ids from 0 in
    order of file and row."""
    rows = read_by_header(spark, folder, HEADER_VARIANTS)
    numbered = add_serial(rows, ["source_file", "record"], out=id_col, start=0)
    return numbered.select(id_col, "source_file", *SURVEY_TEXT_COLUMNS, "status_category")


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """A roster list (a file, or a folder of its parts) in the target_students layout.
    Blank PENs and leading zeros stay; row_id numbers the rows from 1."""
    rows = read_by_header(spark, path, ROSTER_VARIANTS)
    return add_serial(rows, ["source_file", "record"], out="row_id").select("row_id", *ROSTER_COLUMNS)
