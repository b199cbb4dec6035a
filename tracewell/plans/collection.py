"""Jobs over the roster and the form posts: submissions, the collection table,
roster lookups and collection progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.operators import collection as CO
from tracewell.operators import roster as RO
from tracewell.sources import tables as T
from tracewell.sources.exports import read_roster_csv
from tracewell.workspace import current, cut_lineage, input_version, job_dir, path_exists, publish


def shape_submissions(spark: SparkSession, root: str) -> DataFrame:
    return CO.shape_submissions(T.form_posts(spark, root))


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    return shape_submissions(spark, root).select("seq", CO.required_error().alias("error_code"))


def validate_skip_logic(spark: SparkSession, root: str) -> DataFrame:
    return shape_submissions(spark, root).select("seq", CO.skip_error().alias("skip_error"))


def collection(spark: SparkSession, root: str) -> DataFrame:
    """The collection table computed from all form posts (copies delivered
    twice are harmless to the merge, so posts are not de-duplicated first)."""
    return CO.upsert(None, CO.accepted(T.form_posts(spark, root), distinct=False))


def submission_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply every form post; write the collection snapshot, the per-submission
    update report and the rejects table, and return the collection."""
    posts = T.form_posts(spark, root)
    # Parsed once and checkpointed: the collection, the update report and the
    # rejects table all read it.
    triaged = cut_lineage(
        CO.triage(posts, distinct=False).select(
            "post_id", "received_at", "body", "reject_reason", *CO.COLLECTION_COLUMNS
        )
    )
    acc = triaged.where(F.col("reject_reason").isNull()).select(*CO.COLLECTION_COLUMNS)
    out = job_dir(spark, "collection", root)
    snapshot = publish(CO.upsert(None, acc), f"{out}/collection")
    publish(CO.update_flags(acc.dropDuplicates(["seq"])), f"{out}/submission_updates")
    publish(
        triaged.where(F.col("reject_reason").isNotNull())
        .select("post_id", "received_at", "reject_reason", "body")
        .dropDuplicates(["post_id"]),
        f"{out}/rejects",
    )
    return spark.read.parquet(snapshot).select(*CO.COLLECTION_COLUMNS)


def rejected_submissions(spark: SparkSession, root: str) -> DataFrame:
    return CO.rejected(T.form_posts(spark, root))


def rejected_submissions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Which form checks turn posts away most, and where."""
    return CO.rejects_by_reason(CO.triage(T.form_posts(spark, root)))


def collection_daily_progress(spark: SparkSession, root: str) -> DataFrame:
    """Accepted submissions and newly collected students per day, with the
    running total, for the progress trend line."""
    return CO.daily_progress(CO.accepted(T.form_posts(spark, root)))


def answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every answer a student's field visits recorded, with the time it held."""
    return CO.answer_history(CO.accepted(T.form_posts(spark, root), distinct=False))


def roster_with_status(spark: SparkSession, root: str) -> DataFrame:
    r = RO.with_status(T.target_students(spark, root), collection(spark, root))
    return r.select("row_id", "pen", *RO.STATUS_FIELDS, "badge")


def filter_roster(spark: SparkSession, root: str, district: str = "KESRAVGANJ", school: str = "") -> DataFrame:
    return RO.filter_roster(T.target_students(spark, root), district, school).select(
        "row_id", "position", "district", "block", "udise", "school", "pen", "student_name", "sex", "mobile",
        "mother_name", "father_name", "last_class", "eligible_class", "academic_year",
    )


def filter_roster_school(spark: SparkSession, root: str, district: str = "KESRAVGANJ", school: str = "") -> DataFrame:
    """One school's students; without a school, the district's one with most students."""
    if not school:
        own = RO.trim_all(T.target_students(spark, root)).where((F.col("district") == district) & (F.col("udise") != ""))
        first = own.groupBy("udise").count().orderBy(F.col("count").desc(), "udise").first()
        school = first.udise if first else "-"
    return filter_roster(spark, root, district, school)


def form_school_list(spark: SparkSession, root: str) -> DataFrame:
    return RO.form_schools(T.target_students(spark, root)).select("district", "value", "udise", "school", "block", "position")


PAGE_ROWS = 10_000
PAGE_SCHEMA = "position long, row_id long, " + ", ".join(f"{c} string" for c in [*T.ROSTER_COLUMNS, *RO.STATUS_FIELDS])


def _stored_pages(spark: SparkSession, root: str) -> str:
    """The folder with a folder per page of the roster, in row_id order and with collected
    status. It is written again only when the roster or the posts have changed."""
    inputs = [T.table_path(root, name) for name in ("target_students", "form_posts")]
    out = f"{job_dir(spark, 'roster_pages', root)}/input={input_version(spark, *inputs)}"
    if current(spark, out) is None:
        numbered = RO.with_position(T.target_students(spark, root))
        pages = RO.with_status(numbered, collection(spark, root)).withColumn("page", F.floor(F.col("position") / PAGE_ROWS))
        columns = ["position", "row_id", *T.ROSTER_COLUMNS, *RO.STATUS_FIELDS, "page"]
        publish(pages.select(*columns).repartition("page").sortWithinPartitions("page", "position"), out, partition_by=["page"])
    return current(spark, out)


def roster_page_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the roster as pages that clients load one by one; one row per page."""
    pages = spark.read.schema(f"{PAGE_SCHEMA}, page long").parquet(_stored_pages(spark, root))
    return pages.groupBy("page").agg(
        F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"), F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("current_status") != "").alias("recorded"))


def page_roster(spark: SparkSession, root: str, offset: int = 0, limit: int = 0) -> DataFrame:
    """Roster rows at positions offset to offset + limit - 1, read from the stored pages
    that hold them and no others."""
    offset, limit = max(int(offset), 0), int(limit) if int(limit) > 0 else PAGE_ROWS
    stored = _stored_pages(spark, root)
    folders = [f"{stored}/page={page}" for page in range(offset // PAGE_ROWS, (offset + limit - 1) // PAGE_ROWS + 1)]
    found = [folder for folder in folders if path_exists(spark, folder)]
    rows = spark.read.schema(PAGE_SCHEMA).parquet(*found) if found else spark.createDataFrame([], PAGE_SCHEMA)
    asked = rows.where((F.col("position") >= offset) & (F.col("position") < offset + limit))
    return asked.select("position", "row_id", "district", "school", "pen", "student_name", *RO.STATUS_FIELDS)


def school_directory(spark: SparkSession, root: str) -> DataFrame:
    return RO.school_directory(T.target_students(spark, root)).select("district", "udise", "school", "block", "position")


def roster_counts(spark: SparkSession, root: str) -> DataFrame:
    return RO.roster_counts(T.target_students(spark, root))


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return RO.summary(collection(spark, root), T.target_students(spark, root))


def collection_by_district(spark: SparkSession, root: str) -> DataFrame:
    return RO.by_district(collection(spark, root))


def collection_reasons(spark: SparkSession, root: str) -> DataFrame:
    return RO.reasons(collection(spark, root))


def _roster_status(spark: SparkSession, root: str) -> DataFrame:
    return RO.with_status(RO.trim_all(T.target_students(spark, root)), collection(spark, root))


def school_progress(spark: SparkSession, root: str) -> DataFrame:
    return RO.school_progress(_roster_status(spark, root))


def district_collection_progress(spark: SparkSession, root: str) -> DataFrame:
    return RO.district_progress(_roster_status(spark, root))


def duplicate_pen_report(spark: SparkSession, root: str) -> DataFrame:
    return RO.duplicate_pens(T.target_students(spark, root)).select("pen", "rows", "row_ids", "districts")


def roster_update(spark: SparkSession, root: str, new_list: str) -> DataFrame:
    """Replace the stored roster by a newly sent CSV list, and return which students it
    adds, drops or changes compared with the target students."""
    store_roster(spark, root, read_roster_csv(spark, new_list))
    stored = _read_by_district(spark, current(spark, f"{job_dir(spark, 'roster', root)}/roster"), "parquet")
    return RO.roster_changes(T.target_students(spark, root), stored, collection(spark, root))


def roster_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the target students; return what was stored."""
    return store_roster(spark, root, T.target_students(spark, root))


def store_roster(spark: SparkSession, root: str, roster: DataFrame) -> DataFrame:
    """Store a roster by trimmed district (one folder per district, so one district reads
    alone) in place of any earlier one; return what was stored."""
    r = RO.trim_keys(roster)
    out = f"{job_dir(spark, 'roster', root)}/roster"
    return _read_by_district(spark, publish(_by_district_ranges(r), out, partition_by=["district"]), "parquet")


def district_roster_shards(spark: SparkSession, root: str) -> DataFrame:
    """One JSON-lines folder per trimmed district; returns the rows written."""
    r = RO.trim_all(T.target_students(spark, root))
    out = f"{job_dir(spark, 'roster_shards', root)}/shards"
    # The folder is named by a copy, so every object keeps its district.
    rows = _by_district_ranges(r).withColumn("district_folder", F.col("district"))
    return _read_by_district(spark, publish(rows, out, fmt="json", partition_by=["district_folder"]), "json")


def _by_district_ranges(roster: DataFrame) -> DataFrame:
    """Lay rows out for a write partitioned by district: range partitions on
    (district, row_id) keep most districts in one task (few files) while a
    district holding a large share of rows is split over several tasks."""
    n = int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return roster.repartitionByRange(n, "district", "row_id")


def _read_by_district(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read a table stored by district. The explicit schema keeps the folder
    value as text (no type inference, so leading zeros stay), and the folder
    Spark uses for a blank value reads back as ''."""
    stored = spark.read.schema(T.ROSTER_SCHEMA).format(fmt).load(path)
    return stored.withColumn("district", F.coalesce(F.col("district"), F.lit(""))).select(
        "row_id", *T.ROSTER_COLUMNS
    )
