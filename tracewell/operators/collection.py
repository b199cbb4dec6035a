"""Field collection: form posts -> validated submissions -> latest row per PEN.

Posts arrive as raw JSON text. Parsing uses a fixed schema (``from_json``), the
checks are Column expressions, and the upsert is a grouped ``max_by`` over
(updated_at, seq): partial aggregation keeps only one candidate per PEN per
task, so a student corrected many times never gathers all posts in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewell.functions.text import strip_ws

# Payload key -> collection column.
PAYLOAD_FIELDS = [
    ("pen", "pen"),
    ("district", "district"),
    ("block", "block"),
    ("udise", "udise"),
    ("school", "school"),
    ("studentName", "student_name"),
    ("sex", "sex"),
    ("mobile", "mobile"),
    ("motherName", "mother_name"),
    ("fatherName", "father_name"),
    ("subStatus", "sub_status"),
    ("studentClass", "student_class"),
    ("eligibleClass", "eligible_class"),
    ("academicYear", "academic_year"),
    ("currentStatus", "current_status"),
    ("willing", "willing"),
    ("mode", "mode"),
    ("reason", "reason"),
    ("collectedBy", "collected_by"),
    ("remarks", "remarks"),
]
FIELD_COLUMNS = [c for _k, c in PAYLOAD_FIELDS]
COLLECTION_COLUMNS = FIELD_COLUMNS + ["updated_at", "seq"]

# Allowed answers of the form.
STATUS_VALUES = ["Studying", "Not Studying"]
WILLING_VALUES = ["Yes", "No"]
MODE_VALUES = ["Regular", "NIOS"]
REASON_VALUES = [
    "Marriage",
    "Migrated for Labour/Work",
    "Financial Problem",
    "Household / Domestic Responsibility",
    "Health / Medical Reason",
    "Admission Not Taken / TC Issue",
    "Not Interested",
    "Death",
    "Other",
]

# The post envelope with the payload's known keys. Any JSON value reads into a
# string field as its JSON text; a payload that is not an object fails the whole
# record, which then reads as null (malformed).
POST_SCHEMA = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("payload", T.StructType([T.StructField(k, T.StringType()) for k, _c in PAYLOAD_FIELDS])),
    ]
)


# What precedes a bare number: anything but quotes and number characters, or whole
# strings. Used to quote numbers that a JSON parser would write in another form.
_BARE_NUMBER = r"""\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""
_REWRITTEN_NUMBER = r":\s*-?[0-9]+[.eE]"


def _parsed(body: Column) -> Column:
    """The post envelope, or null unless the body is exactly one JSON object. Inside an
    array, text after the object makes the whole value malformed."""
    exact = F.when(body.rlike(_REWRITTEN_NUMBER), F.regexp_replace(body, _BARE_NUMBER, '$1"$2"')).otherwise(body)
    listed = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), T.ArrayType(POST_SCHEMA), {"allowSingleQuotes": "false"})
    return F.when((F.size(listed) == 1) & body.rlike(r"\}\s*$"), listed[0])


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse each post once with the fixed schema: adds ``_post`` (the parsed
    envelope) and ``parse_error`` ('malformed', 'action' or null).

    The envelope is the output of a one-row generator: filters on its fields then stay
    above it, where otherwise each of them would parse the post again."""
    df = posts.select("*", F.explode(F.array(_parsed(F.col("body")))).alias("_post"))
    err = F.when(F.col("_post.payload").isNull(), F.lit("malformed")).when(
        F.coalesce(F.col("_post.action"), F.lit("")) != "submit", F.lit("action")
    )
    return df.withColumn("parse_error", err)


def shape_fields(parsed: DataFrame) -> DataFrame:
    """Flat submission fields from a parsed payload: missing or null -> '';
    pen trimmed; willing kept only on 'Not Studying' rows."""
    fields = {col: F.coalesce(F.col(f"_post.payload.{key}"), F.lit("")) for key, col in PAYLOAD_FIELDS}
    fields["pen"] = strip_ws(fields["pen"])
    df = parsed.withColumns(fields)
    return df.withColumns(
        {
            "willing": F.when(F.col("current_status") == "Not Studying", F.col("willing")).otherwise(F.lit("")),
            "updated_at": F.col("received_at"),
            "seq": F.col("post_id"),
        }
    )


def shape_submissions(posts: DataFrame) -> DataFrame:
    """One row per distinct post that is a JSON object with action 'submit' and
    an object payload."""
    parsed = parse_posts(posts.dropDuplicates(["post_id"]))
    ok = parsed.where(F.col("parse_error").isNull())
    return shape_fields(ok).select("seq", *FIELD_COLUMNS, "updated_at")


def required_error() -> Column:
    return (
        F.when((F.col("district") == "") | (F.col("school") == "") | (F.col("student_name") == ""), F.lit(1))
        .when(F.col("current_status") == "", F.lit(2))
        .when(F.col("pen") == "", F.lit(3))
    )


def skip_error() -> Column:
    st, w = F.col("current_status"), F.col("willing")
    return (
        F.when(~st.isin(*STATUS_VALUES), F.lit("status"))
        .when((st == "Not Studying") & ~w.isin(*WILLING_VALUES), F.lit("willing"))
        .when((w == "Yes") & ~F.col("mode").isin(*MODE_VALUES), F.lit("mode"))
        .when((w == "No") & ~F.col("reason").isin(*REASON_VALUES), F.lit("reason"))
    )


def reject_reason() -> Column:
    """First reason a post is turned away, or null when it is accepted."""
    req, skip = required_error(), skip_error()
    return (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(req.isNotNull(), F.concat(F.lit("required_"), req.cast("string")))
        .when(skip.isNotNull(), F.concat(F.lit("skip_"), skip))
    )


def triage(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """Every post with its shaped fields and ``reject_reason``; one row per
    post_id when distinct is set.

    Copies delivered twice are identical, so jobs that only feed the
    latest-per-PEN merge pass distinct=False and skip a shuffle of all posts."""
    if distinct:
        posts = posts.dropDuplicates(["post_id"])
    return shape_fields(parse_posts(posts)).withColumn("reject_reason", reject_reason())


def accepted(posts: DataFrame, distinct: bool = True) -> DataFrame:
    return triage(posts, distinct).where(F.col("reject_reason").isNull()).select(*COLLECTION_COLUMNS)


def rejected(posts: DataFrame) -> DataFrame:
    """One row per turned-away post id; only the rejected posts are
    de-duplicated."""
    r = triage(posts, distinct=False).where(F.col("reject_reason").isNotNull())
    return r.select("post_id", "received_at", "reject_reason", "body").dropDuplicates(["post_id"])


def collection_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in FIELD_COLUMNS]
        + [T.StructField("updated_at", T.TimestampType()), T.StructField("seq", T.LongType())]
    )


def latest_per_pen(rows: DataFrame) -> DataFrame:
    """One row per PEN: the whole row with the greatest (updated_at, seq)."""
    row = F.struct(*[F.col(c) for c in COLLECTION_COLUMNS])
    order = F.struct(F.col("updated_at"), F.col("seq"))
    g = rows.groupBy("pen").agg(F.max_by(row, order).alias("_latest"))
    return g.select(*[F.col(f"_latest.{c}").alias(c) for c in COLLECTION_COLUMNS])


def upsert(collection: DataFrame | None, submissions: DataFrame) -> DataFrame:
    """Insert or replace whole rows by PEN; late rows lose to newer ones. Applying
    the same submissions twice gives the same table."""
    rows = submissions.select(*COLLECTION_COLUMNS)
    if collection is not None:
        rows = collection.select(*COLLECTION_COLUMNS).unionByName(rows)
    return latest_per_pen(rows)


def update_flags(submissions: DataFrame) -> DataFrame:
    """Per accepted submission: did an earlier accepted submission (by arrival)
    already hold its PEN? First arrival per PEN is a per-PEN aggregate joined
    back, so no PEN's posts meet in one window."""
    first = submissions.groupBy("pen").agg(F.min("seq").alias("_first_seq"))
    return submissions.join(first, "pen").select(
        "seq", "pen", (F.col("seq") > F.col("_first_seq")).alias("is_update")
    )


def rejects_by_reason(triaged: DataFrame) -> DataFrame:
    """Turned-away posts per reject reason and typed district ('' when the post
    could not be read)."""
    r = triaged.where(F.col("reject_reason").isNotNull()).select(
        "reject_reason", strip_ws(F.coalesce(F.col("district"), F.lit(""))).alias("district")
    )
    return r.groupBy("reject_reason", "district").agg(F.count(F.lit(1)).alias("posts"))


def daily_progress(accepted_rows: DataFrame) -> DataFrame:
    """Per UTC day of receipt: accepted submissions, students collected for the
    first time that day, and the running number of students collected.

    First collection per PEN is a per-PEN aggregate; the running total is a
    window over the (small) table of days."""
    def utc_day(time: Column) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))

    day = utc_day(F.col("updated_at"))
    subs = accepted_rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("submissions"))
    first = accepted_rows.groupBy("pen").agg(F.min("updated_at").alias("_first")).groupBy(
        utc_day(F.col("_first")).alias("day")
    ).agg(F.count(F.lit(1)).alias("new_students"))
    days = subs.join(first, "day", "full").select(
        "day",
        F.coalesce(F.col("submissions"), F.lit(0)).cast("long").alias("submissions"),
        F.coalesce(F.col("new_students"), F.lit(0)).cast("long").alias("new_students"),
    )
    running = F.sum("new_students").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("students_collected", running.cast("long"))


ANSWER_FIELDS = ["current_status", "willing", "mode", "reason"]


def answer_history(accepted_rows: DataFrame) -> DataFrame:
    """Per PEN, the periods in which one answer (status, willingness, mode and reason)
    held, in order of receipt. Submissions that repeat the current answer extend its
    period; an answer that comes back later starts a new one.

    Posts are dealt by PEN once; removing copies, comparing neighbours and summing up
    periods all use that layout."""
    posts = accepted_rows.select("pen", *ANSWER_FIELDS, "collected_by", "updated_at", "seq")
    posts = posts.repartition("pen").dropDuplicates(["pen", "seq"])
    in_order = Window.partitionBy("pen").orderBy("updated_at", "seq")
    answer = F.struct(*ANSWER_FIELDS)
    starts = (~answer.eqNullSafe(F.lag(answer).over(in_order))).cast("long")
    periods = posts.withColumn("_starts", starts).withColumn(
        "version", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    first = F.min_by(F.struct(*ANSWER_FIELDS, "collected_by", "updated_at"), F.struct("updated_at", "seq"))
    held = periods.groupBy("pen", "version").agg(first.alias("_first"), F.count(F.lit(1)).alias("submissions"))
    until = F.lead("_first.updated_at").over(Window.partitionBy("pen").orderBy("version"))
    return held.select(
        "pen",
        "version",
        *[F.col(f"_first.{c}") for c in ANSWER_FIELDS],
        F.col("_first.updated_at").alias("valid_from"),
        until.alias("valid_to"),
        "submissions",
        "_first.collected_by",
    )
