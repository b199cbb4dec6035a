"""Target-student roster: lookups, progress against collected statuses.

Roster keys (district, udise, school, pen) are compared trimmed. Blank PENs
never match a collected status; they are kept out of the PEN join entirely, so
a roster with many blank PENs does not pile them into one join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.functions.rounding import pct_half_up
from tracewell.functions.text import strip_ws
from tracewell.operators.ordering import add_serial, add_serial_within
from tracewell.sources.tables import ROSTER_COLUMNS

NOT_RECORDED = "Not recorded"
STATUS_FIELDS = ["current_status", "willing", "mode", "reason"]
KEY_FIELDS = ["district", "udise", "school", "pen"]


def trim_keys(roster: DataFrame) -> DataFrame:
    """district, udise, school and pen trimmed, null as ''; other values kept exactly."""
    return roster.withColumns({c: strip_ws(F.coalesce(F.col(c), F.lit(""))) for c in KEY_FIELDS})


def trim_all(roster: DataFrame) -> DataFrame:
    return roster.withColumns({c: strip_ws(F.coalesce(F.col(c), F.lit(""))) for c in ROSTER_COLUMNS})


def badge() -> Column:
    return (
        F.when(F.col("reason") == "Death", F.lit("Death"))
        .when(F.col("current_status") != "", F.col("current_status"))
        .otherwise(F.lit(NOT_RECORDED))
    )


def with_status(roster: DataFrame, collection: DataFrame) -> DataFrame:
    """Every roster row with the status fields of its PEN's collection row
    ('' when none) and the display badge."""
    r = roster.withColumn("pen", strip_ws(F.coalesce(F.col("pen"), F.lit(""))))
    status = collection.select("pen", *STATUS_FIELDS)
    keyed = r.where(F.col("pen") != "").join(status, "pen", "left")
    blank = r.where(F.col("pen") == "").withColumns({c: F.lit(None).cast("string") for c in STATUS_FIELDS})
    out = keyed.unionByName(blank.select(*keyed.columns))
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in STATUS_FIELDS})
    return out.withColumn("badge", badge())


def filter_roster(roster: DataFrame, district: str, school: str = "") -> DataFrame:
    # A raw value that trims to the district contains it: this pre-filter is
    # pushed into the Parquet scan, the exact test runs on the trimmed value.
    r = trim_all(roster.where(F.col("district").contains(district))).where(F.col("district") == district)
    if school:
        r = r.where((F.col("udise") == school) | (F.col("school") == school))
    return add_serial(r, [F.collate(F.col("student_name"), "UNICODE"), F.col("row_id")], out="position")


def with_position(roster: DataFrame) -> DataFrame:
    """Trimmed roster rows with their position, from 0, in row_id order."""
    return add_serial(trim_all(roster), ["row_id"], out="position", start=0)


def school_directory(roster: DataFrame) -> DataFrame:
    r = trim_all(roster).where(F.col("school") != "")
    schools = r.groupBy("district", "udise", "school").agg(F.min_by("block", "row_id").alias("block"))
    order = [F.collate(F.col("school"), "UNICODE"), F.col("udise"), F.col("school")]
    return add_serial_within(schools, ["district"], order, out="position")


def roster_counts(roster: DataFrame) -> DataFrame:
    r = trim_all(roster)
    g = r.rollup("district", "udise").agg(F.count(F.lit(1)).alias("students"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, F.lit("school")).when(F.col("_gid") == 1, F.lit("district")).otherwise(
        F.lit("all")
    )
    parts = g.select(level.alias("level"), "district", "udise", "students").where("level <> 'all'")
    none = F.lit(None).cast("string")
    # The total has a row for an empty roster too.
    total = r.agg(F.count(F.lit(1)).alias("students")).select(
        F.lit("all").alias("level"), none.alias("district"), none.alias("udise"), "students"
    )
    return total.unionByName(parts)


def form_schools(roster: DataFrame) -> DataFrame:
    """Each district's schools as the collection form offers them: one entry per school
    code, or per name where there is no code, under the spelling of its first row."""
    r = trim_all(roster).where(F.col("school") != "")
    r = r.withColumn("value", F.when(F.col("udise") != "", F.col("udise")).otherwise(F.col("school")))
    first = F.min(F.struct("row_id", "udise", "school", "block")).alias("first")
    entries = r.groupBy("district", "value").agg(first).select("district", "value", "first.*")
    return add_serial_within(entries, ["district"], [F.collate(F.col("school"), "UNICODE"), F.col("row_id")], out="position")


def duplicate_pens(roster: DataFrame) -> DataFrame:
    r = trim_all(roster).where(F.col("pen") != "")
    g = r.groupBy("pen").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        F.sort_array(F.collect_set("district")).alias("districts"),
    )
    return g.where(F.col("rows") > 1)


def roster_changes(old: DataFrame, new: DataFrame, collected: DataFrame) -> DataFrame:
    """PENs that a new list adds, drops or changes, the columns in which they differ, and
    whether the student has a field answer. A PEN's rows are compared as sets of trimmed
    values, so order and repeats don't matter; blank PENs are left out."""
    columns = sorted(c for c in ROSTER_COLUMNS if c != "pen")

    def values(roster: DataFrame, side: str) -> DataFrame:
        rows = trim_all(roster).where(F.col("pen") != "")
        return rows.groupBy("pen").agg(F.struct(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).alias(side))

    both = values(old, "old").join(values(new, "new"), "pen", "full")
    differ = F.array_compact(F.array(*[F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").when(F.size("changed_columns") > 0, "changed")
    found = both.select("pen", "old", "new", differ.alias("changed_columns")).select("pen", change.alias("change"), "changed_columns")
    answered = collected.select("pen", F.lit(True).alias("answered"))
    return found.where("change is not null").join(answered, "pen", "left").select(
        "pen", "change", "changed_columns", F.coalesce("answered", F.lit(False)).alias("field_answer"))


def school_progress(roster_status: DataFrame) -> DataFrame:
    b = F.col("badge")
    g = roster_status.groupBy("district", "udise").agg(
        F.min_by("school", "row_id").alias("school"),
        F.count(F.lit(1)).alias("target"),
        F.count_if(b != NOT_RECORDED).alias("collected"),
        F.count_if(b == "Studying").alias("studying"),
        F.count_if(b == "Not Studying").alias("not_studying"),
        F.count_if(b == "Death").alias("deceased"),
    )
    return g.select(
        "district",
        "udise",
        "school",
        "target",
        "collected",
        (F.col("target") - F.col("collected")).alias("not_recorded"),
        "studying",
        "not_studying",
        "deceased",
        pct_half_up(F.col("collected"), F.col("target")).alias("collected_pct"),
    )


def district_progress(roster_status: DataFrame) -> DataFrame:
    g = roster_status.groupBy("district").agg(
        F.count(F.lit(1)).alias("target"), F.count_if(F.col("badge") != NOT_RECORDED).alias("collected")
    )
    return g.withColumn("collected_pct", pct_half_up(F.col("collected"), F.col("target")))


def summary(collection: DataFrame, roster: DataFrame) -> DataFrame:
    c = collection.select(*[strip_ws(F.col(x)).alias(x) for x in ["current_status", "reason", "willing", "mode"]])
    st, rs = F.col("current_status"), F.col("reason")
    living_ns = (st == "Not Studying") & (rs != "Death")
    agg = c.agg(
        F.count(F.lit(1)).alias("collected"),
        F.count_if(st == "Studying").alias("studying"),
        F.count_if(living_ns).alias("not_studying"),
        F.count_if((st == "Not Studying") & (rs == "Death")).alias("deceased"),
        F.count_if(living_ns & (F.col("willing") == "Yes")).alias("willing"),
        F.count_if(living_ns & (F.col("willing") == "No")).alias("unwilling"),
        F.count_if(living_ns & (F.col("mode") == "Regular")).alias("mode_regular"),
        F.count_if(living_ns & (F.col("mode") == "NIOS")).alias("mode_nios"),
    )
    target = roster.agg(F.count(F.lit(1)).alias("target_total"))
    j = target.crossJoin(agg)
    return j.select(
        "target_total",
        "collected",
        "studying",
        "not_studying",
        "deceased",
        "willing",
        "unwilling",
        "mode_regular",
        "mode_nios",
        pct_half_up(F.col("collected"), F.col("target_total")).alias("collected_pct"),
        pct_half_up(F.col("studying"), F.col("collected")).alias("studying_pct"),
        pct_half_up(F.col("not_studying"), F.col("collected")).alias("not_studying_pct"),
    )


def by_district(collection: DataFrame) -> DataFrame:
    d = strip_ws(F.col("district"))
    st = strip_ws(F.col("current_status"))
    rs = strip_ws(F.col("reason"))
    df = collection.select(F.when(d == "", F.lit("Unknown")).otherwise(d).alias("district"), st.alias("st"), rs.alias("rs"))
    return df.groupBy("district").agg(
        F.count(F.lit(1)).alias("collected"),
        F.count_if(F.col("st") == "Studying").alias("studying"),
        F.count_if((F.col("st") == "Not Studying") & (F.col("rs") != "Death")).alias("not_studying"),
        F.count_if((F.col("st") == "Not Studying") & (F.col("rs") == "Death")).alias("deceased"),
    )


def reasons(collection: DataFrame) -> DataFrame:
    df = collection.select(strip_ws(F.col("current_status")).alias("st"), strip_ws(F.col("reason")).alias("reason"))
    return df.where((F.col("st") == "Not Studying") & (F.col("reason") != "")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("students")
    )
