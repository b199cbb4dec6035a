"""Publishing jobs: stored labelled answers and bucket subsets, BI exports,
the template feed, the master raw and tracking layouts, the dashboard document,
the leaderboard download, sheet tabs, and the nightly chain over them all.

Every job replaces its earlier output (overwrite), so a rerun leaves no stale or
duplicate rows, and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import strip_ws
from tracewell.operators import classify as C
from tracewell.operators import labels as L
from tracewell.operators import standardize as S
from tracewell.operators.ordering import add_serial_by_key
from tracewell.operators.reasons import reason_for_bucket
from tracewell.plans import answers as A
from tracewell.plans import sheet as SH
from tracewell.sources import tables as T
from tracewell.sources.workbook import ANSWER_COLUMNS, ROLE_ORDER
from tracewell.workspace import current, cut_lineage, job_dir, publish, single_file, write_replace


def _rules(spark: SparkSession, root: str) -> RulePack:
    return RulePack.from_df(T.rule_patterns(spark, root))


# ---- classification outputs ----------------------------------------------------------------------


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every answer; store the labelled table (all input columns, a typed label as
    given_category), the five bucket subsets (one write, a folder per subset), the
    summary and the district pivot."""
    out = job_dir(spark, "classify_exports", root)
    survey = T.survey_responses(spark, root).withColumn("given_category", F.col("status_category"))
    labelled = C.classify(survey, _rules(spark, root), T.confirmed_phrases(spark, root))
    stored = spark.read.parquet(publish(labelled, f"{out}/classified"))
    members = C.split_buckets(stored, keep_all=True)
    publish(members, f"{out}/subsets", partition_by=["subset"])
    publish(A.report_summary_from(stored), f"{out}/report_summary")
    publish(A.district_pivot_from(stored), f"{out}/district_pivot")
    return stored


def classify_exports(spark: SparkSession, root: str) -> DataFrame:
    return stored_labels(spark, root).select("row_id", "source_file", "status_category", "willingness_category", "death_flag")


def _write_csv_and_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish a table in both formats and return it as stored."""
    stored = df.sparkSession.read.parquet(publish(df, f"{path}/parquet"))
    publish(stored, f"{path}/csv", fmt="csv", header="true", encoding="UTF-8", escape='"',
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return stored


def _export_fact(fact: DataFrame, out: str) -> DataFrame:
    """Write a BI fact table and its per-district rates, each as CSV (header, UTF-8) and
    Parquet. No address, phone, status or remark text is written."""
    stored = _write_csv_and_parquet(fact, f"{out}/fact")
    _write_csv_and_parquet(A.rates_from_fact(stored), f"{out}/district_rates")
    return stored.select(*fact.columns)


def bi_fact_export(spark: SparkSession, root: str, labelled: DataFrame | None = None) -> DataFrame:
    """The BI fact table of all answers. ``labelled``: answers that have their labels."""
    labelled = labelled if labelled is not None else A.labelled_if_missing(spark, root)
    fact = A.fact_from_labelled(labelled, _rules(spark, root), T.district_aliases(spark, root))
    return _export_fact(fact, job_dir(spark, "bi_fact_export", root))


def report_fact_export(spark: SparkSession, root: str) -> DataFrame:
    """The BI fact table of re-imported report workbooks. Labels in their sheets stand, with
    the template's values mapped back; a workbook without any is classified."""
    sheets = SH.concat_report_sheets(spark, root)
    key = ("workbook", "tab", "row_no")
    rows = sheets.select(*key, *[F.nullif(F.col(c), F.lit("")).alias(c) for c in sheets.columns if c not in key])
    willing = F.col("willingness_category")
    rows = rows.withColumns(
        {
            "death_flag": F.when(F.col("status_category") == L.DEATH_CASE, F.lit(L.DEATH_REPORTED)).otherwise(
                F.coalesce("death_flag", F.lit(""))
            ),
            "willingness_category": F.when(willing == "No", F.lit(L.UNWILLING)).when(willing == "Yes", F.lit(L.WILLING)).otherwise(willing),
        }
    )
    rules = _rules(spark, root)
    labelled = C.classify_if_missing(rows, rules, T.confirmed_phrases(spark, root), file_col="workbook")
    fact = A.fact_from_labelled(labelled, rules, T.district_aliases(spark, root), key)
    return _export_fact(fact, job_dir(spark, "report_fact_export", root))


def template_feed_export(spark: SparkSession, root: str, labelled: DataFrame | None = None) -> DataFrame:
    out = f"{job_dir(spark, 'template_feed', root)}/feed"
    labelled = labelled if labelled is not None else A.labelled(spark, root)
    feed = A.template_feed(labelled, _rules(spark, root), T.district_aliases(spark, root))
    return spark.read.parquet(publish(feed, out)).select(*A.TEMPLATE_COLUMNS)


# ---- master raw and tracking layouts -------------------------------------------------------------

MASTER_STATUS = {
    L.B_STUDYING: L.STUDYING,
    L.B_NOT_STUDYING: L.NOT_STUDYING,
    L.B_UNCLEAR: "Unclear",
    L.B_DECEASED: "Deceased",
}


def _label_map(mapping: dict[str, str]):
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def master_raw_of(rec: DataFrame, rules: RulePack) -> DataFrame:
    """21-column master raw rows from reconciled rows, numbered in order of
    workbook, tab role (studying, not studying, unclear), row_no and tab."""
    t = {c: strip_ws(F.col(c)) for c in ANSWER_COLUMNS}
    cat = S.standard_label(F.col("category"), rules, "category")
    gen = S.standard_label(F.col("gender"), rules, "gender")
    b = F.col("bucket")
    willing = (
        F.when(F.col("willingness") == L.UNWILLING, F.lit("No"))
        .when(b == L.B_NOT_STUDYING, F.lit("Yes"))
        .when(b == L.B_UNCLEAR, F.lit("Not Asked"))
        .otherwise(F.lit("Not Applicable"))
    )
    df = rec.withColumn("_role_order", F.try_element_at(_label_map({k: str(v) for k, v in ROLE_ORDER.items()}), F.col("role")).cast("int"))
    df = df.select(
        "workbook",
        "_role_order",
        "tab",
        "row_no",
        t["district_name"].alias("district"),
        t["block_name"].alias("block"),
        t["student_name"].alias("student_name"),
        t["father_name"].alias("father_name"),
        F.when(gen == S.UNSPECIFIED, t["gender"]).otherwise(gen).alias("gender"),
        F.when(cat == S.UNSPECIFIED, t["category"]).otherwise(cat).alias("category"),
        t["class_name"].alias("class_name"),
        t["dropout_year"].alias("dropout_year"),
        t["address"].alias("address"),
        t["mobile_no"].alias("mobile_no"),
        t["current_status"].alias("current_status"),
        F.try_element_at(_label_map(MASTER_STATUS), b).alias("status_category"),
        reason_for_bucket(rules, "dashboard", b, F.col("current_status"), F.col("remark")).alias("reason_category"),
        t["remark"].alias("remark_verbatim"),
        willing.alias("willing_to_resume"),
        *[F.lit("").alias(c) for c in A.TEMPLATE_COLUMNS[-5:]],
    )
    numbered = add_serial_by_key(df, ["workbook", "_role_order", "row_no", "tab"], ["workbook", "tab", "row_no"])
    return numbered.select(*A.TEMPLATE_COLUMNS)


def master_raw_path(spark: SparkSession, root: str) -> str:
    return f"{job_dir(spark, 'master_raw', root)}/master_raw"


def master_raw_publish(spark: SparkSession, root: str) -> DataFrame:
    out = master_raw_path(spark, root)
    return spark.read.parquet(publish(master_raw_of(SH.reconciled(spark, root), _rules(spark, root)), out)).select(*A.TEMPLATE_COLUMNS)


TRACKING_COLUMNS = [
    "sr_no", "student_id", "district", "block", "village", "student_name", "guardian_name", "gender", "category",
    "cwsn", "last_school", "udise", "last_class", "dropout_year", "address", "mobile", "alt_mobile",
    "current_status", "dropout_reason", "current_school", "study_mode", "current_class", "current_activity",
    "current_location", "call_attempts", "last_attempt_date", "last_attempt_result", "verified_by",
    "verification_date", "follow_up", "remarks", "status_category", "nios_interest",
]

# Recodes from the master raw values to the tracking form's dropdown values.
TRACKING_GENDER = {"Male": "MALE", "Female": "FEMALE", "Transgender": "OTHER"}
TRACKING_CATEGORY = {"SC": "SC", "ST": "ST", "OBC": "OBC", "General": "GENERAL", "Minority": "MINORITY"}
TRACKING_STATUS = {
    L.STUDYING: "Studying",
    L.NOT_STUDYING: "Not Studying",
    "Unclear": "Unclear",
    "Deceased": "Deceased",
}
TRACKING_REASON = {
    "Financial Problem": "Financial constraints",
    "Migrated for Labour/Work": "Migration",
    "Marriage": "Marriage",
    "Household / Domestic Responsibility": "Domestic / Household work",
    "Health / Medical Reason": "Illness / Disability",
    "Death (Student/Family Member)": "Death in family",
    "Admission Not Taken / TC Issue": "Other",
    "Other": "Other",
}
TRACKING_ACTIVITY = {
    "Migrated for Labour/Work": "Migrated for work",
    "Household / Domestic Responsibility": "Household work",
    "Marriage": "Married",
}


def tracking_of(master_raw: DataFrame) -> DataFrame:
    def recode(col: str, mapping: dict[str, str]):
        return F.coalesce(F.try_element_at(_label_map(mapping), strip_ws(F.coalesce(F.col(col), F.lit("")))), F.lit(""))

    status = recode("status_category", TRACKING_STATUS)
    reason = strip_ws(F.coalesce(F.col("reason_category"), F.lit("")))
    copied = {
        "district": "district",
        "block": "block",
        "student_name": "student_name",
        "guardian_name": "father_name",
        "last_class": "class_name",
        "dropout_year": "dropout_year",
        "address": "address",
        "mobile": "mobile_no",
        "remarks": "remark_verbatim",
        "verified_by": "collected_by",
        "verification_date": "collection_date",
        "nios_interest": "nios_interest",
    }
    computed = {
        "sr_no": F.col("sr_no"),
        "gender": recode("gender", TRACKING_GENDER),
        "category": recode("category", TRACKING_CATEGORY),
        "current_status": status,
        "dropout_reason": recode("reason_category", TRACKING_REASON),
        "current_activity": F.when(
            status == "Not Studying", F.coalesce(F.try_element_at(_label_map(TRACKING_ACTIVITY), reason), F.lit(""))
        ).otherwise(F.lit("")),
        "status_category": strip_ws(F.coalesce(F.col("status_category"), F.lit(""))),
    }
    cols = []
    for c in TRACKING_COLUMNS:
        if c in computed:
            cols.append(computed[c].alias(c))
        elif c in copied:
            cols.append(F.coalesce(F.col(copied[c]), F.lit("")).alias(c))
        else:
            cols.append(F.lit("").alias(c))
    return master_raw.select(*cols)


def tracking_template(spark: SparkSession, root: str) -> DataFrame:
    """Recode the stored master raw table (hand edits included) into the
    tracking layout; the master raw table is published first if absent."""
    src = master_raw_path(spark, root)
    if current(spark, src) is None:
        master_raw_publish(spark, root)
    out = f"{job_dir(spark, 'tracking', root)}/tracking"
    return spark.read.parquet(publish(tracking_of(spark.read.parquet(current(spark, src))), out)).select(*TRACKING_COLUMNS)


# ---- dashboard document --------------------------------------------------------------------------


def _counts_struct(prefix: str = ""):
    return F.struct(*[F.col(c).cast("long").alias(c) for c in ["studying", "not_studying", "unclear", "deceased"]])


def document_of(rec: DataFrame, rules: RulePack, aliases: DataFrame, generated_at=None) -> DataFrame:
    """One-row dashboard document. Each part is a small aggregate (one row, or
    one row per district or group), gathered into arrays and maps."""
    ts = F.lit(generated_at).cast("timestamp") if generated_at is not None else F.current_timestamp()
    summary = SH.summary_of(rec).select(F.struct("*").alias("summary"))
    willingness = SH.willingness_of(rec).select(
        F.struct(*[F.col(c).cast("long").alias(c) for c in ["willing", "unwilling", "unclear"]]).alias("willingness")
    )
    bd = SH.breakdown_of(rec, aliases)
    district_fields = ["district_name", "total", "studying", "not_studying", "unclear", "deceased", "unclear_pct",
                       "verification_rate_pct"]
    districts = bd.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("unclear_pct")).alias("_k1"), F.col("district_name").alias("_k2"),
                                    F.struct(*district_fields).alias("d")))
        ).alias("_sorted")
    ).select(F.transform("_sorted", lambda s: s["d"]).alias("districts"))
    ct = SH.crosstab_of(rec, rules)
    maps = ct.groupBy().agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when(F.col("dimension") == dim, F.struct(F.col("group"), _counts_struct())))
            ).alias(f"{dim}_breakdown")
            for dim in ["gender", "category", "class"]
        ]
    )
    reasons = SH.reason_breakdown_of(rec, rules).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("sort_order", "label", "count"))),
            lambda s: F.struct(s["label"].alias("label"), s["count"].alias("count")),
        ).alias("reason_breakdown")
    )
    doc = summary.crossJoin(willingness).crossJoin(districts).crossJoin(maps).crossJoin(reasons)
    return doc.select(
        ts.alias("generated_at"),
        "summary",
        "willingness",
        "districts",
        "gender_breakdown",
        "category_breakdown",
        "class_breakdown",
        "reason_breakdown",
    )


def dashboard_document(spark: SparkSession, root: str, generated_at: datetime | None = None) -> DataFrame:
    """Write the dashboard as one JSON object and return it. Row-level records
    are published separately by redact_records."""
    rec = SH.reconciled(spark, root)
    doc = document_of(rec, _rules(spark, root), T.district_aliases(spark, root), generated_at)
    out = job_dir(spark, "dashboard", root)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    written = publish(doc.coalesce(1), f"{out}/document", fmt="json", timestampFormat=micros)
    return spark.read.schema(doc.schema).option("timestampFormat", micros).json(written)


# ---- leaderboard download ------------------------------------------------------------------------

LEADERBOARD_HEADERS = [
    ("district_name", "District Name"),
    ("total", "Total Surveyed"),
    ("studying", "Known Studying"),
    ("not_studying", "Known Not Studying"),
    ("unclear", "Unclear / Pending"),
    ("deceased", "Deceased"),
    ("verification_rate_pct", "Verification Rate (%)"),
]


def leaderboard_export(spark: SparkSession, root: str, search: str = "", sort: str = "unclear_pct",
                       as_of: date | None = None) -> DataFrame:
    """Write the leaderboard as one CSV file, every field quoted, named with the
    date; return the written rows. One row per district, so one file is small."""
    as_of = as_of or date.today()
    board = cut_lineage(SH.district_leaderboard(spark, root, search, sort))
    numeric = ["total", "studying", "not_studying", "unclear", "deceased", "verification_rate_pct"]
    board = board.fillna(0, subset=numeric).select(
        "rank", "district_name", *numeric
    )
    out = job_dir(spark, "leaderboard", root)
    folder = f"{out}/_writing"
    csv_rows = board.orderBy("rank").select(*[F.col(c).alias(h) for c, h in LEADERBOARD_HEADERS])
    write_replace(csv_rows.coalesce(1), folder, fmt="csv", header="true", quoteAll="true", escape='"',
                  encoding="UTF-8")
    name = f"district_verification_leaderboard_{as_of.isoformat()}.csv"
    single_file(spark, folder, f"{out}/{name}", ".csv")
    return board


# ---- sheet tabs ----------------------------------------------------------------------------------


def _publish_tabs(spark: SparkSession, out: str, tabs: dict[str, DataFrame]) -> DataFrame:
    """Replace each tab's table and return a manifest (tab, rows) read back from
    what was written."""
    manifest = None
    for name, df in tabs.items():
        part = spark.read.parquet(publish(df, f"{out}/{name}")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("tab"), "rows"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def dashboard_tabs(rec: DataFrame, rules: RulePack, aliases: DataFrame) -> dict[str, DataFrame]:
    bd = SH.breakdown_of(rec, aliases)
    kpi = SH.summary_of(rec).crossJoin(SH.reporting_of(bd))
    return {
        "kpi": kpi,
        "districts": SH.leaderboard_of(bd),
        "willingness": SH.willingness_of(rec),
        "crosstabs": SH.crosstab_of(rec, rules),
        "reasons": SH.reason_breakdown_of(rec, rules),
        "top_bottom": SH.top_bottom_of(bd),
    }


def officer_tabs(rec: DataFrame, rules: RulePack, aliases: DataFrame, master: DataFrame) -> dict[str, DataFrame]:
    bd = SH.breakdown_of(rec, aliases)
    return {
        "district_breakup": SH.coverage_of(bd, master),
        "status_breakup": SH.breakup_of(rec, rules),
        "class_analysis": SH.class_analysis_of(rec),
        "reason_analysis": SH.reason_analysis_of(rec, rules),
    }


def dashboard_sheet_publish(spark: SparkSession, root: str) -> DataFrame:
    rec = SH.reconciled(spark, root)
    tabs = dashboard_tabs(rec, _rules(spark, root), T.district_aliases(spark, root))
    return _publish_tabs(spark, f"{job_dir(spark, 'dashboard_sheet', root)}", tabs)


def district_reason_sheets(spark: SparkSession, root: str) -> DataFrame:
    rec = SH.reconciled(spark, root)
    tabs = officer_tabs(rec, _rules(spark, root), T.district_aliases(spark, root), T.district_master(spark, root))
    return _publish_tabs(spark, f"{job_dir(spark, 'officer_sheets', root)}", tabs)


def nightly_refresh(spark: SparkSession, root: str, generated_at: datetime | None = None) -> DataFrame:
    """The whole chain: classify exports, BI fact and rates, template feed,
    reconcile the sheet once, then every dashboard and officer table, master raw
    and tracking from the stored reconciled table. Returns a manifest of
    (step, table, rows) over what was written."""
    rules = _rules(spark, root)
    aliases = T.district_aliases(spark, root)
    steps: list[DataFrame] = []

    def count(step: str, table: str, df: DataFrame) -> None:
        steps.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), F.lit(table).alias("table"), "rows"))

    labelled = stored_labels(spark, root)
    count("classify", "classified", labelled)
    count("bi_export", "fact", bi_fact_export(spark, root, C.prefer_given(labelled)))
    count("template", "feed", template_feed_export(spark, root, labelled))
    rec = SH.reconciled(spark, root)
    count("reconcile", "reconciled", rec)
    out = job_dir(spark, "nightly", root)
    doc = document_of(rec, rules, aliases, generated_at)
    count("dashboard", "document", spark.read.json(publish(doc.coalesce(1), f"{out}/dashboard_document", fmt="json")))
    count("dashboard", "records", spark.read.parquet(publish(SH.redact(rec), f"{out}/records")))
    dash = _publish_tabs(spark, f"{out}/dashboard_sheet", dashboard_tabs(rec, rules, aliases))
    off = _publish_tabs(spark, f"{out}/officer_sheets", officer_tabs(rec, rules, aliases, T.district_master(spark, root)))
    master_raw = spark.read.parquet(publish(master_raw_of(rec, rules), master_raw_path(spark, root)))
    count("master_raw", "master_raw", master_raw)
    tracking = publish(tracking_of(master_raw), f"{job_dir(spark, 'tracking', root)}/tracking")
    count("tracking", "tracking", spark.read.parquet(tracking))
    manifest = steps[0]
    for s in steps[1:]:
        manifest = manifest.unionByName(s)
    tabs = dash.select(F.lit("dashboard_sheet").alias("step"), F.col("tab").alias("table"), "rows").unionByName(
        off.select(F.lit("officer_sheets").alias("step"), F.col("tab").alias("table"), "rows")
    )
    return manifest.unionByName(tabs)
