"""Jobs over the shared sheet's bucket tabs: reading the grid, reconciling the
overlapping tabs, and every dashboard and officer report built on the
reconciled table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewell.functions.rounding import pct_exact
from tracewell.functions.rules import RulePack
from tracewell.functions.text import strip_ws
from tracewell.operators import labels as L
from tracewell.operators import reconcile as RC
from tracewell.operators import standardize as S
from tracewell.operators.ordering import add_serial
from tracewell.operators.reasons import reason_for_bucket
from tracewell.operators.reports import bucket_counts
from tracewell.sources import tables as T
from tracewell.sources import workbook as WB
from tracewell.workspace import current, cut_lineage, input_version, job_dir, publish


def _rules(spark: SparkSession, root: str) -> RulePack:
    return RulePack.from_df(T.rule_patterns(spark, root))


def records(spark: SparkSession, root: str, with_labels: bool = False) -> DataFrame:
    return WB.workbook_rows(T.tab_cells(spark, root), with_labels=with_labels)


def reconciled(spark: SparkSession, root: str) -> DataFrame:
    """One row per answer with all answer columns. The sheet is reconciled once and stored
    with the counts per workbook and the unmatched death entries; as long as the sheet and
    the rules stay the same, every report reads the stored table."""
    inputs = [T.table_path(root, name) for name in ("tab_cells", "rule_patterns")]
    out = f"{job_dir(spark, 'reconciled', root)}/input={input_version(spark, *inputs)}"
    if current(spark, f"{out}/counts") is None:  # written last
        recs = cut_lineage(records(spark, root))
        rec = spark.read.parquet(publish(RC.reconcile(recs, _rules(spark, root)), f"{out}/reconciled"))
        unmatched = publish(RC.unmatched_deaths(RC.with_match_key(recs)), f"{out}/unmatched_deaths")
        publish(counts_of(recs, rec, spark.read.parquet(unmatched)), f"{out}/counts")
    return spark.read.parquet(current(spark, f"{out}/reconciled"))


# ---- grid and overlay ----------------------------------------------------------------------------


def detect_header(spark: SparkSession, root: str) -> DataFrame:
    return WB.detect_header(T.tab_cells(spark, root))


def workbook_rows(spark: SparkSession, root: str) -> DataFrame:
    return records(spark, root)


def union_tabs(spark: SparkSession, root: str) -> DataFrame:
    return RC.union_tabs(records(spark, root))


def concat_report_sheets(spark: SparkSession, root: str, include_subsets: bool = False) -> DataFrame:
    df = records(spark, root, with_labels=True)
    roles = WB.PARTITION_ROLES + (["unwilling", "death"] if include_subsets else [])
    return df.where(F.col("role").isin(*roles)).drop("role")


def audit_studying(spark: SparkSession, root: str) -> DataFrame:
    rules = _rules(spark, root)
    df = RC.audit_text(records(spark, root).where(F.col("role") == "studying"))
    return df.select("workbook", "tab", "row_no", RC.demoted_expr(rules).alias("demoted"))


def audit_unclear(spark: SparkSession, root: str) -> DataFrame:
    df = RC.audit_text(records(spark, root).where(F.col("role") == "unclear"))
    return df.select("workbook", "tab", "row_no", RC.promoted_expr().alias("promoted"))


def overlay_deaths(spark: SparkSession, root: str) -> DataFrame:
    o = RC.overlay(RC.with_match_key(records(spark, root)))
    return o.select("workbook", "tab", "row_no", (F.col("rn") <= F.col("D")).alias("deceased"))


def overlay_unwilling(spark: SparkSession, root: str) -> DataFrame:
    o = RC.overlay(RC.with_match_key(records(spark, root))).where(F.col("role") == "not_studying")
    rn, d, u = F.col("rn"), F.col("D"), F.col("U")
    return o.select("workbook", "tab", "row_no", ((rn > d) & (rn <= d + u)).alias("unwilling"))


def unmatched_deaths(spark: SparkSession, root: str) -> DataFrame:
    return RC.unmatched_deaths(RC.with_match_key(records(spark, root)))


def reconcile_sheet(spark: SparkSession, root: str) -> DataFrame:
    return reconciled(spark, root).select("workbook", "tab", "row_no", "bucket", "willingness")


def reason_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return reason_mismatches(reconciled(spark, root), _rules(spark, root))


def reason_mismatches(rec: DataFrame, rules: RulePack) -> DataFrame:
    """Rows for which the dashboard's and the officers' reasons disagree. The dashboard
    merges wrong and switched-off numbers on purpose; that is no disagreement."""
    both = with_reason(with_reason(rec, rules, "dashboard", "dashboard_reason"), rules, "detailed", "detailed_reason")
    dashboard, detailed = F.col("dashboard_reason"), F.col("detailed_reason")
    merged = (dashboard == "Wrong Number / Switched Off") & detailed.isin("Wrong / Invalid Number", "Switched Off / Not Reachable")
    agree = dashboard.eqNullSafe(detailed) | F.coalesce(merged, F.lit(False))
    return both.where(~agree).select("workbook", "tab", "row_no", "bucket", "current_status", "remark", "dashboard_reason", "detailed_reason")


def counts_of(recs: DataFrame, rec: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per workbook with at least one record (any tab): rows read, audits
    applied, overlay marks and unmatched death entries."""
    workbooks = recs.select("workbook").distinct()
    per_wb = rec.groupBy("workbook").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("demoted")).alias("demoted"),
        F.count_if(F.col("promoted")).alias("promoted"),
        F.count_if(F.col("bucket") == L.B_DECEASED).alias("deceased"),
        F.count_if(F.col("willingness") == L.UNWILLING).alias("unwilling"),
    )
    um = unmatched.groupBy("workbook").agg(F.sum("unmatched").cast("long").alias("unmatched_deaths"))
    out = workbooks.join(per_wb, "workbook", "left").join(um, "workbook", "left")
    counts = ["input_rows", "demoted", "promoted", "deceased", "unwilling", "unmatched_deaths"]
    return out.select("workbook", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    recs = records(spark, root)
    rec = RC.reconcile(recs, _rules(spark, root))
    return counts_of(recs, rec, RC.unmatched_deaths(RC.with_match_key(recs)))


# ---- reasons and row-level layouts ---------------------------------------------------------------


def with_reason(rec: DataFrame, rules: RulePack, profile: str, out: str = "reason") -> DataFrame:
    return rec.withColumn(
        out, reason_for_bucket(rules, profile, F.col("bucket"), F.col("current_status"), F.col("remark"))
    )


def reason_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return with_reason(reconciled(spark, root), _rules(spark, root), "dashboard").select(
        "workbook", "tab", "row_no", "reason"
    )


def reason_detailed(spark: SparkSession, root: str) -> DataFrame:
    return with_reason(reconciled(spark, root), _rules(spark, root), "detailed").select(
        "workbook", "tab", "row_no", "reason"
    )


RECORD_FIELDS = [
    ("district", "district_name"),
    ("block", "block_name"),
    ("student_name", "student_name"),
    ("father_name", "father_name"),
    ("gender", "gender"),
    ("category", "category"),
    ("class", "class_name"),
    ("dropout_year", "dropout_year"),
    ("current_status", "current_status"),
    ("remark", "remark"),
]


def redact(rec: DataFrame, public: bool = False) -> DataFrame:
    """Searchable records without address or phone; nothing in public mode."""
    out = rec.select(
        "workbook",
        "tab",
        "row_no",
        *[strip_ws(F.col(src)).alias(dst) for dst, src in RECORD_FIELDS],
        F.col("bucket").alias("status"),
        "willingness",
    )
    return out.where(F.lit(False)) if public else out


def redact_records(spark: SparkSession, root: str, public: bool = False) -> DataFrame:
    return redact(reconciled(spark, root), public)


# ---- reports over the reconciled table -----------------------------------------------------------


def summary_of(rec: DataFrame) -> DataFrame:
    c = bucket_counts(rec, [])
    t = F.col("total")
    return c.select(
        "total",
        "studying",
        "not_studying",
        "unclear",
        "deceased",
        pct_exact(F.col("studying"), t).alias("studying_pct"),
        pct_exact(F.col("not_studying"), t).alias("not_studying_pct"),
        pct_exact(F.col("unclear"), t).alias("unclear_pct"),
        pct_exact(F.col("deceased"), t).alias("deceased_pct"),
    )


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary_of(reconciled(spark, root))


def breakdown_of(rec: DataFrame, aliases: DataFrame) -> DataFrame:
    df = S.canonical_districts(rec, aliases, source="district_name", out="_district")
    c = bucket_counts(df, ["_district"])
    return c.select(
        F.col("_district").alias("district_name"),
        "total",
        "studying",
        "not_studying",
        "unclear",
        "deceased",
        pct_exact(F.col("unclear"), F.col("total")).alias("unclear_pct"),
        pct_exact(F.col("studying") + F.col("not_studying"), F.col("total")).alias("verification_rate_pct"),
    )


def district_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return breakdown_of(reconciled(spark, root), T.district_aliases(spark, root))


def coverage_of(breakdown: DataFrame, master: DataFrame) -> DataFrame:
    names = master.select(F.col("district").alias("district_name")).unionByName(
        breakdown.select("district_name")
    ).distinct()
    j = names.join(breakdown, "district_name", "left")
    counts = ["total", "studying", "not_studying", "unclear", "deceased"]
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts})
    # Misspelt names pass through, so the district list grows with the data:
    # the serial comes from the range-partitioned numbering, not one window.
    j = add_serial(j, ["district_name"], out="serial")
    t = F.col("total")
    return j.select(
        "serial",
        "district_name",
        *counts,
        pct_exact(F.col("studying"), t).alias("pct_studying"),
        pct_exact(F.col("not_studying"), t).alias("pct_not_studying"),
        pct_exact(F.col("unclear"), t).alias("pct_unclear"),
        F.when(t > 0, F.lit("Y")).otherwise(F.lit("N")).alias("data_received"),
    )


def district_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage_of(district_breakdown(spark, root), T.district_master(spark, root))


def reporting_of(breakdown: DataFrame, target: int = 75) -> DataFrame:
    r = breakdown.agg(F.count(F.lit(1)).alias("reporting"))
    t = F.lit(int(target))
    return r.select(
        F.col("reporting").cast("long"),
        t.cast("long").alias("target"),
        F.when(t != 0, F.floor(F.col("reporting") / t * 100.0 + 0.5)).otherwise(F.lit(0)).cast("long").alias(
            "coverage_pct"
        ),
        F.concat(F.col("reporting").cast("string"), F.lit("/"), t.cast("string")).alias("label"),
    )


def districts_reporting(spark: SparkSession, root: str, target: int = 75) -> DataFrame:
    return reporting_of(district_breakdown(spark, root), target)


def willingness_of(rec: DataFrame) -> DataFrame:
    return rec.agg(
        F.count_if(F.col("willingness") == L.WILLING_SHEET).alias("willing"),
        F.count_if(F.col("willingness") == L.UNWILLING).alias("unwilling"),
        F.count_if(F.col("bucket") == L.B_UNCLEAR).alias("unclear"),
    )


def willingness_split(spark: SparkSession, root: str) -> DataFrame:
    return willingness_of(reconciled(spark, root))


def with_dimensions(rec: DataFrame, rules: RulePack) -> DataFrame:
    return rec.withColumns(
        {
            "_gender": S.standard_label("gender", rules, "gender"),
            "_category": S.standard_label("category", rules, "category"),
            "_class": S.class_number("class_name"),
        }
    )


def crosstab_of(rec: DataFrame, rules: RulePack) -> DataFrame:
    """(dimension, group) x bucket over observed groups; one pass over the rows,
    each row exploded into its three dimension groups."""
    df = with_dimensions(rec, rules)
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("_gender").alias("group")),
        F.struct(F.lit("category").alias("dimension"), F.col("_category").alias("group")),
        F.struct(F.lit("class").alias("dimension"), F.col("_class").cast("string").alias("group")),
    )
    x = df.select("bucket", F.inline(dims)).where(
        F.col("group").isNotNull() & (F.col("group") != S.UNSPECIFIED)
    )
    return bucket_counts(x, ["dimension", "group"], total=False)


def status_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_of(reconciled(spark, root), _rules(spark, root))


GENDER_DOMAIN = ["Male", "Female", "Transgender"]
CATEGORY_DOMAIN = ["SC", "ST", "OBC", "General", "Minority"]


def _domain_rows(spark: SparkSession, dimension: str, groups: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(dimension, i + 1, g) for i, g in enumerate(groups)], "dimension string, sort_order int, group string"
    )


def breakup_of(rec: DataFrame, rules: RulePack) -> DataFrame:
    """Fixed, ordered domain per dimension, zero-filled, with row totals and a
    TOTAL row; the same shape on empty input."""
    spark = rec.sparkSession
    counts = crosstab_of(rec, rules).where(F.col("dimension").isin("gender", "category"))
    domain = _domain_rows(spark, "gender", GENDER_DOMAIN).unionByName(
        _domain_rows(spark, "category", CATEGORY_DOMAIN)
    )
    cols = ["studying", "not_studying", "unclear", "deceased"]
    rows = domain.join(F.broadcast(counts), ["dimension", "group"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in cols}
    )
    rows = rows.withColumn("total", sum((F.col(c) for c in cols), F.lit(0)).cast("long"))
    totals = rows.groupBy("dimension").agg(
        (F.max("sort_order") + 1).cast("int").alias("sort_order"),
        F.lit("TOTAL").alias("group"),
        *[F.sum(c).cast("long").alias(c) for c in cols + ["total"]],
    )
    return rows.select("dimension", "sort_order", "group", *cols, "total").unionByName(
        totals.select("dimension", "sort_order", "group", *cols, "total")
    )


def status_breakup(spark: SparkSession, root: str) -> DataFrame:
    return breakup_of(reconciled(spark, root), _rules(spark, root))


def class_analysis_of(rec: DataFrame) -> DataFrame:
    spark = rec.sparkSession
    df = rec.withColumn("_class", S.class_number("class_name")).where(F.col("_class").isNotNull())
    counts = bucket_counts(df, ["_class"], total=False)
    domain = spark.createDataFrame([(i - 5, str(i), i) for i in range(6, 13)], "sort_order int, class_label string, _class int")
    cols = ["studying", "not_studying", "unclear", "deceased"]
    rows = domain.join(F.broadcast(counts), "_class", "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in cols}
    )
    rows = rows.withColumn("total", sum((F.col(c) for c in cols), F.lit(0)).cast("long"))
    # Seven rows: the share of valid-class rows uses a window over them all.
    valid = F.sum("total").over(Window.partitionBy(F.lit(1)))
    rows = rows.withColumn("pct_of_valid", pct_exact(F.col("total"), valid))
    totals = rows.agg(
        F.lit(8).alias("sort_order"),
        F.lit("TOTAL").alias("class_label"),
        *[F.sum(c).cast("long").alias(c) for c in cols + ["total"]],
        F.lit(None).cast("double").alias("pct_of_valid"),
    )
    out_cols = ["sort_order", "class_label", *cols, "total", "pct_of_valid"]
    return rows.select(*out_cols).unionByName(totals.select(*out_cols))


def class_analysis(spark: SparkSession, root: str) -> DataFrame:
    return class_analysis_of(reconciled(spark, root))


REASON_BREAKDOWN_LABELS = [
    "Financial Problem",
    "Migrated for Labour/Work",
    "Marriage",
    "Admission Not Taken / TC Issue",
    "Household / Domestic Responsibility",
    "Health / Medical Reason",
    "Death (Student/Family Member)",
    "Call Not Received",
    "Wrong Number / Switched Off",
    "No Information Available",
    "Refused to Share Information",
    "Yet to be Contacted",
    "Other",
]


def reason_breakdown_of(rec: DataFrame, rules: RulePack) -> DataFrame:
    spark = rec.sparkSession
    df = with_reason(rec.where(F.col("bucket") != L.B_STUDYING), rules, "dashboard")
    counts = df.groupBy(F.col("reason").alias("label")).agg(F.count(F.lit(1)).alias("_n"))
    domain = spark.createDataFrame(
        [(i + 1, lbl) for i, lbl in enumerate(REASON_BREAKDOWN_LABELS)], "sort_order int, label string"
    )
    return domain.join(F.broadcast(counts), "label", "left").select(
        "sort_order", "label", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count")
    )


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reason_breakdown_of(reconciled(spark, root), _rules(spark, root))


NS_SIDE = "Not Studying / Dropout"
UN_SIDE = "Unclear / Not Reachable"


def reason_analysis_of(rec: DataFrame, rules: RulePack) -> DataFrame:
    spark = rec.sparkSession
    ns_labels = list(dict.fromkeys(r.label for r in rules.family("detailed", "not_studying_reason")))
    un_labels = list(dict.fromkeys(r.label for r in rules.family("detailed", "unclear_reason")))
    rows_spec = [(lbl, NS_SIDE) for lbl in ns_labels + [L.DEATH_REASON, "Other"]] + [
        (lbl, UN_SIDE) for lbl in un_labels + [L.YET_TO_BE_CONTACTED, "Other"]
    ]
    domain = spark.createDataFrame(
        [(i + 1, lbl, side) for i, (lbl, side) in enumerate(rows_spec)], "sort_order int, reason string, applies_to string"
    )
    df = with_reason(rec, rules, "detailed").withColumn(
        "applies_to",
        F.when(F.col("bucket").isin(L.B_NOT_STUDYING, L.B_DECEASED), F.lit(NS_SIDE)).otherwise(F.lit(UN_SIDE)),
    )
    totals = df.agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("bucket") == L.B_STUDYING).alias("_studying")
    )
    counts = (
        df.where(F.col("bucket") != L.B_STUDYING)
        .groupBy("reason", "applies_to")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    body = domain.join(F.broadcast(counts), ["reason", "applies_to"], "left").withColumn(
        "students", F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    )
    body = body.crossJoin(F.broadcast(totals)).withColumn("_non_studying", F.col("_all") - F.col("_studying"))
    n = F.col("_non_studying")
    main = body.select("sort_order", "reason", "applies_to", "students", pct_exact(F.col("students"), n).alias("pct"))
    k = len(rows_spec)
    sub = body.agg(F.sum("students").cast("long").alias("students"), F.first(n).alias("_n")).select(
        F.lit(k + 1).alias("sort_order"),
        F.lit("TOTAL (Not Studying + Unclear)").alias("reason"),
        F.lit("").alias("applies_to"),
        "students",
        pct_exact(F.col("students"), F.col("_n")).alias("pct"),
    )
    tail = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(k + 2).alias("sort_order"),
                    F.lit("Known - Studying (no reason applicable)").alias("reason"),
                    F.lit(L.B_STUDYING).alias("applies_to"),
                    F.col("_studying").cast("long").alias("students"),
                    pct_exact(F.col("_studying"), F.col("_all")).alias("pct"),
                ),
                F.struct(
                    F.lit(k + 3).alias("sort_order"),
                    F.lit("TOTAL (All Records)").alias("reason"),
                    F.lit("").alias("applies_to"),
                    F.col("_all").cast("long").alias("students"),
                    F.lit(100.0).alias("pct"),
                ),
            )
        )
    )
    return main.unionByName(sub).unionByName(tail).withColumn("sort_order", F.col("sort_order").cast("int"))


def reason_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reason_analysis_of(reconciled(spark, root), _rules(spark, root))


SORTS = ("unclear_pct", "total", "verification_rate_pct", "district_name")


def leaderboard_of(breakdown: DataFrame, search: str = "", sort: str = "unclear_pct") -> DataFrame:
    if sort not in SORTS:
        raise ValueError(f"sort must be one of {SORTS}")
    df = breakdown.where(F.lower(F.col("district_name")).contains(search.lower()))
    if sort == "district_name":
        order: list[Column] = [F.collate(F.col("district_name"), "UNICODE").asc(), F.col("district_name").asc()]
    else:
        order = [F.col(sort).desc(), F.col("district_name").asc()]
    ranked = add_serial(df, order, out="rank")
    return ranked.select("rank", *breakdown.columns)


def district_leaderboard(spark: SparkSession, root: str, search: str = "", sort: str = "unclear_pct") -> DataFrame:
    return leaderboard_of(district_breakdown(spark, root), search, sort)


def top_bottom_of(breakdown: DataFrame, k: int = 5) -> DataFrame:
    """Top k by verification rate (ties by name), and, when more than k
    districts report, the bottom k worst first. Both are bounded top-k sorts
    (TakeOrderedAndProject), so only k rows per task are kept."""
    df = breakdown.where(F.col("total") > 0).select("district_name", "verification_rate_pct")
    best = [F.col("verification_rate_pct").desc(), F.col("district_name").asc()]
    worst = [F.col("verification_rate_pct").asc(), F.col("district_name").desc()]
    top = df.orderBy(*best).limit(k)
    top = top.select(
        F.lit("Top 5").alias("group"),
        F.row_number().over(Window.orderBy(*best)).cast("int").alias("position"),
        "district_name",
        "verification_rate_pct",
    )
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    bottom = df.orderBy(*worst).limit(k).crossJoin(F.broadcast(n)).where(F.col("_n") > k)
    bottom = bottom.select(
        F.lit("Bottom 5").alias("group"),
        F.row_number().over(Window.orderBy(*worst)).cast("int").alias("position"),
        "district_name",
        "verification_rate_pct",
    )
    return top.unionByName(bottom)


def top_bottom_districts(spark: SparkSession, root: str) -> DataFrame:
    return top_bottom_of(district_breakdown(spark, root))
