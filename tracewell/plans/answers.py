"""Jobs over the district exports (survey_responses): classification, the
standardisers, the BI fact table, the template feed and the classification
report sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewell.functions.rounding import pct_exact, pct_rint
from tracewell.functions.rules import RulePack
from tracewell.functions.text import strip_ws
from tracewell.operators import classify as C
from tracewell.operators import labels as L
from tracewell.operators import reasons as R
from tracewell.operators import standardize as S
from tracewell.operators.ordering import add_serial, add_serial_by_key
from tracewell.operators.reports import bucket_counts, reporting_bucket
from tracewell.sources import tables as T


def _rules(spark: SparkSession, root: str) -> RulePack:
    return RulePack.from_df(T.rule_patterns(spark, root))


def _steps(spark: SparkSession, root: str) -> DataFrame:
    """The cascade with every intermediate column kept."""
    return C.classify(
        T.survey_responses(spark, root), _rules(spark, root), T.confirmed_phrases(spark, root), keep_steps=True
    )


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """survey_responses with classify_responses labels (given labels replaced)."""
    return C.classify(T.survey_responses(spark, root), _rules(spark, root), T.confirmed_phrases(spark, root))


def labelled_if_missing(spark: SparkSession, root: str) -> DataFrame:
    """survey_responses with given labels kept per file, classifier elsewhere."""
    return C.classify_if_missing(
        T.survey_responses(spark, root), _rules(spark, root), T.confirmed_phrases(spark, root)
    )


# ---- cascade steps -------------------------------------------------------------------------------


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_answers(T.survey_responses(spark, root)).select(
        "row_id", "status_clean", "status_lower", "remark_clean", "remark_lower"
    )


def match_rule_families(spark: SparkSession, root: str) -> DataFrame:
    df = C.family_flags(C.clean_answers(T.survey_responses(spark, root)), _rules(spark, root))
    return df.select("row_id", *C.STATUS_FLAGS, *C.REMARK_FLAGS)


def resolve_status(spark: SparkSession, root: str) -> DataFrame:
    df = C.family_flags(C.clean_answers(T.survey_responses(spark, root)), _rules(spark, root))
    return df.select("row_id", C.first_pass_status().alias("status"))


def demote_contact_failures(spark: SparkSession, root: str) -> DataFrame:
    df = C.family_flags(C.clean_answers(T.survey_responses(spark, root)), _rules(spark, root))
    return df.select("row_id", C.demoted_status(C.first_pass_status()).alias("status"))


def phrase_overrides(spark: SparkSession, root: str) -> DataFrame:
    df = C.flag_overrides(C.clean_answers(T.survey_responses(spark, root)), T.confirmed_phrases(spark, root))
    return df.select("row_id", "overridden")


def flag_deaths(spark: SparkSession, root: str) -> DataFrame:
    df = C.family_flags(C.clean_answers(T.survey_responses(spark, root)), _rules(spark, root))
    return df.select("row_id", C.death_flag().alias("death_flag"))


def resolve_bare_numbers(spark: SparkSession, root: str) -> DataFrame:
    df = _steps(spark, root)
    st = F.col("status_overridden")
    return df.select(
        "row_id",
        F.when((st == L.UNCLEAR) & F.col("status_clean").rlike(C.ONE_OR_TWO_DIGITS), F.lit(L.NOT_STUDYING))
        .otherwise(st)
        .alias("status"),
    )


def fallback_to_remark(spark: SparkSession, root: str) -> DataFrame:
    df = _steps(spark, root)
    st = F.col("status_overridden")
    from_remark = (
        F.when(F.col("remark_studying") & ~F.col("remark_negation"), F.lit(L.STUDYING))
        .when(F.col("remark_not_studying"), F.lit(L.NOT_STUDYING))
        .otherwise(F.lit(L.UNCLEAR))
    )
    return df.select(
        "row_id",
        F.when((st == L.UNCLEAR) & F.col("status_clean").rlike(C.THREE_OR_MORE_DIGITS), from_remark)
        .otherwise(st)
        .alias("status"),
    )


def split_willingness(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root).select("row_id", "willingness_category")


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root).select("row_id", "status_category", "willingness_category", "death_flag")


def classify_if_missing(spark: SparkSession, root: str) -> DataFrame:
    return labelled_if_missing(spark, root).select(
        "row_id", "status_category", "willingness_category", "death_flag"
    )


def reporting_status(spark: SparkSession, root: str) -> DataFrame:
    return C.reporting_status(labelled_if_missing(spark, root)).select(
        "row_id", "status_category_full", "current_status_simple"
    )


def split_buckets(spark: SparkSession, root: str) -> DataFrame:
    return C.split_buckets(labelled(spark, root))


def unwilling_reason(spark: SparkSession, root: str) -> DataFrame:
    rules = _rules(spark, root)
    df = C.clean_answers(labelled(spark, root))
    return df.select(
        "row_id",
        R.unwilling_reason(rules, F.col("willingness_category"), F.col("status_clean"), F.col("remark_clean")).alias(
            "reason"
        ),
    )


def _with_reasons(spark: SparkSession, root: str) -> DataFrame:
    rules = _rules(spark, root)
    df = C.clean_answers(C.reporting_status(labelled_if_missing(spark, root)))
    sf = F.col("status_category_full")
    return df.withColumns(
        {
            "reason_fact": R.reason_for_answer(rules, "fact", sf, F.col("status_clean"), F.col("remark_clean")),
            "reason_template": R.reason_for_answer(
                rules, "template", sf, F.col("status_clean"), F.col("remark_clean")
            ),
            "willing_fact": R.willing_to_resume(sf, F.col("willingness_category"), template=False),
            "willing_template": R.willing_to_resume(sf, F.col("willingness_category"), template=True),
        }
    )


def reason_fact(spark: SparkSession, root: str) -> DataFrame:
    return _with_reasons(spark, root).select("row_id", "reason_fact", "reason_template")


def willing_to_resume(spark: SparkSession, root: str) -> DataFrame:
    return _with_reasons(spark, root).select("row_id", "willing_fact", "willing_template")


# ---- standardisers -------------------------------------------------------------------------------


def canonical_districts(spark: SparkSession, root: str) -> DataFrame:
    df = T.survey_responses(spark, root).select("row_id", "district_name")
    return S.canonical_districts(df, T.district_aliases(spark, root)).select("row_id", "district")


def display_districts(spark: SparkSession, root: str) -> DataFrame:
    df = T.survey_responses(spark, root).select("row_id", "district_name")
    return S.display_districts(df, T.district_aliases(spark, root)).select("row_id", "district")


def standardize_class(spark: SparkSession, root: str) -> DataFrame:
    return T.survey_responses(spark, root).select("row_id", S.class_number("class_name").alias("class_num"))


def standardize_category(spark: SparkSession, root: str) -> DataFrame:
    rules = _rules(spark, root)
    return T.survey_responses(spark, root).select(
        "row_id", S.standard_label("category", rules, "category").alias("category_std")
    )


def standardize_gender(spark: SparkSession, root: str) -> DataFrame:
    rules = _rules(spark, root)
    return T.survey_responses(spark, root).select(
        "row_id", S.standard_label("gender", rules, "gender").alias("gender_std")
    )


def fill_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return S.fill_dimensions(T.survey_responses(spark, root)).select(
        "row_id", "block_name", "gender", "category", "class_name", "dropout_year"
    )


# ---- fact table, template feed -------------------------------------------------------------------

FACT_COLUMNS = [
    "row_id",
    "district_name",
    "block_name",
    "student_name",
    "father_name",
    "gender",
    "category",
    "class_name",
    "dropout_year",
    "current_status_simple",
    "status_category_full",
    "reason_category",
    "willing_to_resume",
    "death_flag",
    "is_verified",
    "is_studying",
    "is_not_studying",
    "is_unclear",
    "is_deceased",
]


def fact_from_labelled(df: DataFrame, rules: RulePack, aliases: DataFrame, key: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """BI fact rows, named by ``key``, from answers labelled by classify_if_missing."""
    df = C.clean_answers(C.reporting_status(df))
    sf = F.col("status_category_full")
    df = df.withColumns(
        {
            "reason_category": R.reason_for_answer(rules, "fact", sf, F.col("status_clean"), F.col("remark_clean")),
            "willing_to_resume": R.willing_to_resume(sf, F.col("willingness_category"), template=False),
        }
    )
    df = S.display_districts(df, aliases, source="district_name", out="_display").drop("district_name")
    df = S.fill_dimensions(df.withColumnRenamed("_display", "district_name"))
    simple = F.col("current_status_simple")
    return df.select(
        *key,
        *FACT_COLUMNS[1:-5],
        simple.isin(L.B_STUDYING, L.B_NOT_STUDYING).cast("int").alias("is_verified"),
        (simple == L.B_STUDYING).cast("int").alias("is_studying"),
        (simple == L.B_NOT_STUDYING).cast("int").alias("is_not_studying"),
        (simple == L.B_UNCLEAR).cast("int").alias("is_unclear"),
        (simple == L.B_DECEASED).cast("int").alias("is_deceased"),
    )


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_from_labelled(labelled_if_missing(spark, root), _rules(spark, root), T.district_aliases(spark, root))


def rates_from_fact(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("district_name").agg(
        F.count("student_name").alias("total_students"),
        F.sum("is_verified").cast("long").alias("total_verified"),
        F.sum("is_studying").cast("long").alias("total_studying"),
        F.sum("is_not_studying").cast("long").alias("total_not_studying"),
        F.sum("is_unclear").cast("long").alias("total_unclear"),
        F.sum("is_deceased").cast("long").alias("total_deceased"),
    )
    return agg.withColumns(
        {
            "verification_rate_pct": pct_rint(F.col("total_verified"), F.col("total_students")),
            "studying_rate_of_verified_pct": pct_rint(F.col("total_studying"), F.col("total_verified")),
            "dropout_rate_of_verified_pct": pct_rint(F.col("total_not_studying"), F.col("total_verified")),
        }
    )


def district_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates_from_fact(build_fact(spark, root))


def add_serial_query(spark: SparkSession, root: str) -> DataFrame:
    df = T.survey_responses(spark, root).select("row_id")
    return add_serial(df, ["row_id"]).select("row_id", "sr_no")


TEMPLATE_COLUMNS = [
    "sr_no", "district", "block", "student_name", "father_name", "gender", "category", "class_name",
    "dropout_year", "address", "mobile_no", "current_status", "status_category", "reason_category",
    "remark_verbatim", "willing_to_resume", "referred_open_school", "duplicate_flag", "collected_by",
    "collection_date", "nios_interest",
]


def template_feed(df: DataFrame, rules: RulePack, aliases: DataFrame) -> DataFrame:
    """21-column template feed from answers labelled by classify_responses."""
    df = C.reporting_status(df)
    sf = F.col("status_category_full")
    df = df.withColumns(
        {
            "_status_trim": strip_ws(F.coalesce("current_status", F.lit(""))),
            "_remark_trim": strip_ws(F.coalesce("remark", F.lit(""))),
        }
    )
    df = C.clean_answers(df)
    df = df.withColumns(
        {
            "_reason": R.reason_for_answer(rules, "template", sf, F.col("status_clean"), F.col("remark_clean")),
            "_willing": R.willing_to_resume(sf, F.col("willingness_category"), template=True),
        }
    )
    df = S.display_districts(df, aliases, source="district_name", out="_district")
    df = add_serial_by_key(df, ["row_id"], ["row_id"])

    def raw(c: str):
        return F.coalesce(F.col(c), F.lit(""))

    blank = F.lit("")
    return df.select(
        "sr_no",
        F.col("_district").alias("district"),
        raw("block_name").alias("block"),
        raw("student_name").alias("student_name"),
        raw("father_name").alias("father_name"),
        raw("gender").alias("gender"),
        raw("category").alias("category"),
        raw("class_name").alias("class_name"),
        raw("dropout_year").alias("dropout_year"),
        raw("address").alias("address"),
        raw("mobile_no").alias("mobile_no"),
        F.col("current_status_simple").alias("current_status"),
        F.col("status_category_full").alias("status_category"),
        F.col("_reason").alias("reason_category"),
        F.concat(F.col("_status_trim"), F.lit(" | "), F.col("_remark_trim")).alias("remark_verbatim"),
        F.col("_willing").alias("willing_to_resume"),
        *[blank.alias(c) for c in TEMPLATE_COLUMNS[-5:]],
    )


# ---- classification report sheets ----------------------------------------------------------------


def bucketed_answers(spark: SparkSession, root: str) -> DataFrame:
    """Classified answers with the reporting bucket and the canonical district."""
    df = labelled(spark, root).withColumn("bucket", reporting_bucket())
    return S.canonical_districts(df, T.district_aliases(spark, root), source="district_name", out="district")


def unclear_share_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Which districts have the largest share of unclear answers."""
    counts = bucket_counts(bucketed_answers(spark, root), ["district"])
    return counts.select(
        F.col("district").alias("district_name"),
        "total",
        "studying",
        "not_studying",
        "unclear",
        "deceased",
        pct_exact(F.col("unclear"), F.col("total")).alias("unclear_pct"),
        pct_exact(F.col("studying") + F.col("not_studying"), F.col("total")).alias("verification_rate_pct"),
    )


def report_summary_from(classified: DataFrame, master_total: int | None = None) -> DataFrame:
    sc = F.col("status_category")
    agg = classified.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(sc == L.STUDYING).alias("s"),
        F.count_if(sc == L.NOT_STUDYING).alias("ns"),
        F.count_if((sc == L.NOT_STUDYING) & (F.col("willingness_category") == L.WILLING)).alias("w"),
        F.count_if((sc == L.NOT_STUDYING) & (F.col("willingness_category") == L.UNWILLING)).alias("u"),
        F.count_if(sc.isin(L.GARBAGE, L.UNCLEAR)).alias("g"),
    )
    n = F.col("n")
    rows = [
        (1, L.STUDYING, F.col("s"), pct_exact(F.col("s"), n)),
        (2, L.NOT_STUDYING, F.col("ns"), pct_exact(F.col("ns"), n)),
        (3, "    > Willing", F.col("w"), F.lit(None).cast("double")),
        (4, "    > Unwilling", F.col("u"), F.lit(None).cast("double")),
        (5, "Garbage / Unclear", F.col("g"), pct_exact(F.col("g"), n)),
        (6, "TOTAL (this file)", n, F.lit(100.0)),
    ]
    if master_total is not None:
        m = F.lit(int(master_total))
        rows += [
            (7, "Total records sent to districts (master list)", m, F.lit(100.0)),
            (8, "  > Verified (this file)", F.col("s") + F.col("ns"), pct_exact(F.col("s") + F.col("ns"), m)),
            (9, "      > Studying", F.col("s"), pct_exact(F.col("s"), m)),
            (10, "      > Not Studying", F.col("ns"), pct_exact(F.col("ns"), m)),
        ]
    structs = [
        F.struct(
            F.lit(o).cast("int").alias("sort_order"),
            F.lit(lbl).alias("label"),
            c.cast("long").alias("count"),
            p.cast("double").alias("pct"),
        )
        for o, lbl, c, p in rows
    ]
    return agg.select(F.inline(F.array(*structs)))


def report_summary(spark: SparkSession, root: str, master_total: int | None = None) -> DataFrame:
    return report_summary_from(labelled(spark, root), master_total)


def district_pivot_from(classified: DataFrame) -> DataFrame:
    sc = F.col("status_category")
    df = classified.where(F.col("district_name").isNotNull())
    out = df.groupBy("district_name").agg(
        F.count_if(sc == L.STUDYING).alias("known_studying"),
        F.count_if(sc == L.NOT_STUDYING).alias("known_not_studying"),
        F.count_if(sc.isin(L.GARBAGE, L.UNCLEAR)).alias("unclear"),
    )
    return out.select(
        "district_name",
        (F.col("known_studying") + F.col("known_not_studying") + F.col("unclear")).alias("total_entries"),
        "known_studying",
        "known_not_studying",
        "unclear",
    )


def district_pivot(spark: SparkSession, root: str) -> DataFrame:
    return district_pivot_from(labelled(spark, root))


def unclear_text_review(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """The k most frequent status texts still labelled unclear."""
    df = C.clean_answers(bucketed_answers(spark, root).where(F.col("status_category") == L.UNCLEAR))
    groups = df.groupBy(F.col("status_lower").alias("text")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("district").alias("districts")
    )
    # Top-k: Spark plans this as TakeOrderedAndProject, a bounded heap per task.
    top = groups.orderBy(F.col("rows").desc(), F.col("text").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("text").asc())).cast("long").alias("rank"),
        "text",
        "rows",
        "districts",
    )


def rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per classify rule: answers whose status or remark matches it."""
    rules = _rules(spark, root)
    classify_rules = rules.profile(C.CLASSIFY)
    df = C.clean_answers(T.survey_responses(spark, root))
    aggs = []
    for r in classify_rules:
        anchored = r.family == "garbage_exact"
        pat = f"^(?:{r.pattern})" if anchored else r.pattern
        aggs.append(F.count_if(F.col("status_lower").rlike(pat)).alias(f"s{r.rule_id}"))
        aggs.append(F.count_if(F.col("remark_lower").rlike(pat)).alias(f"r{r.rule_id}"))
    if not aggs:
        return spark.createDataFrame([], "rule_id int, family string, pattern string, status_hits bigint, remark_hits bigint")
    counts = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("int").alias("rule_id"),
            F.lit(r.family).alias("family"),
            F.lit(r.pattern).alias("pattern"),
            F.col(f"s{r.rule_id}").cast("long").alias("status_hits"),
            F.col(f"r{r.rule_id}").cast("long").alias("remark_hits"),
        )
        for r in classify_rules
    ]
    return counts.select(F.inline(F.array(*structs)))
