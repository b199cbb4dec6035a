"""Rule-based classification of free-text answers.

The cascade labels every answer with a status category, a willingness category
for not-studying answers and a death flag. Each step is a narrow projection, so
the whole cascade runs inside one stage with no shuffle (the phrase lookup is a
broadcast join against a small, size-checked table) and also runs on a stream.

Order of the cascade:
  1. clean the status and remark text (strip, NFC, lower copies);
  2. family flags on the status (and on the remark for the fallback);
  3. first-pass status by precedence studying, not studying, garbage, unclear;
  4. not-studying answers that report failed contact go back to unclear;
  5. an exact hand-confirmed phrase in status or remark forces studying;
  6. a still-unclear status of one or two digits is not studying;
  7. a still-unclear status of three or more digits is judged by the remark;
  8. willingness for not-studying answers; death flag for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import clean
from tracewell.operators import labels as L
from tracewell.operators.joins import bounded_broadcast

CLASSIFY = "classify"

STATUS_FLAGS = [
    "garbage",
    "studying",
    "negation",
    "forcing",
    "not_studying",
    "contact_failure",
    "unwilling",
    "death",
]
REMARK_FLAGS = ["remark_studying", "remark_negation", "remark_not_studying", "remark_death"]

ONE_OR_TWO_DIGITS = r"^\p{Nd}{1,2}$"
THREE_OR_MORE_DIGITS = r"^\p{Nd}{3,}$"


def clean_answers(df: DataFrame, status: str = "current_status", remark: str = "remark") -> DataFrame:
    """Add status_clean, status_lower, remark_clean and remark_lower."""
    df = df.withColumns({"status_clean": clean(status), "remark_clean": clean(remark)})
    return df.withColumns(
        {"status_lower": F.lower("status_clean"), "remark_lower": F.lower("remark_clean")}
    )


def family_flags(df: DataFrame, rules: RulePack) -> DataFrame:
    """One any-match flag per classify family on status_lower, plus the remark
    flags the cascade reads. Flags are never null."""
    sl, rl = F.col("status_lower"), F.col("remark_lower")

    def fam(text: Column, family: str) -> Column:
        return rules.any_match(text, CLASSIFY, family)

    garbage = (
        sl.isin("", "nan")
        | fam(sl, "garbage")
        | rules.any_match(sl, CLASSIFY, "garbage_exact", anchored=True)
    )
    return df.withColumns(
        {
            "garbage": garbage,
            "studying": fam(sl, "studying"),
            "negation": fam(sl, "negation"),
            "forcing": fam(sl, "forcing"),
            "not_studying": fam(sl, "not_studying"),
            "contact_failure": fam(sl, "contact_failure"),
            "unwilling": fam(sl, "unwilling"),
            "death": fam(sl, "death"),
            "remark_studying": fam(rl, "studying"),
            "remark_negation": fam(rl, "negation"),
            "remark_not_studying": fam(rl, "not_studying"),
            "remark_death": fam(rl, "death"),
        }
    )


def first_pass_status() -> Column:
    return (
        F.when((F.col("studying") & ~F.col("negation")) | F.col("forcing"), F.lit(L.STUDYING))
        .when(F.col("not_studying"), F.lit(L.NOT_STUDYING))
        .when(F.col("garbage"), F.lit(L.GARBAGE))
        .otherwise(F.lit(L.UNCLEAR))
    )


def demoted_status(status: Column) -> Column:
    return F.when((status == L.NOT_STUDYING) & F.col("contact_failure"), F.lit(L.UNCLEAR)).otherwise(
        status
    )


def phrase_table(phrases: DataFrame) -> DataFrame:
    """Confirmed phrases cleaned like answers; blank and all-digit lines dropped,
    repeats counted once."""
    p = phrases.select(clean("phrase").alias("phrase"))
    return p.where((F.col("phrase") != "") & ~F.col("phrase").rlike(r"^\p{Nd}+$")).distinct()


def flag_overrides(df: DataFrame, phrases: DataFrame | None) -> DataFrame:
    """Add ``overridden``: status_clean or remark_clean equals a confirmed phrase
    exactly (case kept). Two left joins on the small phrase table, one per
    column, so each is an equi-join."""
    if phrases is None:
        return df.withColumn("overridden", F.lit(False))
    table = bounded_broadcast(phrase_table(phrases), bound=phrases)
    by_status = table.select(F.col("phrase").alias("status_clean"), F.lit(True).alias("_ph_s"))
    by_remark = table.select(F.col("phrase").alias("remark_clean"), F.lit(True).alias("_ph_r"))
    out = df.join(by_status, "status_clean", "left").join(by_remark, "remark_clean", "left")
    return out.withColumn(
        "overridden", F.coalesce(F.col("_ph_s"), F.lit(False)) | F.coalesce(F.col("_ph_r"), F.lit(False))
    ).drop("_ph_s", "_ph_r")


def digit_and_remark_rules(status: Column) -> Column:
    """Steps 6 and 7 on a still-unclear status."""
    s = F.col("status_clean")
    from_remark = (
        F.when(F.col("remark_studying") & ~F.col("remark_negation"), F.lit(L.STUDYING))
        .when(F.col("remark_not_studying"), F.lit(L.NOT_STUDYING))
        .otherwise(F.lit(L.UNCLEAR))
    )
    return (
        F.when((status == L.UNCLEAR) & s.rlike(ONE_OR_TWO_DIGITS), F.lit(L.NOT_STUDYING))
        .when((status == L.UNCLEAR) & s.rlike(THREE_OR_MORE_DIGITS), from_remark)
        .otherwise(status)
    )


def death_flag() -> Column:
    return F.when(F.col("death") | F.col("remark_death"), F.lit(L.DEATH_REPORTED)).otherwise(F.lit(""))


def willingness(status: Column) -> Column:
    return F.when(
        status == L.NOT_STUDYING,
        F.when(F.col("unwilling"), F.lit(L.UNWILLING)).otherwise(F.lit(L.WILLING)),
    )


def classify(df: DataFrame, rules: RulePack, phrases: DataFrame | None, keep_steps: bool = False) -> DataFrame:
    """Run the whole cascade; keeps every input row and column and adds
    status_category, willingness_category and death_flag (plus the cleaned text,
    flags and per-step statuses when keep_steps is set)."""
    out = family_flags(clean_answers(df), rules)
    out = out.withColumn("status_first", first_pass_status())
    out = out.withColumn("status_demoted", demoted_status(F.col("status_first")))
    out = flag_overrides(out, phrases)
    out = out.withColumn(
        "status_overridden",
        F.when(F.col("overridden"), F.lit(L.STUDYING)).otherwise(F.col("status_demoted")),
    )
    out = out.withColumn("status_category", digit_and_remark_rules(F.col("status_overridden")))
    out = out.withColumns(
        {
            "willingness_category": willingness(F.col("status_category")),
            "death_flag": death_flag(),
        }
    )
    if keep_steps:
        return out
    given = [c for c in df.columns if c not in ("status_category", "willingness_category", "death_flag")]
    return out.select(*given, "status_category", "willingness_category", "death_flag")


def classify_if_missing(df: DataFrame, rules: RulePack, phrases: DataFrame | None,
                        file_col: str = "source_file") -> DataFrame:
    """Keep labels a file already carries; classify only files that carry none.

    Decided per file: a file with any non-null status_category keeps its labels
    (null ones included). Where df has no willingness or death column, those files get
    willingness null and death flag ''. Which files carry labels is a per-file
    aggregate (one row per file), broadcast after a check of its size; labelled files
    skip the rules."""
    files = bounded_broadcast(df.where(F.col("status_category").isNotNull()).select(file_col).distinct())
    fresh = classify(df.join(files, file_col, "left_anti").drop("status_category"), rules, phrases)
    absent = {"willingness_category": F.lit(None).cast("string"), "death_flag": F.lit("")}
    kept = df.join(files, file_col, "left_semi").select(
        "*", *[value.alias(c) for c, value in absent.items() if c not in df.columns]
    )
    return fresh.unionByName(kept.select(*fresh.columns))


def prefer_given(classified: DataFrame, given: str = "given_category", file_col: str = "source_file") -> DataFrame:
    """The labels of classify_if_missing from answers that are all classified already and
    still have the typed label in ``given``: no rule runs again."""
    files = bounded_broadcast(classified.where(F.col(given).isNotNull()).select(file_col).distinct())
    joined = classified.join(files.withColumn("_given", F.lit(True)), file_col, "left")
    own = F.col("_given").isNull()
    return joined.withColumns(
        {
            "status_category": F.when(own, F.col("status_category")).otherwise(F.col(given)),
            "willingness_category": F.when(own, F.col("willingness_category")),
            "death_flag": F.when(own, F.col("death_flag")).otherwise(F.lit("")),
        }
    ).drop("_given", given)


def reporting_status(df: DataFrame) -> DataFrame:
    """Death flag overrides any category; garbage, unclear and anything else
    merge into Unclear. Adds status_category_full and current_status_simple."""
    sc = F.col("status_category")
    full = (
        F.when(F.col("death_flag") == L.DEATH_REPORTED, F.lit(L.DEATH_CASE))
        .when(sc == L.STUDYING, F.lit(L.STUDYING))
        .when(sc == L.NOT_STUDYING, F.lit(L.NOT_STUDYING))
        .otherwise(F.lit(L.UNCLEAR_SHORT))
    )
    simple = (
        F.when(full == L.DEATH_CASE, F.lit(L.B_DECEASED))
        .when(full == L.STUDYING, F.lit(L.B_STUDYING))
        .when(full == L.NOT_STUDYING, F.lit(L.B_NOT_STUDYING))
        .otherwise(F.lit(L.B_UNCLEAR))
    )
    return df.withColumns({"status_category_full": full, "current_status_simple": simple})


def split_buckets(classified: DataFrame, key: str = "row_id", keep_all: bool = False) -> DataFrame:
    """One row per (key, subset) membership: the three partitions studying,
    not_studying, garbage_unclear, plus the unwilling and death subsets. With
    keep_all every input column is kept beside the subset (one pass, no join)."""
    sc = F.col("status_category")
    part = (
        F.when(sc == L.STUDYING, F.lit("studying"))
        .when(sc == L.NOT_STUDYING, F.lit("not_studying"))
        .when(sc.isin(L.GARBAGE, L.UNCLEAR), F.lit("garbage_unclear"))
    )
    subsets = F.array_compact(
        F.array(
            part,
            F.when((sc == L.NOT_STUDYING) & (F.col("willingness_category") == L.UNWILLING), F.lit("unwilling")),
            F.when(F.col("death_flag") == L.DEATH_REPORTED, F.lit("death")),
        )
    )
    kept = ["*"] if keep_all else [key]
    return classified.select(*kept, F.explode(subsets).alias("subset"))
