"""Jobs for those who keep the rules and aliases: what a rule edit would change, where
the classifier and the reviewers disagree, and which district names are still unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import strip_ws
from tracewell.operators import classify as C
from tracewell.operators import standardize as S
from tracewell.plans import sheet as SH
from tracewell.sources import tables as T
from tracewell.sources.workbook import PARTITION_ROLES
from tracewell.workspace import cut_lineage, job_dir, publish

# Label column -> its name in the report.
LABELS = {"status_category": "status", "willingness_category": "willingness", "death_flag": "death"}


def rule_change_report(spark: SparkSession, root: str, rules: DataFrame, phrases: DataFrame) -> DataFrame:
    """Answers whose labels change if ``rules`` and ``phrases`` replace the current ones.
    Also writes the number of answers per status before and after."""
    answers = T.survey_responses(spark, root).select("row_id", "current_status", "remark")
    now = C.classify(answers, RulePack.from_df(T.rule_patterns(spark, root)), T.confirmed_phrases(spark, root))
    now = now.withColumnsRenamed({c: f"{name}_before" for c, name in LABELS.items()})
    then = C.classify(now, RulePack.from_df(rules), phrases).withColumnsRenamed({c: f"{name}_after" for c, name in LABELS.items()})
    sides = [f"{name}_{side}" for name in LABELS.values() for side in ("before", "after")]
    both = cut_lineage(then.select("row_id", *sides))

    status = F.array(*[F.struct(F.col(f"status_{side}").alias("status_category"), F.lit(side).alias("side")) for side in ("before", "after")])
    counts = both.select(F.inline(status)).groupBy("status_category").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in ("before", "after")]
    )
    publish(counts, f"{job_dir(spark, 'rule_change_report', root)}/status_counts")
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in LABELS.values()]
    return both.where(~(same[0] & same[1] & same[2]))


def classifier_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each typed label meets each label of the classifier. Also writes the
    answers for which the two differ."""
    answers = T.survey_responses(spark, root).withColumn("reviewer_label", strip_ws("status_category")).where("reviewer_label != ''")
    labelled = C.classify(answers, RulePack.from_df(T.rule_patterns(spark, root)), T.confirmed_phrases(spark, root))
    both = cut_lineage(
        labelled.select("row_id", "reviewer_label", F.col("status_category").alias("classifier_label"), "current_status", "remark")
    )
    publish(both.where("reviewer_label != classifier_label"), f"{job_dir(spark, 'classifier_agreement', root)}/differences")
    pairs = both.groupBy("reviewer_label", "classifier_label").agg(F.count(F.lit(1)).alias("answers"))
    of_label = F.sum("answers").over(Window.partitionBy("reviewer_label"))
    return pairs.withColumn("share", F.col("answers") / of_label)


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Typed district names that lead to no master district, with the nearest ones.

    Names are counted first, so distances are computed once per name. The master list
    is one row: an array of its names."""
    exports = T.survey_responses(spark, root).select("district_name", F.lit(1).alias("export"))
    sheets = SH.records(spark, root).where(F.col("role").isin(*PARTITION_ROLES)).select("district_name", F.lit(0).alias("export"))
    typed = exports.unionAll(sheets).groupBy("district_name").agg(
        F.sum("export").alias("export_rows"), F.sum(1 - F.col("export")).alias("sheet_rows")
    )
    master = T.district_master(spark, root).select("district")
    names = S.canonical_districts(typed, T.district_aliases(spark, root), out="typed_name").groupBy("typed_name").agg(
        F.sum("export_rows").alias("export_rows"), F.sum("sheet_rows").alias("sheet_rows")
    )
    unknown = names.where(F.col("typed_name") != S.UNKNOWN).join(master, F.col("typed_name") == F.col("district"), "left_anti")
    listed = master.agg(F.array_sort(F.collect_set("district")).alias("master"))
    far = unknown.crossJoin(F.broadcast(listed)).withColumn(
        "far", F.transform("master", lambda m: F.levenshtein(F.col("typed_name"), m))
    )
    nearest = F.filter("master", lambda m, i: F.get("far", i) == F.array_min("far"))
    return far.select("typed_name", "export_rows", "sheet_rows", F.array_min("far").alias("distance"), nearest.alias("candidates"))
