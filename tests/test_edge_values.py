"""Values at the edges: blank keys, digits of any script, rules with capitals, row order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracewell.functions.rules import Rule, RulePack, lower_pattern
from tracewell.operators import collection as CO
from tracewell.operators import roster as RO
from tracewell.operators import standardize as S
from tracewell.sources.tables import FORM_POSTS_SCHEMA, ROSTER_SCHEMA


def test_students_without_a_pen_stay_in_the_roster(spark):
    rows = [(i, "D", "B", "01", "S", pen) + (None,) * 9 for i, pen in enumerate(["7", None, " ", None])]
    collected = spark.createDataFrame([], CO.collection_schema())
    found = RO.with_status(spark.createDataFrame(rows, ROSTER_SCHEMA), collected).collect()
    assert sorted((r.row_id, r.pen, r.badge) for r in found) == [(i, pen, "Not recorded") for i, pen in enumerate(["7", "", "", ""])]


def test_classes_in_digits_of_any_script(spark):
    typed = ["8", "०९", "１０th", "٧", "১২", "𝟖", "10.0", "²", None]
    found = spark.createDataFrame([(t,) for t in typed], "c string").select(S.class_number("c")).collect()
    assert [r[0] for r in found] == [8, 9, 10, 7, 12, 8, None, None, None]


def test_rules_with_capitals_match_texts_in_any_case(spark):
    rules = RulePack([Rule(1, "standardize", "category", 1, "OBC", lower_pattern("Other Back(Ward)?")), Rule(2, "standardize", "category", 2, "SC", "^sc$")])
    found = spark.createDataFrame([("OTHER backward",), ("Sc",), ("x",)], "c string").select(S.standard_label("c", rules, "category")).collect()
    assert [r[0] for r in found] == ["OBC", "SC", "Unspecified"]
    assert lower_pattern(r"A\SB\\C") == r"a\Sb\\c"


def test_filters_do_not_parse_posts_again(spark):
    plan = CO.accepted(spark.createDataFrame([], FORM_POSTS_SCHEMA), distinct=False)._jdf.queryExecution().optimizedPlan().toString()
    # One expression names the parsed value at most three times: its size, and its only element.
    assert plan.count("from_json") <= 3
