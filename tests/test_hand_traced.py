"""Reports over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

from tracewell.functions.rules import Rule, RulePack
from tracewell.operators import classify as C
from tracewell.operators import labels as L
from tracewell.operators import roster as RO
from tracewell.operators import standardize as S
from tracewell.plans import answers, sheet
from pyspark.sql import functions as F


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rule(number, profile, family, label, pattern):
    return Rule(number, profile, family, number, label, pattern)


def test_the_first_rule_by_priority_wins(spark):
    labels = ["A", "A", "B", "C", "A", "D", "E"]
    pack = RulePack([rule(i, "p", "f", label, f"w{i}") for i, label in enumerate(labels)])
    texts = ["w6 w5", "w3 w2", "w4", "w5 w4 w3", "w0", "none", "w6", ""]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", pack.first_match(F.col("t"), "p", "f")).collect()
    assert [r[1] for r in found] == ["D", "B", "A", "C", "A", None, "E", None]
    assert spark.range(1).select(pack.first_match(F.lit("w1"), "p", "other")).first()[0] is None


def test_reason_mismatches(spark):
    pack = RulePack([
        rule(1, "dashboard", "not_studying_reason", "Marriage", "married"),
        rule(2, "detailed", "not_studying_reason", "Refused", "refus"),
        rule(3, "detailed", "not_studying_reason", "Marriage", "married"),
        rule(4, "dashboard", "unclear_reason", "Wrong Number / Switched Off", "wrong|off"),
        rule(5, "detailed", "unclear_reason", "Switched Off / Not Reachable", "off"),
    ])
    answers_ = [
        (1, L.B_NOT_STUDYING, "married", ""),  # Marriage in both
        (2, L.B_NOT_STUDYING, "Refused, Married", None),  # Marriage, but Refused
        (3, L.B_UNCLEAR, "phone off", ""),  # merged on purpose
        (4, L.B_UNCLEAR, "wrong number", ""),  # merged label, but Other
        (5, L.B_STUDYING, "married", ""),  # no reason in either
        (6, L.B_DECEASED, "refused", ""),  # death in both
    ]
    rec = spark.createDataFrame([("w", "t", *a) for a in answers_], "workbook string, tab string, row_no int, bucket string, current_status string, remark string")
    found = sheet.reason_mismatches(rec, pack).select("row_no", "dashboard_reason", "detailed_reason")
    assert rows(found) == [(2, "Marriage", "Refused"), (4, "Wrong Number / Switched Off", "Other")]


def test_reporting_status(spark):
    given = [(L.STUDYING, ""), (L.NOT_STUDYING, None), (L.GARBAGE, ""), (L.UNCLEAR, ""), (None, ""), (L.STUDYING, L.DEATH_REPORTED)]
    found = C.reporting_status(spark.createDataFrame(given, "status_category string, death_flag string")).collect()
    assert [(r.status_category_full, r.current_status_simple) for r in found] == [
        (L.STUDYING, "Studying"), (L.NOT_STUDYING, "Not Studying"), ("Unclear", "Unclear"), ("Unclear", "Unclear"),
        ("Unclear", "Unclear"), (L.DEATH_CASE, "Deceased")]


def test_district_pivot(spark):
    given = [("A", L.STUDYING), ("A", L.GARBAGE), ("A", L.UNCLEAR), ("A ", L.NOT_STUDYING), (None, L.STUDYING)]
    found = answers.district_pivot_from(spark.createDataFrame(given, "district_name string, status_category string"))
    assert rows(found) == [("A ", 1, 0, 1, 0), ("A", 3, 1, 0, 2)]


def test_fill_dimensions(spark):
    given = [(None,) * 5, (" old town ", "FEMALE", "obc ", " 9", "2021 "), ("", "", "", "", "")]
    found = S.fill_dimensions(spark.createDataFrame(given, "block_name string, gender string, category string, class_name string, dropout_year string"))
    assert [tuple(r) for r in found.collect()] == [
        ("Unknown Block", "Unknown", "GENERAL", "Unknown Class", "Unknown"), ("Old Town", "Female", "OBC", "9", "2021"), ("", "", "", "", "")]


def test_district_rates(spark):
    #        student, verified, studying, not studying, unclear, deceased
    given = [("A", "x", 1, 1, 0, 0, 0), ("A", "y", 1, 0, 1, 0, 0), ("A", "z", 0, 0, 0, 1, 0), ("B", "x", 0, 0, 0, 0, 1)]
    columns = "district_name string, student_name string, is_verified int, is_studying int, is_not_studying int, is_unclear int, is_deceased int"
    found = {r.district_name: r for r in answers.rates_from_fact(spark.createDataFrame(given, columns)).collect()}
    assert tuple(found["A"])[1:] == (3, 2, 1, 1, 1, 0, 66.7, 50.0, 50.0)
    assert tuple(found["B"])[1:7] == (1, 0, 0, 0, 0, 1)


def test_progress_of_schools_and_districts(spark):
    given = [(1, "D", "01", "Old", "Studying"), (2, "D", "01", "New", "Not recorded"), (3, "D", "02", "X", "Death"), (4, "E", "01", "Y", "Not Studying")]
    status = spark.createDataFrame(given, "row_id long, district string, udise string, school string, badge string")
    assert rows(RO.school_progress(status)) == [
        ("D", "01", "Old", 2, 1, 1, 1, 0, 0, 50.0), ("D", "02", "X", 1, 1, 0, 0, 0, 1, 100.0), ("E", "01", "Y", 1, 1, 0, 0, 1, 0, 100.0)]
    assert [r[:3] for r in rows(RO.district_progress(status))] == [("D", 3, 2), ("E", 1, 1)]
