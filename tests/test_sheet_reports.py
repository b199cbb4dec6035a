"""Reports over reconciled sheet rows, against values counted by hand."""

from __future__ import annotations

import pytest

from tracewell.functions.rules import RulePack
from tracewell.operators import labels as L
from tracewell.plans import sheet as SH
from tracewell.sources import tables as T
from tracewell.sources.workbook import ANSWER_COLUMNS

# Made-up rows: bucket, willingness, gender, category, class, status.
ROWS = [
    (L.B_STUDYING, "", "Male", "SC", "8", "studying"),
    (L.B_STUDYING, "", "Female", "OBC", "8th", "studying"),
    (L.B_NOT_STUDYING, L.UNWILLING, "Male", "General", "VII", "left"),
    (L.B_UNCLEAR, "", "", "", "Nil", ""),
    (L.B_DECEASED, "", "Female", "ST", "12", "died"),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return RulePack.from_df(T.rule_patterns(spark, sf001))


@pytest.fixture(scope="module")
def rec(spark):
    rows = []
    for i, (bucket, willingness, gender, category, class_name, status) in enumerate(ROWS):
        answers = dict.fromkeys(ANSWER_COLUMNS, "") | {
            "gender": gender, "category": category, "class_name": class_name, "current_status": status,
            "district_name": "Somewhere", "address": "a street", "mobile_no": "5550000000",
        }
        rows.append({"workbook": "w", "tab": "t", "row_no": i, "bucket": bucket, "willingness": willingness, **answers})
    return spark.createDataFrame(rows)


def _counts(df, *names):
    return {tuple(r[n] for n in names): (r.studying, r.not_studying, r.unclear, r.deceased) for r in df.collect()}


def test_crosstab_has_observed_groups_only(rec, rules):
    assert _counts(SH.crosstab_of(rec, rules), "dimension", "group") == {
        ("gender", "Male"): (1, 1, 0, 0), ("gender", "Female"): (1, 0, 0, 1),
        ("category", "SC"): (1, 0, 0, 0), ("category", "OBC"): (1, 0, 0, 0),
        ("category", "General"): (0, 1, 0, 0), ("category", "ST"): (0, 0, 0, 1),
        ("class", "8"): (2, 0, 0, 0), ("class", "7"): (0, 1, 0, 0), ("class", "12"): (0, 0, 0, 1),
    }


def test_breakup_has_a_fixed_shape(rec, rules):
    found = _counts(SH.breakup_of(rec, rules), "dimension", "sort_order", "group")
    assert found[("gender", 3, "Transgender")] == (0, 0, 0, 0)
    assert found[("gender", 4, "TOTAL")] == found[("category", 6, "TOTAL")] == (2, 1, 0, 1)
    empty = _counts(SH.breakup_of(rec.where("false"), rules), "dimension", "sort_order", "group")
    assert empty == dict.fromkeys(found, (0, 0, 0, 0))


def test_class_shares_leave_out_invalid_classes(rec):
    rows = {r.class_label: (r.total, r.pct_of_valid) for r in SH.class_analysis_of(rec).collect()}
    assert rows == {"6": (0, 0), "7": (1, 25), "8": (2, 50), "9": (0, 0), "10": (0, 0), "11": (0, 0), "12": (1, 25), "TOTAL": (4, None)}
    assert {r.total for r in SH.class_analysis_of(rec.where("false")).collect()} == {0}


def test_reason_analysis_totals(rec, rules):
    rows = SH.reason_analysis_of(rec, rules).orderBy("sort_order").collect()
    assert [(r.students, r.pct) for r in rows[-3:]] == [(3, 100), (2, 40), (5, 100)]
    assert sum(r.students for r in rows[:-3]) == 3
    assert len({(r.reason, r.applies_to) for r in rows}) == len(rows)
    assert len(SH.reason_analysis_of(rec.where("false"), rules).collect()) == len(rows)


def test_willingness_and_summary(rec):
    assert tuple(SH.willingness_of(rec).first()) == (0, 1, 1)
    assert tuple(SH.summary_of(rec).first()) == (5, 2, 1, 1, 1, 40, 20, 20, 20)


def test_public_records_are_empty_and_none_tells_where_a_student_lives(rec):
    records = SH.redact(rec)
    assert records.count() == len(ROWS)
    assert not {"address", "mobile_no"} & set(records.columns)
    assert SH.redact(rec, public=True).count() == 0


def test_coverage_of_the_target(spark):
    breakdown = spark.createDataFrame([(f"D{i}",) for i in range(46)], "district_name string")
    assert tuple(SH.reporting_of(breakdown, 75).first()) == (46, 75, 61, "46/75")
