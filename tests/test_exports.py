"""Reading district export CSV files with varying headers."""

from __future__ import annotations

import os
import tempfile

from tracewell.operators import classify as C
from tracewell.functions.rules import RulePack
from tracewell.sources import tables as T
from tracewell.sources.exports import HEADER_VARIANTS, read_by_header, read_survey_csv


def test_read_exports_with_header_variants(spark, sf001):
    d = tempfile.mkdtemp(prefix="exports-")
    # Made-up export files for the test: two header layouts, Hindi text,
    # leading zeros, a quoted multi-line remark and a doubled quote.
    a = os.path.join(d, "round1")
    os.makedirs(a)
    with open(os.path.join(a, "north.csv"), "w", encoding="utf-8") as f:
        f.write("﻿District Name,Student Name,Mobile No.,current Status,Remark,Class\n")
        f.write('K. GANJ,राम कुमार,0987654321,"studying, class 9","line one\nline two",IX\n')
        f.write('K. GANJ,Sita,,dropout,"said ""no""",8th\n')
    b = os.path.join(d, "round2")
    os.makedirs(b)
    with open(os.path.join(b, "south.csv"), "w", encoding="utf-8") as f:
        f.write("District Name,Student Name,Current Status (Study/Not Study),Remarks,Last Class,Social Category\n")
        f.write("SEVLAR DEHAT,Gita,not interested,,10th,OBC\n")
    df = read_survey_csv(spark, d)
    rows = {r.student_name: r for r in df.collect()}
    assert set(df.columns) >= {"row_id", "source_file", "current_status", "remark", "class_name", "category"}
    assert rows["राम कुमार"].mobile_no == "0987654321"
    assert rows["राम कुमार"].remark == "line one\nline two"
    assert rows["राम कुमार"].class_name == "IX"
    assert rows["Sita"].remark == 'said "no"'
    assert rows["Gita"].current_status == "not interested" and rows["Gita"].category == "OBC"
    assert rows["Gita"].class_name == "10th" and rows["Gita"].mobile_no == ""
    assert sorted(r.row_id for r in rows.values()) == [0, 1, 2]
    rules = RulePack.from_df(T.rule_patterns(spark, sf001))
    labelled = {r.student_name: r.status_category for r in C.classify(df, rules, None).collect()}
    assert labelled["Sita"] == "Known - Not Studying / Dropout"


def test_a_large_file_is_not_sorted_to_find_its_header(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(folder, "one.csv"), "w", encoding="utf-8") as f:
        f.write("Student Name,Class\n" + "".join(f"student {i},IX\n" for i in range(100)))
    rows = read_by_header(spark, folder, HEADER_VARIANTS)
    assert "Sort" not in rows._jdf.queryExecution().executedPlan().toString()
    assert {(r.student_name, r.class_name) for r in rows.collect()} == {(f"student {i}", "IX") for i in range(100)}
