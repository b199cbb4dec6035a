"""Hand-traced classifier cases over the stored rule pack."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.operators import classify as C
from tracewell.operators import labels as L
from tracewell.sources import tables as T

S, NS, G, U = L.STUDYING, L.NOT_STUDYING, L.GARBAGE, L.UNCLEAR
W, UW = L.WILLING, L.UNWILLING

# (status, remark, category, willingness, death flag)
CASES = [
    (None, None, G, None, ""),
    ("---", None, G, None, ""),
    ("wrong number", None, G, None, ""),
    ("Inactive", None, G, None, ""),
    ("studying at city school", None, S, None, ""),
    ("studying in another school", None, U, None, ""),
    ("not studying", None, NS, W, ""),
    ("not interested", None, NS, UW, ""),
    ("left study", None, S, None, ""),
    ("dropout, wrong number", None, U, None, ""),
    ("already in class 11, pen no 5", None, S, None, ""),
    ("11", None, NS, W, ""),
    ("0000000000", "studying nearby", S, None, ""),
    ("0000000000", "not interested", NS, W, ""),
    ("0000000000", "dropout, wrong number", NS, W, ""),
    ("death", None, NS, W, L.DEATH_REPORTED),
    ("expired", None, NS, W, L.DEATH_REPORTED),
    ("शादी हो गई", None, NS, W, ""),
    ("अध्ययनरत नहीं", None, NS, W, ""),
    ("dropout", "Green Valley Academy", S, None, ""),
    ("dropout", "green valley academy", NS, W, ""),
    ("studying at city school", "father expired", S, None, L.DEATH_REPORTED),
    ("switched off", None, G, None, ""),
    ("married, poor economic condition", None, NS, W, ""),
    ("not interested, doing labour", None, NS, UW, ""),
    ("still at home", None, NS, W, ""),
    ("wrong number, call not received", None, G, None, ""),
    ("tc issued", None, NS, W, ""),
    ("घरेलू काम", None, NS, W, ""),
    ("no information", None, G, None, ""),
    (None, "अध्ययनरत।", G, None, ""),
    ("  \tstudying ", None, S, None, ""),
    ("12", None, NS, W, ""),
    ("123", None, U, None, ""),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return RulePack.from_df(T.rule_patterns(spark, sf001))


@pytest.fixture(scope="module")
def classified(spark, rules):
    rows = [(i, s, r) for i, (s, r, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "row_id long, current_status string, remark string")
    # Made-up phrase file for the test: one school name, one all-digit line.
    phrases = spark.createDataFrame([(1, "Green Valley Academy"), (2, "11"), (3, "  ")], "line_no int, phrase string")
    out = C.classify(df, rules, phrases)
    return {r.row_id: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(classified, i):
    _s, _r, cat, will, death = CASES[i]
    row = classified[i]
    assert row.status_category == cat
    assert row.willingness_category == will
    assert row.death_flag == death


def test_nfc_and_space_cleaning(spark):
    df = spark.createDataFrame(
        [(1, "ढ़", None), (2, "ढ़", None), (3, "\t a b \n", None)],
        "row_id long, current_status string, remark string",
    )
    out = {r.row_id: r for r in C.clean_answers(df).collect()}
    assert out[1].status_clean == out[2].status_clean
    assert out[3].status_clean == "a b"
    assert out[1].remark_clean == ""


def test_clean_is_idempotent(spark):
    df = spark.createDataFrame([(1, " ढ़ x ", "nan")], "row_id long, current_status string, remark string")
    once = C.clean_answers(df).select("row_id", F.col("status_clean").alias("current_status"), "remark_clean")
    twice = C.clean_answers(once.withColumnRenamed("remark_clean", "remark")).collect()[0]
    first = C.clean_answers(df).collect()[0]
    assert twice.status_clean == first.status_clean
    assert first.remark_clean == "nan"


def test_classify_if_missing_per_file(spark, rules):
    df = spark.createDataFrame(
        [
            (1, "a.csv", "dropout", None, None),
            (2, "a.csv", "dropout", None, L.STUDYING),
            (3, "b.csv", "dropout", None, None),
        ],
        "row_id long, source_file string, current_status string, remark string, status_category string",
    )
    out = {r.row_id: r for r in C.classify_if_missing(df, rules, None).collect()}
    assert out[1].status_category is None and out[1].death_flag == "" and out[1].willingness_category is None
    assert out[2].status_category == L.STUDYING
    assert out[3].status_category == NS and out[3].willingness_category == W


def test_split_buckets_partition(spark, rules):
    df = spark.createDataFrame(
        [(1, "not interested", "death"), (2, "studying", None), (3, "---", None)],
        "row_id long, current_status string, remark string",
    )
    subsets = sorted((r.row_id, r.subset) for r in C.split_buckets(C.classify(df, rules, None)).collect())
    assert subsets == [
        (1, "death"), (1, "not_studying"), (1, "unwilling"), (2, "studying"), (3, "garbage_unclear")
    ]


def test_report_summary_with_master_total_and_empty_input(spark):
    from tracewell.plans.answers import report_summary_from

    rows = [(1, L.STUDYING, None), (2, NS, W), (3, NS, UW), (4, G, None)]
    df = spark.createDataFrame(rows, "row_id long, status_category string, willingness_category string")
    got = {r.sort_order: (r.label, r["count"], r.pct) for r in report_summary_from(df, master_total=8).collect()}
    assert got[1] == (L.STUDYING, 1, 25.0) and got[2] == (NS, 2, 50.0)
    assert got[3][1:] == (1, None) and got[4][1:] == (1, None)
    assert got[5][1:] == (1, 25.0) and got[6][1:] == (4, 100.0)
    assert got[7][1:] == (8, 100.0) and got[8][1:] == (3, 37.5)
    assert got[9][1:] == (1, 12.5) and got[10][1:] == (2, 25.0)
    empty = {r.sort_order: r.pct for r in report_summary_from(df.limit(0)).collect()}
    assert empty[1] == 0.0 and empty[6] == 100.0 and len(empty) == 6
