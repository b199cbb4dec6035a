"""Standardisers, reason profiles, rounding and serial numbering."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tracewell.functions.rounding import pct_half_up, round1_exact, round1_rint
from tracewell.functions.rules import RulePack
from tracewell.functions.text import title_case
from tracewell.operators import labels as L
from tracewell.operators import standardize as S
from tracewell.operators.ordering import add_serial
from tracewell.operators.reasons import reason_for_answer, reason_for_bucket
from tracewell.sources import tables as T


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return RulePack.from_df(T.rule_patterns(spark, sf001))


@pytest.fixture(scope="module")
def aliases(spark, sf001):
    return T.district_aliases(spark, sf001)


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, v string")


def test_canonical_districts(spark, aliases):
    vals = ["k. ganj", "  Kesrav Ganj\t", "", None, "nowhere", "nan", "PAVLORE GANJ"]
    df = S.canonical_districts(_one_col(spark, vals), aliases, source="v", out="d")
    got = [r.d for r in df.orderBy("row_id").collect()]
    assert got == ["KESRAVGANJ", "KESRAVGANJ", "Unknown", "Unknown", "NOWHERE", "NAN", "PAVLORGANJ"]


def test_display_districts(spark, aliases):
    vals = ["KESRAVGANJ", "k. ganj", "north (old town)", "8th", "  sevlar (dehat) "]
    df = S.display_districts(_one_col(spark, vals), aliases, source="v", out="d")
    got = [r.d for r in df.orderBy("row_id").collect()]
    assert got == ["Kesrav Ganj", "Kesrav Ganj", "North (Old Town)", "8Th", "Sevlar Dehat"]


def test_title_case_matches_python(spark):
    vals = ["hello world", "o'neil-smith", "ABC def", "8th", "raju कुमार singh", "", "mIxEd CaSe", "a1b2"]
    got = [r.t for r in _one_col(spark, vals).select("row_id", title_case("v").alias("t")).orderBy("row_id").collect()]
    assert got == [v.title() for v in vals]


def test_class_number(spark):
    ok = {"6": 6, "VII": 7, "8th": 8, "ix": 9, "09": 9, "10th": 10, "11": 11, "XII": 12, " 1ST ": None}
    bad = ["5", "XTH", "10 TH", "10.0", "Nil", "", None, "13", "99999999999999"]
    vals = list(ok) + bad
    got = [r.c for r in _one_col(spark, vals).select("row_id", S.class_number("v").alias("c")).orderBy("row_id").collect()]
    assert got == list(ok.values()) + [None] * len(bad)


def test_category_and_gender(spark, rules):
    cats = {"SC": "SC", "S.C.": "SC", "3-ST": "ST", "obc": "OBC", "OBC, Minority": "OBC", "GEN": "General",
            "genral": "General", "Minority": "Minority", "minrity": "Minority", "Secondary": "Unspecified", "": "Unspecified"}
    gens = {"MALE": "Male", "Male": "Male", "female": "Female", "RFEMALE": "Female", "Transgender": "Transgender",
            "M": "Unspecified", "": "Unspecified"}
    c = _one_col(spark, list(cats)).select("row_id", S.standard_label("v", rules, "category").alias("x"))
    assert [r.x for r in c.orderBy("row_id").collect()] == list(cats.values())
    g = _one_col(spark, list(gens)).select("row_id", S.standard_label("v", rules, "gender").alias("x"))
    assert [r.x for r in g.orderBy("row_id").collect()] == list(gens.values())


REASON_CASES = [
    (L.NOT_STUDYING, "married, poor economic condition", "Marriage", "Financial Problem", "Financial Problem"),
    (L.NOT_STUDYING, "not interested, doing labour", "Migrated for Labour/Work", "Migrated for Labour/Work",
     "Refused to Continue Studies"),
    (L.NOT_STUDYING, "not interested", "Refused to Continue Studies", "Other", "Refused to Continue Studies"),
    # The stored pack tests the household rule ("at home") before the health
    # rule ("ill", which "still" also contains), so household wins.
    (L.NOT_STUDYING, "still at home", "Household / Domestic Responsibility", "Household / Domestic Responsibility",
     "Household / Domestic Responsibility"),
    (L.NOT_STUDYING, "still ill", "Health / Medical Reason", "Health / Medical Reason", "Health / Medical Reason"),
    (L.NOT_STUDYING, "dropout", "Other Reason", "Other", "Other"),
    ("Unclear", "wrong number, call not received", "Wrong / Invalid Number", "Call Not Received", "Call Not Received"),
    ("Unclear", "switched off", "Switched Off / Not Reachable", "Wrong Number / Switched Off",
     "Switched Off / Not Reachable"),
    ("Unclear", "did not share", "Refused to Share Information", "Refused to Share Information",
     "Refused to Share Information"),
    ("Unclear", "---", "Unclear Reason", "Other", "Other"),
    ("Unclear", "", "Yet to be Contacted", "Yet to be Contacted", "Yet to be Contacted"),
]


def test_reason_profiles(spark, rules):
    df = spark.createDataFrame(
        [(i, st, text) for i, (st, text, *_r) in enumerate(REASON_CASES)], "row_id long, sf string, t string"
    )
    bucket = F.when(F.col("sf") == L.NOT_STUDYING, F.lit(L.B_NOT_STUDYING)).otherwise(F.lit(L.B_UNCLEAR))
    out = df.select(
        "row_id",
        reason_for_answer(rules, "fact", F.col("sf"), F.col("t"), F.lit("")).alias("fact"),
        reason_for_bucket(rules, "dashboard", bucket, F.col("t"), F.lit("")).alias("dash"),
        reason_for_bucket(rules, "detailed", bucket, F.col("t"), F.lit("")).alias("det"),
    ).orderBy("row_id")
    for row, (_s, _t, fact, dash, det) in zip(out.collect(), REASON_CASES):
        assert (row.fact, row.dash, row.det) == (fact, dash, det)


def test_round1_exact_matches_python_round(spark):
    rnd = random.Random(7)
    pairs = [(n, d) for d in range(1, 400) for n in range(0, d + 1, max(1, d // 37))]
    pairs += [(rnd.randrange(0, 10**6), rnd.randrange(1, 10**6)) for _ in range(3000)]
    pairs += [(1, 8), (3, 8), (5, 8), (1, 40), (3, 40), (1, 16), (7, 16)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round1_exact(F.col("n") / F.col("d") * 100.0).alias("r")).collect()
    for row in got:
        assert row.r == round(row.n / row.d * 100, 1), (row.n, row.d)


def test_other_rounding_rules(spark):
    import numpy as np

    pairs = [(n, d) for d in range(1, 300) for n in range(0, d + 1, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        round1_rint(F.col("n") / F.col("d") * 100.0).alias("r"),
        pct_half_up(F.col("n"), F.col("d")).alias("h"),
    ).collect()
    for row in got:
        assert row.r == float(np.rint(row.n / row.d * 100 * 10) / 10)
        assert row.h == float(np.floor(row.n / row.d * 1000 + 0.5) / 10)


def test_serial_is_gap_free_and_partition_independent(spark):
    # Made-up ids with gaps and negatives.
    ids = random.Random(3).sample(range(-5000, 50000), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    expected = {v: k + 1 for k, v in enumerate(sorted(ids))}
    for parts in (1, 3, 8):
        got = {r.row_id: r.sr_no for r in add_serial(df.repartition(parts), ["row_id"], partitions=parts).collect()}
        assert got == expected
