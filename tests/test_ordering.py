"""Scalable numberings against plain single-window or Python versions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracewell.operators import roster as RO
from tracewell.operators.ordering import add_serial_within
from tracewell.plans import sheet as SH
from tracewell.sources import tables as T


def test_school_positions_match_window(spark, sf001):
    got = RO.school_directory(T.target_students(spark, sf001))
    w = Window.partitionBy("district").orderBy(F.collate(F.col("school"), "UNICODE"), "udise", "school")
    want = got.drop("position").withColumn("position", F.row_number().over(w).cast("long"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count()


def test_serial_within_handles_one_hot_key(spark):
    # Made-up rows: one key holds most rows.
    rows = [("hot" if i % 10 else f"k{i % 7}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {(r.k, r.v): r.position for r in add_serial_within(df, ["k"], ["v"]).collect()}
    for key in {k for k, _v in rows}:
        vals = sorted(v for k, v in rows if k == key)
        assert [got[(key, v)] for v in vals] == list(range(1, len(vals) + 1))


def test_leaderboard_and_top_bottom(spark, sf001):
    bd = SH.district_breakdown(spark, sf001).collect()
    board = SH.leaderboard_of(spark.createDataFrame(bd), "", "total").orderBy("rank").collect()
    expected = sorted(bd, key=lambda r: (-r.total, r.district_name))
    assert [r.district_name for r in board] == [r.district_name for r in expected]
    assert [r.rank for r in board] == list(range(1, len(bd) + 1))
    ganj = SH.leaderboard_of(spark.createDataFrame(bd), "ganj", "total").collect()
    assert {r.district_name for r in ganj} == {r.district_name for r in bd if "ganj" in r.district_name.lower()}
    tb = SH.top_bottom_of(spark.createDataFrame(bd)).collect()
    ranked = sorted([r for r in bd if r.total > 0], key=lambda r: (-r.verification_rate_pct, r.district_name))
    top = [r.district_name for r in sorted((r for r in tb if r.group == "Top 5"), key=lambda r: r.position)]
    bottom = [r.district_name for r in sorted((r for r in tb if r.group == "Bottom 5"), key=lambda r: r.position)]
    assert top == [r.district_name for r in ranked[:5]]
    assert bottom == [r.district_name for r in ranked[::-1][:5]]


def test_top_bottom_small_lists(spark):
    rows = [(f"D{i}", 10, float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "district_name string, total long, verification_rate_pct double")
    tb = SH.top_bottom_of(df).collect()
    assert sum(1 for r in tb if r.group == "Top 5") == 5 and sum(1 for r in tb if r.group == "Bottom 5") == 5
    tb5 = SH.top_bottom_of(df.limit(5)).collect()
    assert sum(1 for r in tb5 if r.group == "Bottom 5") == 0


def test_coverage_serial(spark, sf001):
    cov = SH.district_coverage(spark, sf001).orderBy("serial").collect()
    names = [r.district_name for r in cov]
    assert names == sorted(names)
    assert [r.serial for r in cov] == list(range(1, len(cov) + 1))
    master = {r.district for r in T.district_master(spark, sf001).collect()}
    assert master <= set(names)
