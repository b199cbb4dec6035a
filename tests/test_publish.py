"""Sinks: stored tables, CSV exports, shards and the dashboard document."""

from __future__ import annotations

import csv
import glob
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from tracewell.plans import answers, collection, publish
from tracewell.sources import tables as T
from tracewell.workspace import current, job_dir


def test_roster_load_round_trip(spark, sf001):
    stored = collection.roster_load(spark, sf001)
    src = T.target_students(spark, sf001)
    assert stored.count() == src.count()
    # Values other than the four keys are kept exactly (leading zeros, Hindi).
    cols = ["row_id", "mobile", "student_name", "father_name", "academic_year"]
    assert stored.select(*cols).exceptAll(src.select(*cols)).count() == 0
    assert stored.where(F.col("udise").startswith("0")).count() > 0
    again = collection.roster_load(spark, sf001)
    assert again.count() == src.count()


def test_district_shards_hold_one_district_each(spark, sf001):
    rows = collection.district_roster_shards(spark, sf001)
    out = current(spark, f"{job_dir(spark, 'roster_shards', sf001)}/shards")
    folders = [d for d in os.listdir(out) if d.startswith("district_folder=")]
    assert folders
    one = sorted(folders)[0]
    shard = spark.read.json(os.path.join(out, one))
    district = rows.where(F.col("row_id").isin([r.row_id for r in shard.select("row_id").collect()]))
    assert district.select("district").distinct().count() == 1
    assert shard.count() == district.count()


def test_bi_fact_csv_matches_parquet(spark, sf001):
    fact = publish.bi_fact_export(spark, sf001)
    out = job_dir(spark, "bi_fact_export", sf001)
    csv_rows = T.read_csv_export(spark, current(spark, f"{out}/fact/csv"), fact.schema)
    assert csv_rows.exceptAll(fact).count() == 0 and fact.exceptAll(csv_rows).count() == 0
    assert not {"address", "mobile_no", "current_status", "remark"} & set(csv_rows.columns)
    assert fact.count() == T.survey_responses(spark, sf001).count()
    one = fact.select(F.col("is_studying") + F.col("is_not_studying") + F.col("is_unclear") + F.col("is_deceased"))
    assert {r[0] for r in one.collect()} == {1}


def test_leaderboard_file(spark, sf001):
    rows = publish.leaderboard_export(spark, sf001, as_of=date(2026, 8, 10))
    path = os.path.join(job_dir(spark, "leaderboard", sf001), "district_verification_leaderboard_2026-08-10.csv")
    with open(path, newline="", encoding="utf-8") as f:
        text = f.read()
    lines = text.splitlines()
    assert lines[0].startswith('"District Name","Total Surveyed"')
    assert all(line.startswith('"') and line.endswith('"') for line in lines)
    parsed = list(csv.reader(lines))
    assert len(parsed) - 1 == rows.count()
    assert [int(r[1]) for r in parsed[1:]] == [r.total for r in rows.orderBy("rank").collect()]


def test_classify_exports_rerun_replaces(spark, sf001):
    first = publish.classify_exports(spark, sf001).count()
    second = publish.classify_exports(spark, sf001)
    assert second.count() == first == T.survey_responses(spark, sf001).count()
    labels = answers.classify_responses(spark, sf001)
    assert second.select("row_id", "status_category", "willingness_category", "death_flag").exceptAll(labels).count() == 0
    subsets = glob.glob(os.path.join(job_dir(spark, "classify_exports", sf001), "subsets", "subset=*"))
    assert {os.path.basename(s) for s in subsets} <= {
        "subset=studying", "subset=not_studying", "subset=garbage_unclear", "subset=unwilling", "subset=death"
    }


def test_dashboard_document_shape(spark, sf001):
    doc = publish.dashboard_document(spark, sf001, generated_at=datetime(2026, 8, 10, 12, 0, 0)).collect()
    assert len(doc) == 1
    d = doc[0]
    assert d.summary.total == sum(x.total for x in d.districts)
    assert d.willingness.willing + d.willingness.unwilling == d.summary.not_studying
    assert [r.label for r in d.reason_breakdown][-1] == "Other"
    assert sum(r["count"] for r in d.reason_breakdown) == d.summary.total - d.summary.studying
    pct = [x.unclear_pct for x in d.districts]
    assert pct == sorted(pct, reverse=True)


def test_tracking_reads_stored_master_raw(spark, sf001):
    mr = publish.master_raw_publish(spark, sf001)
    n = mr.count()
    assert sorted(r.sr_no for r in mr.select("sr_no").collect()) == list(range(1, n + 1))
    tr = publish.tracking_template(spark, sf001)
    assert tr.count() == n and len(tr.columns) == 33
    assert set(r.gender for r in tr.select("gender").distinct().collect()) <= {"MALE", "FEMALE", "OTHER", ""}
