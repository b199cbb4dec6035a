"""Form-post intake, the PEN upsert, roster lookups and the stream."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tracewell.operators import collection as CO
from tracewell.operators import roster as RO
from tracewell.sources.tables import FORM_POSTS_SCHEMA, ROSTER_COLUMNS, ROSTER_SCHEMA
from tracewell.streaming import intake

T0 = datetime(2026, 7, 1, 9, 0, 0)


def _payload(pen, status, willing="", mode="", reason="", name=None):
    # Made-up student for the test.
    return {
        "district": "D1", "block": "B1", "udise": "0900000000" + pen[-1:] if pen else "", "school": "School",
        "pen": pen, "studentName": name or f"Student {pen}", "sex": "Male", "mobile": "", "motherName": "",
        "fatherName": "", "subStatus": "", "studentClass": 8, "eligibleClass": "9", "academicYear": "2025-26",
        "currentStatus": status, "willing": willing, "mode": mode, "reason": reason, "collectedBy": "",
        "remarks": "",
    }


# The submission sequence: (seq, pen, status, willing, mode, reason)
SEQUENCE = [
    (1, "A", "Not Studying", "No", "", "Marriage"),
    (2, "B", "Not Studying", "Yes", "NIOS", ""),
    (3, "A", "Studying", "", "", ""),
    (4, "C", "Not Studying", "No", "", "Death"),
    (5, "", "Studying", "", "", ""),
    (6, "D", "Not Studying", "Yes", "", ""),
]


def _posts(spark, extra=()):
    rows = [
        (seq, T0 + timedelta(minutes=seq), json.dumps({"action": "submit", "payload": _payload(pen, st, w, m, r)}))
        for seq, pen, st, w, m, r in SEQUENCE
    ]
    rows += list(extra)
    return spark.createDataFrame(rows, FORM_POSTS_SCHEMA)


def _roster(spark):
    rows = [(i, "D1", "B1", "09000000001", "School", p, f"Student {p}") + ("",) * 8 for i, p in enumerate("ABCDE")]
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def test_sequence_final_state(spark):
    posts = _posts(spark)
    coll = CO.upsert(None, CO.accepted(posts))
    got = {r.pen: r for r in coll.collect()}
    assert sorted(got) == ["A", "B", "C"]
    assert got["A"].current_status == "Studying" and got["A"].reason == "" and got["A"].seq == 3
    s = RO.summary(coll, _roster(spark)).collect()[0].asDict()
    assert s == {
        "target_total": 5, "collected": 3, "studying": 1, "not_studying": 1, "deceased": 1, "willing": 1,
        "unwilling": 0, "mode_regular": 0, "mode_nios": 1, "collected_pct": 60.0, "studying_pct": 33.3,
        "not_studying_pct": 33.3,
    }
    reasons = {r.reason: r.students for r in RO.reasons(coll).collect()}
    assert reasons == {"Death": 1}
    badges = {r.pen: r.badge for r in RO.with_status(_roster(spark), coll).collect()}
    assert badges == {"A": "Studying", "B": "Not Studying", "C": "Death", "D": "Not recorded", "E": "Not recorded"}


def test_rejects_and_reasons(spark):
    extra = [
        (7, T0, '{"action": "submit", "payload": {"pen": "X"'),  # truncated JSON, made up
        (8, T0, json.dumps({"action": "summary", "payload": {}})),
        (9, T0, json.dumps({"action": "submit", "payload": "text"})),
        (10, T0, json.dumps({"action": "submit", "payload": _payload("E", "studying")})),
        (11, T0, json.dumps({"action": "submit", "payload": _payload("E", "Not Studying", "No", "", "Bored")})),
    ]
    rej = {r.post_id: r.reject_reason for r in CO.rejected(_posts(spark, extra)).collect()}
    assert rej == {
        5: "required_3", 6: "skip_mode", 7: "malformed", 8: "action", 9: "malformed", 10: "skip_status",
        11: "skip_reason",
    }


def test_shape_fields(spark):
    body = json.dumps({"action": "submit", "payload": {"pen": "  P1 ", "studentClass": 7, "willing": "Yes",
                                                        "currentStatus": "Studying", "mode": None}})
    posts = spark.createDataFrame([(1, T0, body), (1, T0, body)], FORM_POSTS_SCHEMA)
    rows = CO.shape_submissions(posts).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.pen == "P1" and r.student_class == "7" and r.willing == "" and r.mode == "" and r.district == ""


def test_late_post_loses_and_replay_is_harmless(spark):
    late = (20, T0 - timedelta(days=1), json.dumps({"action": "submit", "payload": _payload("A", "Not Studying", "Yes", "Regular")}))
    replay = (21, T0 + timedelta(minutes=3, seconds=5), json.dumps({"action": "submit", "payload": _payload("A", "Studying")}))
    coll = {r.pen: r for r in CO.upsert(None, CO.accepted(_posts(spark, [late, replay]))).collect()}
    assert coll["A"].current_status == "Studying" and coll["A"].seq == 21
    again = CO.upsert(CO.upsert(None, CO.accepted(_posts(spark))), CO.accepted(_posts(spark)))
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        tuple(r) for r in CO.upsert(None, CO.accepted(_posts(spark))).collect()
    )


def test_blank_pen_never_matches(spark):
    roster = spark.createDataFrame(
        [(1, "D1", "B", "u", "S", "", "N") + ("",) * 8, (2, "D1", "B", "u", "S", " A ", "M") + ("",) * 8],
        ROSTER_SCHEMA,
    )
    coll = CO.upsert(None, CO.accepted(_posts(spark)))
    got = {r.row_id: r.badge for r in RO.with_status(roster, coll).collect()}
    assert got == {1: "Not recorded", 2: "Studying"}


def test_stream_equals_batch_across_batches_and_restart(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "form_posts.parquet"))
    batch = CO.upsert(None, CO.accepted(posts))
    land = tempfile.mkdtemp(prefix="posts-landing-")
    out = tempfile.mkdtemp(prefix="posts-stream-")
    bounds = posts.agg(F.min("post_id"), F.max("post_id")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 4 + 1
    # First two slices, then stop; then the rest (with one slice delivered twice).
    def land_file(df, name):
        # One Parquet file per arrival, directly in the landing folder.
        tmp = tempfile.mkdtemp(prefix="posts-slice-")
        df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/x")
        part = [f for f in os.listdir(f"{tmp}/x") if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/x/{part}", f"{land}/{name}.parquet")

    def slice_(i):
        return posts.where((F.col("post_id") >= lo + i * step) & (F.col("post_id") < lo + (i + 1) * step))

    for i in range(2):
        land_file(slice_(i), f"part{i}")
    intake.run_intake(spark, land, out, glob="*.parquet", max_files_per_trigger=1, roster=None)
    first = intake.current_collection(spark, out).count()
    assert 0 < first < batch.count()
    for i in range(2, 5):
        land_file(slice_(i), f"part{i}")
    land_file(slice_(0), "replay")
    intake.run_intake(spark, land, out, glob="*.parquet", max_files_per_trigger=1, roster=None)
    streamed = intake.current_collection(spark, out)
    cols = CO.COLLECTION_COLUMNS
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0


def test_filter_roster(spark, sf001):
    roster = spark.read.parquet(os.path.join(sf001, "target_students.parquet"))
    kes = RO.filter_roster(roster, "KESRAVGANJ").collect()
    assert sorted(r.position for r in kes) == list(range(1, len(kes) + 1))
    assert all(r.district == "KESRAVGANJ" for r in kes)


def test_roster_counts_levels(spark, sf001):
    roster = spark.read.parquet(os.path.join(sf001, "target_students.parquet"))
    rows = RO.roster_counts(roster).collect()
    total = [r.students for r in rows if r.level == "all"]
    assert total == [roster.count()]
    assert sum(r.students for r in rows if r.level == "district") == roster.count()
    assert sum(r.students for r in rows if r.level == "school") == roster.count()
    assert set(ROSTER_COLUMNS) <= set(roster.columns)


def test_daily_progress_and_reject_summary(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "form_posts.parquet"))
    acc = CO.accepted(posts)
    days = CO.daily_progress(acc).orderBy("day").collect()
    assert sum(d.submissions for d in days) == acc.count()
    assert days[-1].students_collected == CO.upsert(None, acc).count()
    assert all(a.students_collected <= b.students_collected for a, b in zip(days, days[1:]))
    summary = CO.rejects_by_reason(CO.triage(posts))
    assert summary.agg(F.sum("posts")).collect()[0][0] == CO.rejected(posts).count()


def test_progress_stream_equals_batch_figures(spark, sf001):
    posts = spark.read.parquet(os.path.join(sf001, "form_posts.parquet"))
    roster = spark.read.parquet(os.path.join(sf001, "target_students.parquet"))
    batch = CO.upsert(None, CO.accepted(posts))
    land = tempfile.mkdtemp(prefix="posts-landing-")
    out = tempfile.mkdtemp(prefix="posts-progress-")
    ids = sorted(r.post_id for r in posts.select("post_id").distinct().collect())
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    for i in range(3):
        part = posts.where((F.col("post_id") >= cuts[i]) & (F.col("post_id") < cuts[i + 1]))
        tmp = tempfile.mkdtemp(prefix="posts-slice-")
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/x")
        name = [f for f in os.listdir(f"{tmp}/x") if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/x/{name}", f"{land}/slice{i}.parquet")
        intake.run_intake(spark, land, out, roster=roster, max_files_per_trigger=1)
    got = intake.current_progress(spark, out, "summary").collect()[0].asDict()
    want = RO.summary(batch, roster).collect()[0].asDict()
    assert got == want
    d_got = sorted(tuple(r) for r in intake.current_progress(spark, out, "districts").select(
        "district", "collected", "studying", "not_studying", "deceased").collect())
    d_want = sorted(tuple(r) for r in RO.by_district(batch).collect())
    assert d_got == d_want
    r_got = sorted(tuple(r) for r in intake.current_progress(spark, out, "reasons").select("reason", "students").collect())
    assert r_got == sorted(tuple(r) for r in RO.reasons(batch).collect())


def test_filter_roster_by_school_code_or_name(spark, sf001):
    roster = spark.read.parquet(os.path.join(sf001, "target_students.parquet"))
    kes = RO.trim_all(roster).where(F.col("district") == "KESRAVGANJ")
    top = kes.groupBy("udise").count().orderBy(F.col("count").desc(), "udise").first()
    by_code = RO.filter_roster(roster, "KESRAVGANJ", top.udise).collect()
    assert len(by_code) == top["count"]
    assert sorted(r.position for r in by_code) == list(range(1, len(by_code) + 1))
    name = kes.where(F.col("udise") == top.udise).first().school
    by_name = RO.filter_roster(roster, "KESRAVGANJ", name).collect()
    expected = kes.where((F.col("udise") == name) | (F.col("school") == name)).count()
    assert len(by_name) == expected
    assert RO.filter_roster(roster, "kesravganj").count() == 0
