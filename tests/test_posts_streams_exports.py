"""Exact post parsing, streams over files and folders, and what exports keep."""

from __future__ import annotations

import json
import os
import shutil
import tempfile
from datetime import datetime
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from tracewell.operators import collection as CO
from tracewell.operators import reconcile as RC
from tracewell.operators import roster as RO
from tracewell.plans import collection, publish, streams
from tracewell.sources.tables import FORM_POSTS_SCHEMA, ROSTER_SCHEMA
from tracewell.streaming import intake
from tracewell.workspace import current

NOW = datetime(2026, 7, 1, 9, 30, 0, 123456)


def _body(pen, mobile='"x"', **more):
    # A made-up student.
    payload = {"district": "D", "school": "S", "studentName": "N", "pen": pen, "currentStatus": "Studying"} | more
    return json.dumps({"action": "submit", "payload": payload})[:-2] + f', "mobile": {mobile}}}}}'


def _posts(spark, bodies):
    return spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)], FORM_POSTS_SCHEMA)


def _folder(spark, sf, posts=None):
    """A table folder whose posts are a folder of part files."""
    root = tempfile.mkdtemp(prefix="posts-")
    os.symlink(f"{sf}/target_students.parquet", f"{root}/target_students.parquet")
    posts = posts if posts is not None else spark.read.parquet(f"{sf}/form_posts.parquet")
    posts.repartition(5).write.parquet(f"{root}/form_posts.parquet")
    return root


def test_numbers_keep_their_text(spark):
    bodies = [_body("1", "9876543210.0"), _body("2", "98"), _body("3", "1e3", remarks=':5, "-2.50" 7.0'), _body("4", "true")]
    rows = CO.shape_submissions(_posts(spark, bodies)).orderBy("seq").collect()
    assert [r.mobile for r in rows] == ["9876543210.0", "98", "1e3", "true"]
    assert rows[2].remarks == ':5, "-2.50" 7.0'


def test_only_a_whole_json_object_is_accepted(spark):
    good = _body("1")
    bodies = [good, good + " x", good + good, good.replace('"', "'"), f"[{good}]", good[:-1], "", " " + good + "\n"]
    rows = CO.parse_posts(_posts(spark, bodies)).orderBy("post_id").collect()
    assert [r.parse_error for r in rows] == [None] + ["malformed"] * 6 + [None]


def test_streams_read_a_folder_and_a_replaced_file(spark, sf0001):
    expected = collection.collection(spark, sf0001).select("pen", "seq").collect()
    root = _folder(spark, sf0001)
    assert sorted(streams.submission_stream(spark, root).select("pen", "seq").collect()) == sorted(expected)
    assert streams.progress_stream(spark, root).first().collected == len(expected)
    single = tempfile.mkdtemp(prefix="posts-")
    path = f"{single}/form_posts.parquet"
    for bodies in ([_body("1")], [_body("2"), _body("3")]):
        parts = tempfile.mkdtemp(prefix="posts-") + "/x"
        _posts(spark, bodies).coalesce(1).write.parquet(parts)
        shutil.copy(next(f"{parts}/{f}" for f in os.listdir(parts) if f.endswith(".parquet")), path)
        crc = f"{single}/.form_posts.parquet.crc"
        assert not os.path.exists(crc)
        found = {r.pen for r in streams.submission_stream(spark, single).collect()}
        assert found == {json.loads(b)["payload"]["pen"] for b in bodies}


def test_a_batch_of_rejected_posts_only(spark, sf0001):
    root = _folder(spark, sf0001, _posts(spark, ["no json", "{}"]))
    assert streams.progress_stream(spark, root).first().collected == 0


def test_every_upsert_writes_a_snapshot_of_its_own(spark, sf0001):
    first = collection.submission_upsert(spark, sf0001)
    n = first.count()
    assert collection.submission_upsert(spark, sf0001).count() == n == first.count()


def test_csv_exports_keep_outer_blanks(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    publish._write_csv_and_parquet(spark.createDataFrame([(" Asha ",)], "name string"), path)
    assert spark.read.option("header", True).csv(current(spark, f"{path}/csv")).first().name == " Asha "


def test_the_dashboard_keeps_microseconds(spark, sf0001):
    assert publish.dashboard_document(spark, sf0001, NOW).first().generated_at == NOW


def test_an_empty_roster_has_a_total(spark):
    rows = RO.roster_counts(spark.createDataFrame([], ROSTER_SCHEMA)).collect()
    assert [(r.level, r.students) for r in rows] == [("all", 0)]


def test_roster_shards_name_their_district_in_every_object(spark, sf0001):
    rows = collection.district_roster_shards(spark, sf0001).select("district", F.input_file_name().alias("file")).collect()
    assert all(json.loads(line)["district"] == r.district for r in rows[:20] for line in open(unquote(urlparse(r.file).path)))


def test_form_schools_by_code_or_name(spark):
    blank = ("",) * 9
    rows = [(1, "D", "B", "01", "Old name", *blank), (2, "D", "B", "01", "New name", *blank), (3, "D", "B", "", "Old name ", *blank), (4, "D", "B", "02", " ", *blank)]
    rows = [r[: len(ROSTER_SCHEMA)] + ("",) * (len(ROSTER_SCHEMA) - len(r)) for r in rows]
    found = RO.form_schools(spark.createDataFrame(rows, ROSTER_SCHEMA)).orderBy("position").collect()
    assert [(r.value, r.school, r.position) for r in found] == [("01", "Old name", 1), ("Old name", "Old name", 2)]


def test_equal_studying_rows_are_not_numbered(spark):
    keys = {c: "" for c in RC.KEY_COLUMNS}
    rows = [{"workbook": "w", "tab": "t", "row_no": i, "role": role, **keys} for i, role in enumerate(["studying"] * 30 + ["not_studying", "death"])]
    marks = RC.overlay_marks(spark.createDataFrame(rows))
    found = marks.select("role", "rn", "D").distinct().collect()
    assert {tuple(r) for r in found} == {("studying", None, 0), ("not_studying", 1, 1)}
    numbering = [line for line in marks._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [row_number" in line]
    assert len(numbering) == 1


def test_segments_merge_and_unneeded_ones_go(spark):
    land, out = tempfile.mkdtemp(prefix="posts-"), tempfile.mkdtemp(prefix="intake-")
    for i in range(5):
        # Made-up students: one corrected in every batch, and one new in each.
        posts = [(2 * i, NOW, _body("1", studentName=f"N{i}")), (2 * i + 1, NOW, _body(f"new{i}"))]
        spark.createDataFrame(posts, FORM_POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(land)
    intake.run_intake(spark, land, out, max_files_per_trigger=1, fanout=2)
    kept = sorted(name.split("=")[1] for name in os.listdir(f"{out}/collection"))
    assert [tuple(map(int, name.split("-"))) for name in kept] == [(0, 3), (4, 4)]
    rows = {r.pen: r.student_name for r in intake.current_collection(spark, out).collect()}
    assert rows == {"1": "N4"} | {f"new{i}": "N" for i in range(5)}


def test_a_half_written_merge_is_not_read(spark):
    land, out = tempfile.mkdtemp(prefix="posts-"), tempfile.mkdtemp(prefix="intake-")
    for i in range(3):
        post = spark.createDataFrame([(i, NOW, _body(str(i)))], FORM_POSTS_SCHEMA)
        post.coalesce(1).write.mode("append").parquet(land)
    intake.run_intake(spark, land, out, max_files_per_trigger=1)
    os.makedirs(intake._segment(out, 0, 2))
    assert {r.pen for r in intake.current_collection(spark, out).collect()} == {"0", "1", "2"}


def test_progress_over_many_small_batches(spark, sf0001):
    """Whatever the batches, the figures equal those of all posts at once."""
    posts = spark.read.parquet(f"{sf0001}/form_posts.parquet")
    land, out = tempfile.mkdtemp(prefix="posts-"), tempfile.mkdtemp(prefix="intake-")
    posts.repartition(5).write.mode("append").parquet(land)
    roster = spark.read.parquet(f"{sf0001}/target_students.parquet")
    intake.run_intake(spark, land, out, roster=roster, max_files_per_trigger=1, fanout=2)
    assert intake.current_progress(spark, out).collect() == collection.collection_summary(spark, sf0001).collect()
    assert sorted(intake.current_progress(spark, out, "districts").collect()) == sorted(collection.collection_by_district(spark, sf0001).collect())
