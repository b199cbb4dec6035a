"""Rule reviews, district name suggestions, answer history, re-imported reports, nightly run."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from tracewell.operators import collection as CO
from tracewell.operators import labels as L
from tracewell.plans import answers, collection, publish, reviews, sheet
from tracewell.sources import tables as T
from tracewell.workspace import current, job_dir

LABELS = ["status_category", "willingness_category", "death_flag"]


def _history(rows):
    """Periods of (answer, submissions, first time) per PEN, one post after another."""
    out = {}
    per_pen = defaultdict(dict)
    for r in rows:
        per_pen[r.pen][r.seq] = r
    for pen, posts in per_pen.items():
        ordered = sorted(posts.values(), key=lambda r: (r.updated_at, r.seq))
        runs = [list(g) for _, g in groupby(ordered, key=lambda r: (r.current_status, r.willing, r.mode, r.reason))]
        for k, run in enumerate(runs):
            until = runs[k + 1][0].updated_at if k + 1 < len(runs) else None
            first = run[0]
            out[pen, k + 1] = (first.current_status, first.willing, first.mode, first.reason, first.updated_at, until, len(run), first.collected_by)
    return out


def _found(history):
    return {(r.pen, r.version): tuple(r[2:]) for r in history.collect()}


def test_history_matches_a_walk_over_all_posts(spark, sf0001):
    accepted = CO.accepted(T.form_posts(spark, sf0001), distinct=False)
    assert _found(collection.answer_history(spark, sf0001)) == _history(accepted.collect())


def test_an_answer_that_returns_starts_a_new_period(spark):
    # Made-up submissions: a retry, a late post (seq 5) and a copy of seq 2.
    start = datetime(2026, 7, 1)
    posts = [(1, 0, "Studying"), (2, 1, "Not Studying"), (2, 1, "Not Studying"), (3, 2, "Not Studying"), (4, 4, "Studying"), (5, 3, "Studying")]
    rows = [["p"] + [""] * 13 + [status] + [""] * 5 + [start + timedelta(hours=hour), seq] for seq, hour, status in posts]
    found = CO.answer_history(spark.createDataFrame(rows, CO.collection_schema())).orderBy("version").collect()
    assert [(r.current_status, r.submissions) for r in found] == [("Studying", 1), ("Not Studying", 2), ("Studying", 2)]
    assert [r.valid_to for r in found] == [start + timedelta(hours=1), start + timedelta(hours=3), None]


def test_rule_changes(spark, sf0001):
    rules, phrases = T.rule_patterns(spark, sf0001), T.confirmed_phrases(spark, sf0001)
    assert reviews.rule_change_report(spark, sf0001, rules, phrases).count() == 0
    fewer = rules.where("family != 'death'")
    changed = reviews.rule_change_report(spark, sf0001, fewer, phrases).collect()
    dead = {r.row_id for r in answers.flag_deaths(spark, sf0001).where(F.col("death_flag") != "").collect()}
    assert dead and dead <= {r.row_id for r in changed}
    assert all((r.death_before, r.death_after) == (L.DEATH_REPORTED, "") for r in changed)
    counts = spark.read.parquet(current(spark, f"{job_dir(spark, 'rule_change_report', sf0001)}/status_counts")).agg(F.sum("before"), F.sum("after")).first()
    assert set(counts) == {T.survey_responses(spark, sf0001).count()}


def test_agreement_counts_every_typed_label(spark, sf0001):
    pairs = reviews.classifier_agreement(spark, sf0001).collect()
    own = {r.row_id: r.status_category for r in answers.classify_responses(spark, sf0001).collect()}
    typed = [(r.status_category.strip(), own[r.row_id]) for r in T.survey_responses(spark, sf0001).collect() if (r.status_category or "").strip()]
    assert {(r.reviewer_label, r.classifier_label): r.answers for r in pairs} == Counter(typed)
    of_label = Counter(a for a, _ in typed)
    assert all(r.share == r.answers / of_label[r.reviewer_label] for r in pairs)
    written = spark.read.parquet(current(spark, f"{job_dir(spark, 'classifier_agreement', sf0001)}/differences"))
    assert written.count() == sum(a != b for a, b in typed)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_districts(spark, sf0001):
    master = sorted(r.district for r in T.district_master(spark, sf0001).collect())
    names = Counter(r.district for r in answers.canonical_districts(spark, sf0001).collect())
    found = {r.typed_name: r for r in reviews.alias_suggestions(spark, sf0001).collect()}
    assert {n for n in names if n != "Unknown" and n not in master} <= found.keys()
    assert found and not found.keys() & set(master)
    for name, r in found.items():
        far = [_distance(name, m) for m in master]
        assert r.export_rows == names[name] and r.export_rows + r.sheet_rows > 0
        assert r.distance == min(far) and r.candidates == [m for m, d in zip(master, far) if d == r.distance]


def test_labels_of_reimported_reports(spark, sf0001):
    # Made-up sheets: one workbook with labels in the template's words, one without any.
    head = ["District Name", "Student Name", "Current Status", "Status Category", "Willing to Resume Studies"]
    tab, ns = "Known - Not Studying", L.NOT_STUDYING
    labelled = [["x", "A", "padh raha hai", "Death Case", ""], ["x", "", "", ns, "No"], ["x", "C", "", ns, "Yes"], ["", "D", "", "", ""]]
    cells = [("one", i, row) for i, row in enumerate([head, *labelled], 1)] + [("two", 1, head[:3]), ("two", 2, ["x", "E", "shaadi ho gayi"])]
    root = tempfile.mkdtemp(prefix="reports-")
    for name in ("rule_patterns", "confirmed_phrases", "district_aliases"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{root}/{name}.parquet")
    rows = [(k, workbook, tab, i, row) for k, (workbook, i, row) in enumerate(cells)]
    spark.createDataFrame(rows, "cell_row_id long, workbook string, tab string, row_no int, cells array<string>").write.parquet(f"{root}/tab_cells.parquet")
    found = publish.report_fact_export(spark, root).orderBy("workbook", "row_no").collect()
    assert [(r.current_status_simple, r.willing_to_resume, r.death_flag) for r in found[:4]] == [
        ("Deceased", "N/A", L.DEATH_REPORTED), ("Not Studying", "No", ""), ("Not Studying", "Yes", ""), ("Unclear", "N/A", "")]
    assert found[4].current_status_simple == "Not Studying"
    assert [r.student_name for r in found] == ["A", None, "C", "D", "E"]
    assert found[0].block_name == "Unknown Block"
    assert all(r.is_studying + r.is_not_studying + r.is_unclear + r.is_deceased == 1 for r in found)


def test_nightly_run_writes_what_the_single_jobs_give(spark, sf0001):
    manifest = {(r.step, r.table): r.rows for r in publish.nightly_refresh(spark, sf0001).collect()}
    survey, rows = T.survey_responses(spark, sf0001).count(), sheet.union_tabs(spark, sf0001).count()
    assert manifest["classify", "classified"] == manifest["bi_export", "fact"] == manifest["template", "feed"] == survey
    assert manifest["reconcile", "reconciled"] == manifest["master_raw", "master_raw"] == manifest["tracking", "tracking"] == rows
    assert manifest["dashboard", "document"] == 1
    fact, alone = spark.read.parquet(current(spark, f"{job_dir(spark, 'bi_fact_export', sf0001)}/fact/parquet")), answers.build_fact(spark, sf0001)
    assert fact.exceptAll(alone).count() == 0 and fact.count() == alone.count()
    tabs = {r.tab: r.rows for r in publish.dashboard_sheet_publish(spark, sf0001).collect()}
    assert tabs == {table: n for (step, table), n in manifest.items() if step == "dashboard_sheet"} and tabs["kpi"] == 1
    officer = {r.tab: r.rows for r in publish.district_reason_sheets(spark, sf0001).collect()}
    assert officer == {table: n for (step, table), n in manifest.items() if step == "officer_sheets"} and officer["class_analysis"] == 8
