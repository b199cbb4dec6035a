"""Stored tables: versions, the reconciled sheet that reports share, and roster pages."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tracewell.operators import reconcile as RC
from tracewell.plans import collection, sheet
from tracewell.workspace import current, input_version, publish


def test_readers_keep_their_version_while_a_rerun_writes_or_fails(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    assert current(spark, path) is None
    first = spark.read.parquet(publish(spark.range(5), path))
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish(broken, path)
    assert spark.read.parquet(current(spark, path)).count() == 5
    publish(spark.range(7), path)
    assert spark.read.parquet(current(spark, path)).count() == 7
    assert first.count() == 5


def _copy_of(spark, source: str, *tables: str) -> str:
    root = tempfile.mkdtemp(prefix="tables-")
    for table in tables:
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    return root


def test_an_unchanged_sheet_is_reconciled_once(spark, sf0001, monkeypatch):
    root = _copy_of(spark, sf0001, "tab_cells", "rule_patterns", "district_aliases")
    runs, reconcile = [], RC.reconcile
    monkeypatch.setattr(RC, "reconcile", lambda *a: runs.append(1) or reconcile(*a))
    total = sheet.status_summary(spark, root).first().total
    assert sheet.district_breakdown(spark, root).agg(F.sum("total")).first()[0] == total
    assert len(runs) == 1
    before = input_version(spark, f"{root}/tab_cells.parquet")
    cells = spark.read.parquet(f"{root}/tab_cells.parquet")
    again = cells.select((F.col("cell_row_id") + 10**12).alias("cell_row_id"), F.concat("workbook", F.lit(" copy")).alias("workbook"), "tab", "row_no", "cells")
    again.write.mode("append").parquet(f"{root}/tab_cells.parquet")
    assert input_version(spark, f"{root}/tab_cells.parquet") != before
    assert sheet.status_summary(spark, root).first().total == 2 * total
    assert len(runs) == 2


def test_pages_hold_the_roster_once_in_order(spark, sf0001, monkeypatch):
    monkeypatch.setattr(collection, "PAGE_ROWS", 100)
    root = _copy_of(spark, sf0001, "target_students", "form_posts")
    roster = spark.read.parquet(f"{root}/target_students.parquet").orderBy("row_id").collect()
    status = {r.row_id: r for r in collection.roster_with_status(spark, root).collect()}
    pages = collection.roster_page_store(spark, root).orderBy("page").collect()
    for page in pages:
        rows = roster[100 * page.page : 100 * page.page + 100]
        recorded = sum(status[r.row_id].current_status != "" for r in rows)
        assert tuple(page)[1:] == (rows[0].row_id, rows[-1].row_id, len(rows), recorded)
    assert sum(p.students for p in pages) == len(roster)
    for offset, limit in [(0, 0), (-5, 7), (95, 120), (len(roster) - 3, 10), (len(roster), 10)]:
        found = collection.page_roster(spark, root, offset, limit)
        start = max(offset, 0)
        expected = roster[start : start + (limit or 100)]
        rows = found.orderBy("position").collect()
        assert [(r.position, r.row_id, r.student_name) for r in rows] == [(start + i, r.row_id, r.student_name.strip()) for i, r in enumerate(expected)]
        assert [(r.current_status, r.willing) for r in rows] == [(status[r.row_id].current_status, status[r.row_id].willing) for r in expected]
        folders = {os.path.dirname(f) for f in found.inputFiles()}
        asked = range(start // 100, (start + (limit or 100) - 1) // 100 + 1)
        assert len(folders) == len([page for page in asked if page < len(pages)])
