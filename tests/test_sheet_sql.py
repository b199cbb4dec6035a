"""Sheet jobs against their reference SQL (DuckDB) over the stored tables."""

from __future__ import annotations

import os

import pytest

from reference_rows import duck_views, same_rows
from tracewell.plans import sheet, sheet_sql

CASES = [
    (sheet.detect_header, sheet_sql.DETECT_HEADER_SQL),
    (sheet.workbook_rows, sheet_sql.WORKBOOK_ROWS_SQL),
    (sheet.reconcile_sheet, sheet_sql.RECONCILE_SHEET_SQL),
    (sheet.status_summary, sheet_sql.STATUS_SUMMARY_SQL),
    (sheet.district_breakdown, sheet_sql.DISTRICT_BREAKDOWN_SQL),
    (sheet.reason_dashboard, sheet_sql.REASON_DASHBOARD_SQL),
    (sheet.reason_detailed, sheet_sql.REASON_DETAILED_SQL),
    (sheet.willingness_split, sheet_sql.WILLINGNESS_SPLIT_SQL),
    (sheet.reason_breakdown, sheet_sql.REASON_BREAKDOWN_SQL),
    (sheet.union_tabs, sheet_sql.UNION_TABS_SQL),
    (sheet.audit_studying, sheet_sql.AUDIT_STUDYING_SQL),
    (sheet.audit_unclear, sheet_sql.AUDIT_UNCLEAR_SQL),
    (sheet.overlay_deaths, sheet_sql.OVERLAY_DEATHS_SQL),
    (sheet.unmatched_deaths, sheet_sql.UNMATCHED_DEATHS_SQL),
    (sheet.districts_reporting, sheet_sql.DISTRICTS_REPORTING_SQL),
    (sheet.status_crosstab, sheet_sql.STATUS_CROSSTAB_SQL),
    (sheet.status_breakup, sheet_sql.STATUS_BREAKUP_SQL),
    (sheet.class_analysis, sheet_sql.CLASS_ANALYSIS_SQL),
    (sheet.district_coverage, sheet_sql.DISTRICT_COVERAGE_SQL),
    (sheet.reason_analysis, sheet_sql.REASON_ANALYSIS_SQL),
    (sheet.redact_records, sheet_sql.REDACT_RECORDS_SQL),
    (sheet.concat_report_sheets, sheet_sql.CONCAT_REPORT_SHEETS_SQL),
    (sheet.overlay_unwilling, sheet_sql.OVERLAY_UNWILLING_SQL),
    (sheet.reconcile_counts, sheet_sql.RECONCILE_COUNTS_SQL),
    (sheet.district_leaderboard, sheet_sql.DISTRICT_LEADERBOARD_SQL),
    (sheet.top_bottom_districts, sheet_sql.TOP_BOTTOM_DISTRICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck_views(root)
    assert same_rows(query(spark, root), con.execute(sql).df())
