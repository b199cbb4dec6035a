"""Collection jobs against their reference SQL (DuckDB) over the stored tables."""

from __future__ import annotations

import os

import pytest

from reference_rows import duck_views, same_rows
from tracewell.plans import collection, collection_sql

CASES = [
    (collection.validate_required, collection_sql.VALIDATE_REQUIRED_SQL),
    (collection.rejected_submissions, collection_sql.REJECTED_SUBMISSIONS_SQL),
    (collection.collection_summary, collection_sql.COLLECTION_SUMMARY_SQL),
    (collection.collection_by_district, collection_sql.COLLECTION_BY_DISTRICT_SQL),
    (collection.roster_with_status, collection_sql.ROSTER_WITH_STATUS_SQL),
    (collection.roster_counts, collection_sql.ROSTER_COUNTS_SQL),
    (collection.duplicate_pen_report, collection_sql.DUPLICATE_PEN_REPORT_SQL),
    (collection.shape_submissions, collection_sql.SHAPE_SUBMISSIONS_SQL),
    (collection.validate_skip_logic, collection_sql.VALIDATE_SKIP_LOGIC_SQL),
    (collection.submission_upsert, collection_sql.SUBMISSION_UPSERT_SQL),
    (collection.collection_reasons, collection_sql.COLLECTION_REASONS_SQL),
    (collection.school_progress, collection_sql.SCHOOL_PROGRESS_SQL),
    (collection.district_collection_progress, collection_sql.DISTRICT_COLLECTION_PROGRESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck_views(root)
    assert same_rows(query(spark, root), con.execute(sql).df())
