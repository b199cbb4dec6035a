"""Spark plans against the reference SQL (DuckDB) over the same stored tables."""

from __future__ import annotations

import os

import pytest

from reference_rows import duck_views, same_rows
from tracewell.plans import answers, answers_sql, collection, collection_sql, publish, sheet_sql, streams

CASES = [
    (answers.classify_responses, answers_sql.CLASSIFY_RESPONSES_SQL),
    (answers.unclear_share_by_district, answers_sql.UNCLEAR_SHARE_BY_DISTRICT_SQL),
    (answers.canonical_districts, answers_sql.CANONICAL_DISTRICTS_SQL),
    (answers.clean_text, answers_sql.CLEAN_TEXT_SQL),
    (answers.match_rule_families, answers_sql.MATCH_RULE_FAMILIES_SQL),
    (answers.resolve_status, answers_sql.RESOLVE_STATUS_SQL),
    (answers.demote_contact_failures, answers_sql.DEMOTE_CONTACT_FAILURES_SQL),
    (answers.phrase_overrides, answers_sql.PHRASE_OVERRIDES_SQL),
    (answers.flag_deaths, answers_sql.FLAG_DEATHS_SQL),
    (answers.resolve_bare_numbers, answers_sql.RESOLVE_BARE_NUMBERS_SQL),
    (answers.fallback_to_remark, answers_sql.FALLBACK_TO_REMARK_SQL),
    (answers.split_willingness, answers_sql.SPLIT_WILLINGNESS_SQL),
    (answers.split_buckets, answers_sql.SPLIT_BUCKETS_SQL),
    (answers.district_pivot, answers_sql.DISTRICT_PIVOT_SQL),
    (answers.report_summary, answers_sql.REPORT_SUMMARY_SQL),
    (answers.standardize_class, answers_sql.STANDARDIZE_CLASS_SQL),
    (answers.standardize_category, answers_sql.STANDARDIZE_CATEGORY_SQL),
    (answers.standardize_gender, answers_sql.STANDARDIZE_GENDER_SQL),
    (answers.classify_if_missing, answers_sql.CLASSIFY_IF_MISSING_SQL),
    (answers.reporting_status, answers_sql.REPORTING_STATUS_SQL),
    (answers.reason_fact, answers_sql.REASON_FACT_SQL),
    (answers.willing_to_resume, answers_sql.WILLING_TO_RESUME_SQL),
    (answers.unwilling_reason, answers_sql.UNWILLING_REASON_SQL),
    (answers.display_districts, answers_sql.DISPLAY_DISTRICTS_SQL),
    (answers.fill_dimensions, answers_sql.FILL_DIMENSIONS_SQL),
    (answers.build_fact, answers_sql.BUILD_FACT_SQL),
    (answers.district_rates, answers_sql.DISTRICT_RATES_SQL),
    (answers.unclear_text_review, answers_sql.UNCLEAR_TEXT_REVIEW_SQL),
    (answers.rule_hits, answers_sql.RULE_HITS_SQL),
    (answers.add_serial_query, answers_sql.ADD_SERIAL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck_views(root)
    assert same_rows(query(spark, root), con.execute(sql).df())


LAYOUT_CASES = [
    (publish.classify_exports, answers_sql.CLASSIFY_EXPORTS_SQL),
    (publish.bi_fact_export, answers_sql.BI_FACT_EXPORT_SQL),
    (publish.template_feed_export, answers_sql.TEMPLATE_FEED_EXPORT_SQL),
    (publish.master_raw_publish, sheet_sql.MASTER_RAW_PUBLISH_SQL),
    (publish.tracking_template, sheet_sql.TRACKING_TEMPLATE_SQL),
    (collection.roster_load, collection_sql.ROSTER_LOAD_SQL),
    (collection.district_roster_shards, collection_sql.DISTRICT_ROSTER_SHARDS_SQL),
    (collection.page_roster, collection_sql.PAGE_ROSTER_SQL),
    (streams.submission_stream, collection_sql.SUBMISSION_STREAM_SQL),
    (streams.progress_stream, collection_sql.PROGRESS_STREAM_SQL),
    (publish.leaderboard_export, sheet_sql.LEADERBOARD_EXPORT_SQL),
    (collection.rejected_submissions_summary, collection_sql.REJECTED_SUBMISSIONS_SUMMARY_SQL),
    (collection.collection_daily_progress, collection_sql.COLLECTION_DAILY_PROGRESS_SQL),
]


@pytest.mark.parametrize("query,sql", LAYOUT_CASES, ids=[c[0].__name__ for c in LAYOUT_CASES])
def test_layouts_match_reference_sql(spark, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duck_views(root)
    assert same_rows(query(spark, root), con.execute(sql).df())
