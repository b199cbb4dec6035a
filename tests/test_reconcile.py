"""Multiset overlay and reconciliation of the sheet's bucket tabs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.operators import labels as L
from tracewell.operators import reconcile as RC
from tracewell.sources import tables as T
from tracewell.sources import workbook as WB

HEADER = [
    "District Name", "Block Name", "Student Name", "Father Name", "Gender", "Category", "Class",
    "Droupout Year", "Address", "Mobile No.", "current Status", "Remark",
]
TABS = {
    "studying": "Known - Studying",
    "not_studying": "Known - Not Studying",
    "unclear": "Unclear",
    "death": "Death Cases",
    "unwilling": "Unwilling (with reason)",
}

# (studying, not studying, unclear, death, unwilling) copies of one key each.
OVERLAY_CASES = [
    (0, 3, 0, 1, 1),
    (0, 1, 2, 2, 1),
    (0, 1, 0, 3, 0),
    (1, 0, 0, 1, 0),
    (0, 0, 1, 0, 1),
]


def _answer(i: int, pad: bool = False) -> list[str]:
    # Made-up student rows for the test; plain text with no audit triggers.
    name = f"Student {i}"
    row = ["DIST", "Block", name, "Father", "Male", "SC", "8", "2023", "Village", "5550000000", "call later", ""]
    if pad:
        row[2] = f"  {name} "
    return row


def _grid(spark):
    rows, counters = [], defaultdict(int)
    cid = 0
    for tab in TABS.values():
        cid += 1
        counters[tab] = 1
        rows.append((cid, "wb", tab, 1, HEADER))
    for i, counts in enumerate(OVERLAY_CASES):
        for role, n in zip(["studying", "not_studying", "unclear", "death", "unwilling"], counts):
            tab = TABS[role]
            for copy in range(n):
                cid += 1
                counters[tab] += 1
                rows.append((cid, "wb", tab, counters[tab], _answer(i, pad=(role == "death" and copy == 0))))
    return spark.createDataFrame(rows, "cell_row_id long, workbook string, tab string, row_no int, cells array<string>")


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return RulePack.from_df(T.rule_patterns(spark, sf001))


def test_overlay_cases(spark, rules):
    recs = WB.workbook_rows(_grid(spark))
    rec = RC.reconcile(recs, rules).collect()
    by_student = defaultdict(Counter)
    for r in rec:
        by_student[r.student_name.strip()][(r.bucket, r.willingness)] += 1
    ns_w = (L.B_NOT_STUDYING, L.WILLING_SHEET)
    ns_u = (L.B_NOT_STUDYING, L.UNWILLING)
    dec = (L.B_DECEASED, "")
    unc = (L.B_UNCLEAR, "")
    stu = (L.B_STUDYING, "")
    assert by_student["Student 0"] == Counter({dec: 1, ns_u: 1, ns_w: 1})
    assert by_student["Student 1"] == Counter({dec: 2, unc: 1})
    assert by_student["Student 2"] == Counter({dec: 1})
    assert by_student["Student 3"] == Counter({stu: 1})
    assert by_student["Student 4"] == Counter({unc: 1})
    unmatched = {r.student_name: r.unmatched for r in RC.unmatched_deaths(RC.with_match_key(recs)).collect()}
    assert unmatched == {"Student 2": 2, "Student 3": 1}


def test_chunked_numbering_matches_single_chunk(spark):
    recs = RC.with_match_key(WB.workbook_rows(_grid(spark)))
    cols = ["workbook", "tab", "row_no", "rn", "D", "U"]
    big = sorted(tuple(r) for r in RC.overlay_marks(recs).select(*cols).collect())
    small = sorted(tuple(r) for r in RC.overlay_marks(recs, chunk_rows=1).select(*cols).collect())
    assert big == small


def _sequential_model(records):
    """Reference model: walk each key's rows in order and hand out the death,
    then the unwilling entries one by one."""
    keyed = defaultdict(list)
    d, u = Counter(), Counter()
    for r in records:
        key = (r["workbook"],) + tuple(r[c].strip() for c in WB.ANSWER_COLUMNS)
        if r["role"] == "death":
            d[key] += 1
        elif r["role"] == "unwilling":
            u[key] += 1
        elif r["role"] in ("not_studying", "unclear"):
            keyed[key].append(r)
    marks = {}
    for key, rows in keyed.items():
        rows.sort(key=lambda r: (0 if r["role"] == "not_studying" else 1, r["row_no"]))
        deaths, unwilling = d[key], u[key]
        for r in rows:
            ident = (r["workbook"], r["tab"], r["row_no"])
            if deaths > 0:
                deaths -= 1
                marks[ident] = "deceased"
            elif r["role"] == "not_studying" and unwilling > 0:
                unwilling -= 1
                marks[ident] = "unwilling"
            else:
                marks[ident] = ""
    return marks


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overlay_matches_sequential_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    recs = WB.workbook_rows(T.tab_cells(spark, root))
    expected = _sequential_model([r.asDict() for r in recs.collect()])
    o = RC.overlay(RC.with_match_key(recs))
    got = {}
    for r in o.collect():
        mark = "deceased" if r.rn <= r.D else ("unwilling" if r.role == "not_studying" and r.rn <= r.D + r.U else "")
        got[(r.workbook, r.tab, r.row_no)] = mark
    assert got == expected


def test_header_detection_skips_title_rows(spark):
    rows = [
        (1, "wb", "Known - Studying", 1, ["Known - Studying", ""]),
        (2, "wb", "Known - Studying", 2, ["Updated today"]),
        (3, "wb", "Known - Studying", 3, ["Remarks", "District Name", "Current Status"]),
        (4, "wb", "Known - Studying", 4, ["ok", "X"]),
        (5, "wb", "Unclear", 1, ["a", "b"]),
        (6, "wb", "Unclear", 2, ["c"]),
    ]
    cells = spark.createDataFrame(rows, "cell_row_id long, workbook string, tab string, row_no int, cells array<string>")
    h = {r.tab: r for r in WB.detect_header(cells).collect()}
    assert h["Known - Studying"].header_row == 3 and h["Known - Studying"].records == 1
    assert h["Unclear"].header_row == 1 and h["Unclear"].records == 1
    recs = {(r.tab, r.row_no): r for r in WB.workbook_rows(cells).collect()}
    r = recs[("Known - Studying", 4)]
    assert r.remark == "ok" and r.district_name == "X" and r.current_status == "" and r.block_name == ""


def test_audits(spark, rules):
    rows = [
        ("studying", "left study", ""),
        ("studying", "study", "father wish"),
        ("studying", "doing bsc from college", "left school"),
        ("studying", "study", "dropout"),
        ("unclear", "", "अध्ययनरत।"),
        ("unclear", "", "अध्ययनरत नहीं"),
        ("unclear", "अध्ययनरत नहीं, अध्ययनरत", ""),
    ]
    df = spark.createDataFrame(
        [(i, r, s, m) for i, (r, s, m) in enumerate(rows)], "row_no int, role string, current_status string, remark string"
    )
    a = RC.audit_text(df)
    got = [
        (r.demoted, r.promoted)
        for r in a.select("row_no", RC.demoted_expr(rules).alias("demoted"), RC.promoted_expr().alias("promoted"))
        .orderBy("row_no")
        .collect()
    ]
    assert [g[0] for g in got[:4]] == [True, True, False, False]
    assert [g[1] for g in got[4:]] == [True, False, True]


def test_willing_plus_unwilling_is_not_studying(spark, sf001):
    from tracewell.plans import sheet as SH

    s = SH.status_summary(spark, sf001).collect()[0]
    w = SH.willingness_split(spark, sf001).collect()[0]
    assert w.willing + w.unwilling == s.not_studying
    assert s.studying + s.not_studying + s.unclear + s.deceased == s.total
    rb = SH.reason_breakdown(spark, sf001).agg(F.sum("count")).collect()[0][0]
    assert rb == s.total - s.studying
