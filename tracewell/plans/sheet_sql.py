"""Reference SQL (DuckDB dialect) for the sheet jobs, used by the tests to
cross-check the Spark plans over the same tables registered as views.

RE2 has no look-ahead, so the unclear-tab audit counts occurrences instead: a
text holds a non-negated "studying" when the word occurs more often than the
word followed by its negation.
"""

from tracewell.operators.reconcile import HINDI_NOT, HINDI_STUDYING
from tracewell.plans.answers_sql import canonical_sql, pct_exact_sql
from tracewell.sources.workbook import ANSWER_HEADERS, TAB_ROLES

WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


_ROLE = "CASE tab " + " ".join(f"WHEN {_q(t)} THEN {_q(r)}" for t, r in TAB_ROLES.items()) + " END"
_POS = ",\n    ".join(
    "least(" + ", ".join(f"list_position(header, {_q(n)})" for n in names) + f") AS p_{col}"
    for col, names in ANSWER_HEADERS.items()
)
_CELLS = ", ".join(
    f"CASE WHEN p_{col} IS NULL THEN '' ELSE coalesce(c.cells[p_{col}], '') END AS {col}" for col in ANSWER_HEADERS
)
_KEYS = [f"k_{c}" for c in ANSWER_HEADERS]
_KEY_DEFS = ", ".join(f"{_trim(c)} AS k_{c}" for c in ANSWER_HEADERS)
_KEY_LIST = ", ".join(_KEYS)

# detect_header: header row, header cells and record count per tab.
DETECT_HEADER_SQL = """
WITH h AS (
  SELECT workbook, tab,
    coalesce(min(row_no) FILTER (WHERE row_no <= 3 AND list_contains(cells, 'District Name')), 1) AS header_row
  FROM tab_cells GROUP BY workbook, tab
)
SELECT h.workbook, h.tab, h.header_row, coalesce(c.cells, []::VARCHAR[]) AS header,
  (SELECT count(*) FROM tab_cells x WHERE x.workbook = h.workbook AND x.tab = h.tab AND x.row_no > h.header_row)
    AS records
FROM h LEFT JOIN tab_cells c ON c.workbook = h.workbook AND c.tab = h.tab AND c.row_no = h.header_row
"""

# workbook_rows: one record per data row of a known tab, by header name.
WORKBOOK_ROWS_SQL = f"""
WITH h AS ({DETECT_HEADER_SQL}), p AS (
  SELECT workbook, tab, header_row, {_ROLE} AS role,
    {_POS}
  FROM h
)
SELECT c.workbook, c.tab, c.row_no, p.role, {_CELLS}
FROM tab_cells c JOIN p ON c.workbook = p.workbook AND c.tab = p.tab
WHERE p.role IS NOT NULL AND c.row_no > p.header_row
"""


def _audit(family: str, text: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM rule_patterns r WHERE r.profile = 'audit' AND r.family = '{family}' "
        f"AND regexp_matches({text}, r.pattern))"
    )


# Reconciled partition-tab records: bucket, willingness and the audit and overlay marks.
RECONCILED_MARKS_SQL = f"""
WITH rec AS (SELECT *, {_KEY_DEFS} FROM ({WORKBOOK_ROWS_SQL})),
counts AS (
  SELECT workbook, {_KEY_LIST},
    count(*) FILTER (WHERE role = 'death') AS d, count(*) FILTER (WHERE role = 'unwilling') AS u
  FROM rec GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY workbook, {_KEY_LIST}
    ORDER BY CASE role WHEN 'not_studying' THEN 0 ELSE 1 END, row_no) AS rn
  FROM rec WHERE role IN ('not_studying', 'unclear')
),
texts AS (
  SELECT r.workbook, r.tab, r.row_no, r.role, n.rn, coalesce(c.d, 0) AS d, coalesce(c.u, 0) AS u,
    lower(nfc_normalize(r.current_status)) AS s,
    lower(nfc_normalize(r.current_status || ' ' || r.remark)) AS a
  FROM rec r
  LEFT JOIN (SELECT workbook, tab, row_no, rn FROM numbered) n USING (workbook, tab, row_no)
  LEFT JOIN counts c USING (workbook, {_KEY_LIST})
  WHERE r.role IN ('studying', 'not_studying', 'unclear')
),
marked AS (
  SELECT *,
    role = 'studying' AND NOT {_audit('veto', 'a')} AND ({_audit('strong', 's')} OR {_audit('weak', 'a')}) AS demoted,
    role IN ('not_studying', 'unclear') AND rn <= d AS deceased,
    role = 'not_studying' AND rn > d AND rn <= d + u AS unwilling,
    len(regexp_extract_all(a, '{HINDI_STUDYING}'))
      > len(regexp_extract_all(a, '{HINDI_STUDYING}{WS}*{HINDI_NOT}')) AS hindi_studying
  FROM texts
),
bucketed AS (
  SELECT *,
    CASE WHEN role = 'studying' THEN CASE WHEN demoted THEN 'Not Studying' ELSE 'Studying' END
         WHEN deceased THEN 'Deceased'
         WHEN role = 'not_studying' THEN 'Not Studying'
         WHEN hindi_studying THEN 'Studying'
         ELSE 'Unclear' END AS bucket
  FROM marked
)
SELECT workbook, tab, row_no, role, bucket, demoted, deceased, unwilling, hindi_studying AND role = 'unclear'
    AND NOT deceased AS promoted,
  CASE WHEN bucket = 'Not Studying' THEN
    CASE WHEN unwilling THEN 'Unwilling - Does Not Want to Study'
         ELSE 'Willing (Economic/External reason or unspecified)' END
  ELSE '' END AS willingness
FROM bucketed
"""

# reconcile_sheet: bucket and willingness of every partition-tab record.
RECONCILE_SHEET_SQL = f"SELECT workbook, tab, row_no, bucket, willingness FROM ({RECONCILED_MARKS_SQL})"

# Reconciled rows with their record's answer columns.
RECONCILED_ROWS_SQL = f"""
SELECT m.bucket, m.willingness, m.role, m.demoted, m.promoted, m.deceased, w.*
  EXCLUDE (role)
FROM ({RECONCILED_MARKS_SQL}) m JOIN ({WORKBOOK_ROWS_SQL}) w USING (workbook, tab, row_no)
"""

_BUCKETS = """
  count(*) FILTER (WHERE bucket = 'Studying') AS studying,
  count(*) FILTER (WHERE bucket = 'Not Studying') AS not_studying,
  count(*) FILTER (WHERE bucket = 'Unclear') AS unclear,
  count(*) FILTER (WHERE bucket = 'Deceased') AS deceased"""

# status_summary: total, bucket counts and shares of the reconciled table.
STATUS_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS total, {_BUCKETS} FROM ({RECONCILE_SHEET_SQL}))
SELECT total, studying, not_studying, unclear, deceased,
  {pct_exact_sql('studying', 'total')} AS studying_pct,
  {pct_exact_sql('not_studying', 'total')} AS not_studying_pct,
  {pct_exact_sql('unclear', 'total')} AS unclear_pct,
  {pct_exact_sql('deceased', 'total')} AS deceased_pct
FROM g
"""

# district_breakdown: per canonical district of the reconciled table.
DISTRICT_BREAKDOWN_SQL = f"""
WITH r AS (
  SELECT rs.bucket, {canonical_sql('w.district_name')} AS district_name
  FROM ({RECONCILED_ROWS_SQL}) rs JOIN (SELECT workbook, tab, row_no, district_name FROM ({WORKBOOK_ROWS_SQL})) w
    USING (workbook, tab, row_no)
), g AS (SELECT district_name, count(*) AS total, {_BUCKETS} FROM r GROUP BY district_name)
SELECT district_name, total, studying, not_studying, unclear, deceased,
  {pct_exact_sql('unclear', 'total')} AS unclear_pct,
  {pct_exact_sql('studying + not_studying', 'total')} AS verification_rate_pct
FROM g
"""


def _reason(profile: str) -> str:
    t = "lower(nfc_normalize(current_status || ' ' || remark))"

    def first(family: str) -> str:
        return (
            f"(SELECT arg_min(r.label, r.priority) FROM rule_patterns r WHERE r.profile = '{profile}' "
            f"AND r.family = '{family}' AND regexp_matches({t}, r.pattern))"
        )

    blank = f"({_trim('current_status')} = '' AND {_trim('remark')} = '')"
    return (
        "CASE bucket WHEN 'Deceased' THEN 'Death (Student/Family Member)' "
        f"WHEN 'Not Studying' THEN coalesce({first('not_studying_reason')}, 'Other') "
        f"WHEN 'Unclear' THEN coalesce({first('unclear_reason')}, "
        f"CASE WHEN {blank} THEN 'Yet to be Contacted' ELSE 'Other' END) END"
    )


# reason_dashboard and reason_detailed: reason of each reconciled row.
REASON_DASHBOARD_SQL = f"SELECT workbook, tab, row_no, {_reason('dashboard')} AS reason FROM ({RECONCILED_ROWS_SQL})"
REASON_DETAILED_SQL = f"SELECT workbook, tab, row_no, {_reason('detailed')} AS reason FROM ({RECONCILED_ROWS_SQL})"

# willingness_split: willing, unwilling and unclear counts.
WILLINGNESS_SPLIT_SQL = f"""
SELECT count(*) FILTER (WHERE willingness = 'Willing (Economic/External reason or unspecified)') AS willing,
  count(*) FILTER (WHERE willingness = 'Unwilling - Does Not Want to Study') AS unwilling,
  count(*) FILTER (WHERE bucket = 'Unclear') AS unclear
FROM ({RECONCILE_SHEET_SQL})
"""

# reason_breakdown: dashboard reasons over non-studying rows, fixed order.
REASON_BREAKDOWN_SQL = f"""
WITH labels(sort_order, label) AS (VALUES
  (1, 'Financial Problem'), (2, 'Migrated for Labour/Work'), (3, 'Marriage'),
  (4, 'Admission Not Taken / TC Issue'), (5, 'Household / Domestic Responsibility'),
  (6, 'Health / Medical Reason'), (7, 'Death (Student/Family Member)'), (8, 'Call Not Received'),
  (9, 'Wrong Number / Switched Off'), (10, 'No Information Available'), (11, 'Refused to Share Information'),
  (12, 'Yet to be Contacted'), (13, 'Other')
), r AS (
  SELECT {_reason('dashboard')} AS reason FROM ({RECONCILED_ROWS_SQL}) WHERE bucket <> 'Studying'
)
SELECT l.sort_order, l.label, (SELECT count(*) FROM r WHERE r.reason = l.label) AS count FROM labels l
"""

# union_tabs: the three partition tabs stacked.
UNION_TABS_SQL = f"SELECT * FROM ({WORKBOOK_ROWS_SQL}) WHERE role IN ('studying', 'not_studying', 'unclear')"

# audit_studying and audit_unclear: the marks on their own tab's records.
AUDIT_STUDYING_SQL = f"SELECT workbook, tab, row_no, demoted FROM ({RECONCILED_MARKS_SQL}) WHERE role = 'studying'"
AUDIT_UNCLEAR_SQL = f"""
SELECT workbook, tab, row_no,
  len(regexp_extract_all(lower(nfc_normalize(current_status || ' ' || remark)), '{HINDI_STUDYING}'))
    > len(regexp_extract_all(lower(nfc_normalize(current_status || ' ' || remark)),
                             '{HINDI_STUDYING}{WS}*{HINDI_NOT}')) AS promoted
FROM ({WORKBOOK_ROWS_SQL}) WHERE role = 'unclear'
"""

# overlay_deaths: not-studying and unclear records marked by a death entry.
OVERLAY_DEATHS_SQL = f"""
SELECT workbook, tab, row_no, deceased FROM ({RECONCILED_MARKS_SQL}) WHERE role IN ('not_studying', 'unclear')
"""

# unmatched_deaths: death entries with no not-studying or unclear partner.
UNMATCHED_DEATHS_SQL = f"""
WITH rec AS (SELECT *, {_KEY_DEFS} FROM ({WORKBOOK_ROWS_SQL})), g AS (
  SELECT workbook, {_KEY_LIST},
    count(*) FILTER (WHERE role = 'death') AS d,
    count(*) FILTER (WHERE role IN ('not_studying', 'unclear')) AS r
  FROM rec GROUP BY ALL
)
SELECT workbook, {", ".join(f"k_{c} AS {c}" for c in ANSWER_HEADERS)}, d - r AS unmatched FROM g WHERE d > r
"""

# districts_reporting: districts seen against the target of 75.
DISTRICTS_REPORTING_SQL = f"""
SELECT count(*) AS reporting, 75 AS target, CAST(floor(count(*) / 75.0 * 100 + 0.5) AS BIGINT) AS coverage_pct,
  CAST(count(*) AS VARCHAR) || '/75' AS label
FROM ({DISTRICT_BREAKDOWN_SQL})
"""


BLANK = "''"


def _std(col: str, family: str) -> str:
    s = f"lower({_trim(f'coalesce({col}, {BLANK})')})"
    return (
        f"coalesce((SELECT arg_min(r.label, r.priority) FROM rule_patterns r WHERE r.profile = 'standardize' "
        f"AND r.family = '{family}' AND regexp_matches({s}, r.pattern)), 'Unspecified')"
    )


def _class(col: str) -> str:
    s = f"upper({_trim(f'coalesce({col}, {BLANK})')})"
    rest = f"regexp_replace({s}, '(ST|ND|RD|TH)$', '')"
    roman = " ".join(
        f"WHEN '{k}' THEN {v}" for k, v in
        [("I", 1), ("II", 2), ("III", 3), ("IV", 4), ("V", 5), ("VI", 6), ("VII", 7), ("VIII", 8), ("IX", 9),
         ("X", 10), ("XI", 11), ("XII", 12)]
    )
    n = f"(CASE WHEN regexp_full_match({rest}, '[0-9]+') THEN TRY_CAST({rest} AS INTEGER) ELSE CASE {s} {roman} END END)"
    return f"(CASE WHEN {n} BETWEEN 6 AND 12 THEN {n} END)"


_DIMS = f"""
SELECT bucket, {_std('gender', 'gender')} AS g, {_std('category', 'category')} AS c, {_class('class_name')} AS k
FROM ({RECONCILED_ROWS_SQL})
"""

# status_crosstab: dimension group by bucket over observed groups.
STATUS_CROSSTAB_SQL = f"""
WITH d AS ({_DIMS}), x AS (
  SELECT 'gender' AS dimension, g AS "group", bucket FROM d
  UNION ALL SELECT 'category', c, bucket FROM d
  UNION ALL SELECT 'class', CAST(k AS VARCHAR), bucket FROM d
)
SELECT dimension, "group", {_BUCKETS} FROM x WHERE "group" IS NOT NULL AND "group" <> 'Unspecified'
GROUP BY dimension, "group"
"""

# status_breakup: fixed domains with totals.
STATUS_BREAKUP_SQL = f"""
WITH d AS ({_DIMS}), x AS (
  SELECT 'gender' AS dimension, g AS grp, bucket FROM d UNION ALL SELECT 'category', c, bucket FROM d
), dom(dimension, sort_order, grp) AS (VALUES
  ('gender', 1, 'Male'), ('gender', 2, 'Female'), ('gender', 3, 'Transgender'),
  ('category', 1, 'SC'), ('category', 2, 'ST'), ('category', 3, 'OBC'), ('category', 4, 'General'),
  ('category', 5, 'Minority')
), rows AS (
  SELECT dom.dimension, dom.sort_order, dom.grp,
    count(x.bucket) FILTER (WHERE x.bucket = 'Studying') AS studying,
    count(x.bucket) FILTER (WHERE x.bucket = 'Not Studying') AS not_studying,
    count(x.bucket) FILTER (WHERE x.bucket = 'Unclear') AS unclear,
    count(x.bucket) FILTER (WHERE x.bucket = 'Deceased') AS deceased
  FROM dom LEFT JOIN x ON x.dimension = dom.dimension AND x.grp = dom.grp
  GROUP BY ALL
)
SELECT dimension, sort_order, grp AS "group", studying, not_studying, unclear, deceased,
  studying + not_studying + unclear + deceased AS total FROM rows
UNION ALL
SELECT dimension, max(sort_order) + 1, 'TOTAL', sum(studying), sum(not_studying), sum(unclear), sum(deceased),
  sum(studying + not_studying + unclear + deceased) FROM rows GROUP BY dimension
"""

# class_analysis: classes 6-12 by bucket with shares of valid-class rows.
CLASS_ANALYSIS_SQL = f"""
WITH d AS ({_DIMS}), dom AS (SELECT range + 6 AS k FROM range(7)), rows AS (
  SELECT dom.k,
    count(d.bucket) FILTER (WHERE d.bucket = 'Studying') AS studying,
    count(d.bucket) FILTER (WHERE d.bucket = 'Not Studying') AS not_studying,
    count(d.bucket) FILTER (WHERE d.bucket = 'Unclear') AS unclear,
    count(d.bucket) FILTER (WHERE d.bucket = 'Deceased') AS deceased
  FROM dom LEFT JOIN d ON d.k = dom.k GROUP BY dom.k
), t AS (SELECT *, studying + not_studying + unclear + deceased AS total FROM rows),
v AS (SELECT sum(total) AS valid FROM t)
SELECT CAST(k - 5 AS INTEGER) AS sort_order, CAST(k AS VARCHAR) AS class_label, studying, not_studying, unclear,
  deceased, total, {pct_exact_sql('total', 'valid')} AS pct_of_valid FROM t, v
UNION ALL
SELECT 8, 'TOTAL', sum(studying), sum(not_studying), sum(unclear), sum(deceased), sum(total), NULL FROM t
"""

# district_coverage: every master district plus unexpected ones.
DISTRICT_COVERAGE_SQL = f"""
WITH b AS ({DISTRICT_BREAKDOWN_SQL}),
n AS (SELECT district AS district_name FROM district_master UNION SELECT district_name FROM b),
j AS (
  SELECT n.district_name, coalesce(total, 0) AS total, coalesce(studying, 0) AS studying,
    coalesce(not_studying, 0) AS not_studying, coalesce(unclear, 0) AS unclear, coalesce(deceased, 0) AS deceased
  FROM n LEFT JOIN b USING (district_name)
)
SELECT row_number() OVER (ORDER BY district_name) AS serial, district_name, total, studying, not_studying, unclear,
  deceased, {pct_exact_sql('studying', 'total')} AS pct_studying,
  {pct_exact_sql('not_studying', 'total')} AS pct_not_studying, {pct_exact_sql('unclear', 'total')} AS pct_unclear,
  CASE WHEN total > 0 THEN 'Y' ELSE 'N' END AS data_received
FROM j
"""

# reason_analysis: detailed reasons by side with totals.
REASON_ANALYSIS_SQL = f"""
WITH r AS (
  SELECT bucket, {_reason('detailed')} AS reason,
    CASE WHEN bucket IN ('Not Studying', 'Deceased') THEN 'Not Studying / Dropout' ELSE 'Unclear / Not Reachable' END
      AS applies_to
  FROM ({RECONCILED_ROWS_SQL})
), labels AS (
  SELECT label AS reason, 'Not Studying / Dropout' AS applies_to, 1 AS side, priority AS o FROM rule_patterns
    WHERE profile = 'detailed' AND family = 'not_studying_reason'
  UNION ALL SELECT 'Death (Student/Family Member)', 'Not Studying / Dropout', 1, 100000
  UNION ALL SELECT 'Other', 'Not Studying / Dropout', 1, 100001
  UNION ALL SELECT label, 'Unclear / Not Reachable', 2, priority FROM rule_patterns
    WHERE profile = 'detailed' AND family = 'unclear_reason'
  UNION ALL SELECT 'Yet to be Contacted', 'Unclear / Not Reachable', 2, 100000
  UNION ALL SELECT 'Other', 'Unclear / Not Reachable', 2, 100001
), tot AS (
  SELECT count(*) AS all_rows, count(*) FILTER (WHERE bucket = 'Studying') AS studying,
    count(*) FILTER (WHERE bucket <> 'Studying') AS n
  FROM r
), body AS (
  SELECT CAST(row_number() OVER (ORDER BY side, o) AS INTEGER) AS sort_order, l.reason, l.applies_to,
    (SELECT count(*) FROM r WHERE r.bucket <> 'Studying' AND r.reason = l.reason AND r.applies_to = l.applies_to)
      AS students
  FROM labels l
), k AS (SELECT count(*) AS k FROM labels)
SELECT sort_order, reason, applies_to, students, {pct_exact_sql('students', 'n')} AS pct FROM body, tot
UNION ALL SELECT CAST(k + 1 AS INTEGER), 'TOTAL (Not Studying + Unclear)', '', (SELECT sum(students) FROM body),
  {pct_exact_sql('(SELECT sum(students) FROM body)', 'n')} FROM tot, k
UNION ALL SELECT CAST(k + 2 AS INTEGER), 'Known - Studying (no reason applicable)', 'Studying', studying,
  {pct_exact_sql('studying', 'all_rows')} FROM tot, k
UNION ALL SELECT CAST(k + 3 AS INTEGER), 'TOTAL (All Records)', '', all_rows, 100.0 FROM tot, k
"""

# redact_records: searchable records without address or phone.
REDACT_RECORDS_SQL = f"""
SELECT workbook, tab, row_no, {_trim('district_name')} AS district, {_trim('block_name')} AS block,
  {_trim('student_name')} AS student_name, {_trim('father_name')} AS father_name, {_trim('gender')} AS gender,
  {_trim('category')} AS category, {_trim('class_name')} AS class, {_trim('dropout_year')} AS dropout_year,
  {_trim('current_status')} AS current_status, {_trim('remark')} AS remark, bucket AS status, willingness
FROM ({RECONCILED_ROWS_SQL})
"""

_LABEL_HEADERS = {
    "status_category": ["Status_Category", "Status Category"],
    "willingness_category": ["Willingness_Category", "Willing to Resume Studies"],
    "death_flag": ["Death_Flag"],
}
_LPOS = ",\n    ".join(
    "least(" + ", ".join(f"list_position(header, {_q(n)})" for n in names) + f") AS p_{col}"
    for col, names in _LABEL_HEADERS.items()
)
_LCELLS = ", ".join(
    f"CASE WHEN p_{col} IS NULL THEN '' ELSE coalesce(c.cells[p_{col}], '') END AS {col}" for col in _LABEL_HEADERS
)

# concat_report_sheets: partition-tab records with their label columns.
CONCAT_REPORT_SHEETS_SQL = f"""
WITH h AS ({DETECT_HEADER_SQL}), p AS (
  SELECT workbook, tab, header_row, {_ROLE} AS role,
    {_POS},
    {_LPOS}
  FROM h
)
SELECT c.workbook, c.tab, c.row_no, {_CELLS}, {_LCELLS}
FROM tab_cells c JOIN p ON c.workbook = p.workbook AND c.tab = p.tab
WHERE p.role IN ('studying', 'not_studying', 'unclear') AND c.row_no > p.header_row
"""

# overlay_unwilling: not-studying records marked by an unwilling entry.
OVERLAY_UNWILLING_SQL = f"""
SELECT workbook, tab, row_no, unwilling FROM ({RECONCILED_MARKS_SQL}) WHERE role = 'not_studying'
"""

# reconcile_counts: run check per workbook with records.
RECONCILE_COUNTS_SQL = f"""
WITH w AS (SELECT DISTINCT workbook FROM ({WORKBOOK_ROWS_SQL})),
m AS (
  SELECT workbook, count(*) AS input_rows, count(*) FILTER (WHERE demoted) AS demoted,
    count(*) FILTER (WHERE promoted) AS promoted, count(*) FILTER (WHERE bucket = 'Deceased') AS deceased,
    count(*) FILTER (WHERE willingness = 'Unwilling - Does Not Want to Study') AS unwilling
  FROM ({RECONCILED_MARKS_SQL}) GROUP BY workbook
), u AS (SELECT workbook, sum(unmatched) AS unmatched_deaths FROM ({UNMATCHED_DEATHS_SQL}) GROUP BY workbook)
SELECT workbook, coalesce(input_rows, 0) AS input_rows, coalesce(demoted, 0) AS demoted,
  coalesce(promoted, 0) AS promoted, coalesce(deceased, 0) AS deceased, coalesce(unwilling, 0) AS unwilling,
  coalesce(unmatched_deaths, 0) AS unmatched_deaths
FROM w LEFT JOIN m USING (workbook) LEFT JOIN u USING (workbook)
"""

# district_leaderboard: default search and sort (unclear share).
DISTRICT_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY unclear_pct DESC, district_name) AS rank, *
FROM ({DISTRICT_BREAKDOWN_SQL})
"""

# top_bottom_districts: five best and five worst by verification rate.
TOP_BOTTOM_DISTRICTS_SQL = f"""
WITH b AS (
  SELECT district_name, verification_rate_pct,
    row_number() OVER (ORDER BY verification_rate_pct DESC, district_name) AS rk, count(*) OVER () AS n
  FROM ({DISTRICT_BREAKDOWN_SQL}) WHERE total > 0
)
SELECT 'Top 5' AS "group", CAST(rk AS INTEGER) AS position, district_name, verification_rate_pct FROM b WHERE rk <= 5
UNION ALL
SELECT 'Bottom 5', CAST(n - rk + 1 AS INTEGER), district_name, verification_rate_pct FROM b WHERE n > 5 AND rk > n - 5
"""

_MASTER_WILLING = """CASE WHEN willingness = 'Unwilling - Does Not Want to Study' THEN 'No'
  WHEN bucket = 'Not Studying' THEN 'Yes' WHEN bucket = 'Unclear' THEN 'Not Asked' ELSE 'Not Applicable' END"""


def _std_or_raw(col: str, family: str) -> str:
    return f"CASE WHEN {_std(col, family)} = 'Unspecified' THEN {_trim(col)} ELSE {_std(col, family)} END"


# master_raw_publish: 21-column master raw rows from reconciled rows.
MASTER_RAW_PUBLISH_SQL = f"""
SELECT row_number() OVER (ORDER BY workbook, CASE role WHEN 'studying' THEN 0 WHEN 'not_studying' THEN 1 ELSE 2 END,
    row_no) AS sr_no,
  {_trim('district_name')} AS district, {_trim('block_name')} AS block, {_trim('student_name')} AS student_name,
  {_trim('father_name')} AS father_name, {_std_or_raw('gender', 'gender')} AS gender,
  {_std_or_raw('category', 'category')} AS category, {_trim('class_name')} AS class_name,
  {_trim('dropout_year')} AS dropout_year, {_trim('address')} AS address, {_trim('mobile_no')} AS mobile_no,
  {_trim('current_status')} AS current_status,
  CASE bucket WHEN 'Studying' THEN 'Known - Studying' WHEN 'Not Studying' THEN 'Known - Not Studying / Dropout'
    ELSE bucket END AS status_category,
  {_reason('dashboard')} AS reason_category, {_trim('remark')} AS remark_verbatim,
  {_MASTER_WILLING} AS willing_to_resume,
  '' AS referred_open_school, '' AS duplicate_flag, '' AS collected_by, '' AS collection_date, '' AS nios_interest
FROM ({RECONCILED_ROWS_SQL})
"""

# tracking_template: the master raw rows in the tracking layout.
TRACKING_TEMPLATE_SQL = f"""
WITH m AS ({MASTER_RAW_PUBLISH_SQL})
SELECT sr_no, '' AS student_id, district, block, '' AS village, student_name, father_name AS guardian_name,
  CASE {_trim('gender')} WHEN 'Male' THEN 'MALE' WHEN 'Female' THEN 'FEMALE' WHEN 'Transgender' THEN 'OTHER'
    ELSE '' END AS gender,
  CASE {_trim('category')} WHEN 'SC' THEN 'SC' WHEN 'ST' THEN 'ST' WHEN 'OBC' THEN 'OBC' WHEN 'General' THEN 'GENERAL'
    WHEN 'Minority' THEN 'MINORITY' ELSE '' END AS category,
  '' AS cwsn, '' AS last_school, '' AS udise, class_name AS last_class, dropout_year, address, mobile_no AS mobile,
  '' AS alt_mobile,
  CASE {_trim('status_category')} WHEN 'Known - Studying' THEN 'Studying'
    WHEN 'Known - Not Studying / Dropout' THEN 'Not Studying' WHEN 'Unclear' THEN 'Unclear'
    WHEN 'Deceased' THEN 'Deceased' ELSE '' END AS current_status,
  CASE {_trim('reason_category')} WHEN 'Financial Problem' THEN 'Financial constraints'
    WHEN 'Migrated for Labour/Work' THEN 'Migration' WHEN 'Marriage' THEN 'Marriage'
    WHEN 'Household / Domestic Responsibility' THEN 'Domestic / Household work'
    WHEN 'Health / Medical Reason' THEN 'Illness / Disability'
    WHEN 'Death (Student/Family Member)' THEN 'Death in family'
    WHEN 'Admission Not Taken / TC Issue' THEN 'Other' WHEN 'Other' THEN 'Other' ELSE '' END AS dropout_reason,
  '' AS current_school, '' AS study_mode, '' AS current_class,
  CASE WHEN {_trim('status_category')} = 'Known - Not Studying / Dropout' THEN
    CASE {_trim('reason_category')} WHEN 'Migrated for Labour/Work' THEN 'Migrated for work'
      WHEN 'Household / Domestic Responsibility' THEN 'Household work' WHEN 'Marriage' THEN 'Married' ELSE '' END
  ELSE '' END AS current_activity,
  '' AS current_location, '' AS call_attempts, '' AS last_attempt_date, '' AS last_attempt_result,
  collected_by AS verified_by, collection_date AS verification_date, '' AS follow_up, remark_verbatim AS remarks,
  {_trim('status_category')} AS status_category, nios_interest
FROM m
"""

# leaderboard_export: the rows written to the dated CSV file.
LEADERBOARD_EXPORT_SQL = f"""
SELECT rank, district_name, total, studying, not_studying, unclear, deceased, verification_rate_pct
FROM ({DISTRICT_LEADERBOARD_SQL})
"""
