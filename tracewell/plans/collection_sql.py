"""Reference SQL (DuckDB dialect) for the collection jobs, used by the tests to
cross-check the Spark plans over the same tables registered as views."""

from tracewell.operators.collection import MODE_VALUES, PAYLOAD_FIELDS, REASON_VALUES, STATUS_VALUES, WILLING_VALUES

WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _field(key: str) -> str:
    path = f"'$.payload.{key}'"
    t = f"json_type(jb, {path})"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN '' "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string(jb, {path}) "
        f"ELSE CAST(json_extract(jb, {path}) AS VARCHAR) END"
    )


def _in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


_FIELDS = ",\n    ".join(
    (f"{_trim(_field(k))} AS {c}" if c == "pen" else f"{_field(k)} AS {c}") for k, c in PAYLOAD_FIELDS
)

# Every distinct post with its parse outcome and shaped fields.
TRIAGED_POSTS_SQL = f"""
WITH posts AS (
  SELECT post_id, any_value(received_at) AS received_at, any_value(body) AS body FROM form_posts GROUP BY post_id
), valid AS (
  SELECT post_id, received_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS jb FROM posts
), parsed AS (
  SELECT post_id, received_at, body, jb,
    coalesce(json_type(jb) = 'OBJECT' AND json_type(jb, '$.payload') = 'OBJECT', false) AS well_formed,
    CASE WHEN json_type(jb) = 'OBJECT' THEN json_extract_string(jb, '$.action') END AS action
  FROM valid
), shaped AS (
  SELECT post_id, received_at, body, well_formed, action,
    {_FIELDS}
  FROM parsed WHERE well_formed
), shaped2 AS (
  SELECT * REPLACE (CASE WHEN current_status = 'Not Studying' THEN willing ELSE '' END AS willing) FROM shaped
)
SELECT p.post_id, p.received_at, p.body, p.well_formed, p.action,
  s.* EXCLUDE (post_id, received_at, body, well_formed, action),
  CASE WHEN NOT p.well_formed THEN 'malformed'
       WHEN coalesce(p.action, '') <> 'submit' THEN 'action'
       WHEN s.district = '' OR s.school = '' OR s.student_name = '' THEN 'required_1'
       WHEN s.current_status = '' THEN 'required_2'
       WHEN s.pen = '' THEN 'required_3'
       WHEN s.current_status NOT IN {_in(STATUS_VALUES)} THEN 'skip_status'
       WHEN s.current_status = 'Not Studying' AND s.willing NOT IN {_in(WILLING_VALUES)} THEN 'skip_willing'
       WHEN s.willing = 'Yes' AND s.mode NOT IN {_in(MODE_VALUES)} THEN 'skip_mode'
       WHEN s.willing = 'No' AND s.reason NOT IN {_in(REASON_VALUES)} THEN 'skip_reason'
  END AS reject_reason
FROM parsed p LEFT JOIN shaped2 s USING (post_id)
"""

# validate_required: first failing required-field check per shaped submission.
VALIDATE_REQUIRED_SQL = f"""
SELECT post_id AS seq,
  CASE WHEN district = '' OR school = '' OR student_name = '' THEN 1
       WHEN current_status = '' THEN 2 WHEN pen = '' THEN 3 END AS error_code
FROM ({TRIAGED_POSTS_SQL}) WHERE well_formed AND action = 'submit'
"""

# rejected_submissions: every distinct post that changed nothing, with why.
REJECTED_SUBMISSIONS_SQL = f"""
SELECT post_id, received_at AT TIME ZONE 'UTC' AS received_at, reject_reason, body
FROM ({TRIAGED_POSTS_SQL}) WHERE reject_reason IS NOT NULL
"""

_COLLECTION = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY pen ORDER BY received_at DESC, post_id DESC) AS _rn
  FROM ({TRIAGED_POSTS_SQL}) WHERE reject_reason IS NULL
) WHERE _rn = 1
"""

# collection_summary: headline progress of field collection.
COLLECTION_SUMMARY_SQL = f"""
WITH c AS (
  SELECT {_trim('current_status')} AS st, {_trim('reason')} AS rs, {_trim('willing')} AS w, {_trim('mode')} AS m
  FROM ({_COLLECTION})
), a AS (
  SELECT count(*) AS collected,
    count(*) FILTER (WHERE st = 'Studying') AS studying,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death') AS not_studying,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs = 'Death') AS deceased,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death' AND w = 'Yes') AS willing,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death' AND w = 'No') AS unwilling,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death' AND m = 'Regular') AS mode_regular,
    count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death' AND m = 'NIOS') AS mode_nios
  FROM c
), t AS (SELECT count(*) AS target_total FROM target_students)
SELECT target_total, collected, studying, not_studying, deceased, willing, unwilling, mode_regular, mode_nios,
  CASE WHEN target_total = 0 THEN 0.0 ELSE floor(collected::DOUBLE / target_total * 1000 + 0.5) / 10 END AS collected_pct,
  CASE WHEN collected = 0 THEN 0.0 ELSE floor(studying::DOUBLE / collected * 1000 + 0.5) / 10 END AS studying_pct,
  CASE WHEN collected = 0 THEN 0.0 ELSE floor(not_studying::DOUBLE / collected * 1000 + 0.5) / 10 END AS not_studying_pct
FROM t, a
"""

# collection_by_district: collected, studying, not studying and deceased per district.
COLLECTION_BY_DISTRICT_SQL = f"""
WITH c AS (
  SELECT CASE WHEN {_trim('district')} = '' THEN 'Unknown' ELSE {_trim('district')} END AS district,
         {_trim('current_status')} AS st, {_trim('reason')} AS rs
  FROM ({_COLLECTION})
)
SELECT district, count(*) AS collected,
  count(*) FILTER (WHERE st = 'Studying') AS studying,
  count(*) FILTER (WHERE st = 'Not Studying' AND rs <> 'Death') AS not_studying,
  count(*) FILTER (WHERE st = 'Not Studying' AND rs = 'Death') AS deceased
FROM c GROUP BY district
"""

# roster_with_status: every roster row with its PEN's latest collected status.
ROSTER_WITH_STATUS_SQL = f"""
WITH c AS ({_COLLECTION}), r AS (SELECT row_id, {_trim('pen')} AS pen FROM target_students)
SELECT r.row_id, r.pen,
  coalesce(c.current_status, '') AS current_status, coalesce(c.willing, '') AS willing,
  coalesce(c.mode, '') AS mode, coalesce(c.reason, '') AS reason,
  CASE WHEN c.reason = 'Death' THEN 'Death' WHEN coalesce(c.current_status, '') <> '' THEN c.current_status
       ELSE 'Not recorded' END AS badge
FROM r LEFT JOIN c ON r.pen <> '' AND r.pen = c.pen
"""

# roster_counts: students overall, per district and per school.
ROSTER_COUNTS_SQL = f"""
WITH r AS (SELECT {_trim('district')} AS district, {_trim('udise')} AS udise FROM target_students)
SELECT 'all' AS level, NULL AS district, NULL AS udise, count(*) AS students FROM r
UNION ALL SELECT 'district', district, NULL, count(*) FROM r GROUP BY district
UNION ALL SELECT 'school', district, udise, count(*) FROM r GROUP BY district, udise
"""

# duplicate_pen_report: PENs on more than one roster row.
DUPLICATE_PEN_REPORT_SQL = f"""
WITH r AS (SELECT row_id, {_trim('pen')} AS pen, {_trim('district')} AS district FROM target_students)
SELECT pen, count(*) AS rows, list_sort(list(row_id)) AS row_ids, list_sort(list(DISTINCT district)) AS districts
FROM r WHERE pen <> '' GROUP BY pen HAVING count(*) > 1
"""

_SHAPED_COLUMNS = ", ".join(c for _k, c in PAYLOAD_FIELDS)

# shape_submissions: flat submission rows of well-formed submit posts.
SHAPE_SUBMISSIONS_SQL = f"""
SELECT post_id AS seq, {_SHAPED_COLUMNS}, received_at AT TIME ZONE 'UTC' AS updated_at
FROM ({TRIAGED_POSTS_SQL}) WHERE well_formed AND action = 'submit'
"""

# validate_skip_logic: first broken skip-logic rule per shaped submission.
VALIDATE_SKIP_LOGIC_SQL = f"""
SELECT post_id AS seq,
  CASE WHEN current_status NOT IN {_in(STATUS_VALUES)} THEN 'status'
       WHEN current_status = 'Not Studying' AND willing NOT IN {_in(WILLING_VALUES)} THEN 'willing'
       WHEN willing = 'Yes' AND mode NOT IN {_in(MODE_VALUES)} THEN 'mode'
       WHEN willing = 'No' AND reason NOT IN {_in(REASON_VALUES)} THEN 'reason' END AS skip_error
FROM ({TRIAGED_POSTS_SQL}) WHERE well_formed AND action = 'submit'
"""

# submission_upsert: the latest accepted submission per PEN.
SUBMISSION_UPSERT_SQL = f"""
SELECT {_SHAPED_COLUMNS}, received_at AT TIME ZONE 'UTC' AS updated_at, post_id AS seq FROM ({_COLLECTION})
"""

# collection_reasons: reasons of not-studying collection rows.
COLLECTION_REASONS_SQL = f"""
SELECT {_trim('reason')} AS reason, count(*) AS students FROM ({_COLLECTION})
WHERE {_trim('current_status')} = 'Not Studying' AND {_trim('reason')} <> ''
GROUP BY 1
"""

_ROSTER_STATUS = f"""
SELECT s.row_id, s.badge, {_trim('t.district')} AS district, {_trim('t.udise')} AS udise, {_trim('t.school')} AS school
FROM ({ROSTER_WITH_STATUS_SQL}) s JOIN target_students t USING (row_id)
"""

# school_progress: target and collected students per roster school.
SCHOOL_PROGRESS_SQL = f"""
WITH r AS ({_ROSTER_STATUS})
SELECT district, udise, arg_min(school, row_id) AS school, count(*) AS target,
  count(*) FILTER (WHERE badge <> 'Not recorded') AS collected,
  count(*) FILTER (WHERE badge = 'Not recorded') AS not_recorded,
  count(*) FILTER (WHERE badge = 'Studying') AS studying,
  count(*) FILTER (WHERE badge = 'Not Studying') AS not_studying,
  count(*) FILTER (WHERE badge = 'Death') AS deceased,
  floor(count(*) FILTER (WHERE badge <> 'Not recorded')::DOUBLE / count(*) * 1000 + 0.5) / 10 AS collected_pct
FROM r GROUP BY district, udise
"""

# district_collection_progress: target against collected per roster district.
DISTRICT_COLLECTION_PROGRESS_SQL = f"""
WITH r AS ({_ROSTER_STATUS})
SELECT district, count(*) AS target, count(*) FILTER (WHERE badge <> 'Not recorded') AS collected,
  floor(count(*) FILTER (WHERE badge <> 'Not recorded')::DOUBLE / count(*) * 1000 + 0.5) / 10 AS collected_pct
FROM r GROUP BY district
"""

_ROSTER_FIELDS = ["district", "block", "udise", "school", "pen", "student_name", "sex", "mobile", "mother_name",
                  "father_name", "sub_status", "last_class", "eligible_class", "academic_year"]

# roster_load: the stored roster, four keys trimmed.
ROSTER_LOAD_SQL = "SELECT row_id, " + ", ".join(
    _trim(c) + f" AS {c}" if c in ("district", "udise", "school", "pen") else c for c in _ROSTER_FIELDS
) + " FROM target_students"

# district_roster_shards: the rows written, every value trimmed.
DISTRICT_ROSTER_SHARDS_SQL = "SELECT row_id, " + ", ".join(
    _trim(f"coalesce({c}, '')") + f" AS {c}" for c in _ROSTER_FIELDS
) + " FROM target_students"

# page_roster: the first page (offset 0, default limit) with collected status.
PAGE_ROSTER_SQL = f"""
WITH r AS (
  SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, {_trim('district')} AS district,
    {_trim('school')} AS school, {_trim('pen')} AS pen, {_trim('student_name')} AS student_name
  FROM target_students
), s AS ({ROSTER_WITH_STATUS_SQL})
SELECT r.position, r.row_id, r.district, r.school, r.pen, r.student_name, s.current_status, s.willing, s.mode,
  s.reason
FROM r JOIN s USING (row_id) WHERE r.position < 10000
"""

# submission_stream and progress_stream end where the batch jobs do.
SUBMISSION_STREAM_SQL = SUBMISSION_UPSERT_SQL
PROGRESS_STREAM_SQL = COLLECTION_SUMMARY_SQL

# rejected_submissions_summary: turned-away posts per reason and district.
REJECTED_SUBMISSIONS_SUMMARY_SQL = f"""
SELECT reject_reason, {_trim("coalesce(district, '')")} AS district, count(*) AS posts
FROM ({TRIAGED_POSTS_SQL}) WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

# collection_daily_progress: submissions and first-time students per UTC day.
COLLECTION_DAILY_PROGRESS_SQL = f"""
WITH a AS (
  SELECT pen, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, received_at
  FROM ({TRIAGED_POSTS_SQL}) WHERE reject_reason IS NULL
), s AS (SELECT day, count(*) AS submissions FROM a GROUP BY day),
f AS (
  SELECT CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) AS day, pen FROM a GROUP BY pen
), n AS (SELECT day, count(*) AS new_students FROM f GROUP BY day),
d AS (
  SELECT coalesce(s.day, n.day) AS day, coalesce(submissions, 0) AS submissions,
    coalesce(new_students, 0) AS new_students
  FROM s FULL JOIN n ON s.day = n.day
)
SELECT day, submissions, new_students, sum(new_students) OVER (ORDER BY day) AS students_collected FROM d
"""
