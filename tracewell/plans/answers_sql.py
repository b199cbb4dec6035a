"""Reference SQL (DuckDB dialect) for the answer jobs, used by the tests to
cross-check the Spark plans over the same tables registered as views.

RE2 has no Unicode-aware \\s, so white space is spelled out; ``nfc_normalize``
is DuckDB's NFC.
"""

WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"


def _clean(col: str) -> str:
    return f"nfc_normalize(regexp_replace(coalesce({col}, ''), '^{WS}+|{WS}+$', '', 'g'))"


def _family(text: str, family: str, anchored: bool = False) -> str:
    pat = "'^(?:' || r.pattern || ')'" if anchored else "r.pattern"
    return (
        f"EXISTS (SELECT 1 FROM rule_patterns r WHERE r.profile = 'classify' "
        f"AND r.family = '{family}' AND regexp_matches({text}, {pat}))"
    )


# classify_responses: status, willingness and death flag of every answer.
CLASSIFIED_ANSWERS_SQL = f"""
WITH cleaned AS (
  SELECT row_id, district_name,
         {_clean('current_status')} AS s, {_clean('remark')} AS r
  FROM survey_responses
), lowered AS (
  SELECT *, lower(s) AS sl, lower(r) AS rl FROM cleaned
), phrases AS (
  SELECT DISTINCT {_clean('phrase')} AS p FROM confirmed_phrases
), usable_phrases AS (
  SELECT p FROM phrases WHERE p <> '' AND NOT regexp_full_match(p, '\\p{{Nd}}+')
), flags AS (
  SELECT *,
    {_family('sl', 'studying')} AS f_studying,
    {_family('sl', 'negation')} AS f_negation,
    {_family('sl', 'forcing')} AS f_forcing,
    {_family('sl', 'not_studying')} AS f_not_studying,
    (sl IN ('', 'nan') OR {_family('sl', 'garbage')} OR {_family('sl', 'garbage_exact', True)}) AS f_garbage,
    {_family('sl', 'contact_failure')} AS f_contact,
    {_family('sl', 'unwilling')} AS f_unwilling,
    ({_family('sl', 'death')} OR {_family('rl', 'death')}) AS f_death,
    {_family('rl', 'studying')} AS r_studying,
    {_family('rl', 'negation')} AS r_negation,
    {_family('rl', 'not_studying')} AS r_not_studying,
    (s IN (SELECT p FROM usable_phrases) OR r IN (SELECT p FROM usable_phrases)) AS overridden
  FROM lowered
), first_pass AS (
  SELECT *,
    CASE WHEN (f_studying AND NOT f_negation) OR f_forcing THEN 'Known - Studying'
         WHEN f_not_studying THEN 'Known - Not Studying / Dropout'
         WHEN f_garbage THEN 'Garbage / No Info (khanapurti)'
         ELSE 'Unclear/Other (needs manual review)' END AS st1
  FROM flags
), demoted AS (
  SELECT *,
    CASE WHEN overridden THEN 'Known - Studying'
         WHEN st1 = 'Known - Not Studying / Dropout' AND f_contact THEN 'Unclear/Other (needs manual review)'
         ELSE st1 END AS st2
  FROM first_pass
), final AS (
  SELECT *,
    CASE WHEN st2 = 'Unclear/Other (needs manual review)' AND regexp_full_match(s, '\\p{{Nd}}{{1,2}}')
           THEN 'Known - Not Studying / Dropout'
         WHEN st2 = 'Unclear/Other (needs manual review)' AND regexp_full_match(s, '\\p{{Nd}}{{3,}}') THEN
           CASE WHEN r_studying AND NOT r_negation THEN 'Known - Studying'
                WHEN r_not_studying THEN 'Known - Not Studying / Dropout'
                ELSE 'Unclear/Other (needs manual review)' END
         ELSE st2 END AS status_category
  FROM demoted
)
SELECT row_id, district_name, s AS status_clean, r AS remark_clean, sl, rl, st1, st2, overridden,
  f_garbage, f_studying, f_negation, f_forcing, f_not_studying, f_contact, f_unwilling,
  {_family('sl', 'death')} AS f_status_death, f_death, r_studying, r_negation, r_not_studying,
  {_family('rl', 'death')} AS r_death,
  status_category,
  CASE WHEN status_category = 'Known - Not Studying / Dropout' THEN
    CASE WHEN f_unwilling THEN 'Unwilling - Does Not Want to Study'
         ELSE 'Willing (economic/external reason or unspecified)' END END AS willingness_category,
  CASE WHEN f_death THEN 'Death Reported' ELSE '' END AS death_flag
FROM final
"""

CLASSIFY_RESPONSES_SQL = f"""
SELECT row_id, status_category, willingness_category, death_flag FROM ({CLASSIFIED_ANSWERS_SQL})
"""


def _round1_exact(x: str) -> str:
    """DuckDB form of round1_exact: nearest multiple of 0.1 to the exact double."""
    y = f"(({x}) * 8.0 + ({x}) * 2.0)"
    e = f"(({x}) * 2.0 - ({y} - ({x}) * 8.0))"
    f = f"floor({y})"
    return (
        f"((CASE WHEN {y} - {f} > 0.5 THEN {f} + 1 WHEN {y} - {f} < 0.5 THEN {f} "
        f"WHEN {e} > 0 THEN {f} + 1 WHEN {e} < 0 THEN {f} "
        f"WHEN {f} % 2 = 0 THEN {f} ELSE {f} + 1 END) / 10.0)"
    )


def pct_exact_sql(n: str, d: str) -> str:
    x = f"(({n})::DOUBLE / ({d})::DOUBLE * 100.0)"
    return f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE {_round1_exact(x)} END)"


def canonical_sql(col: str) -> str:
    t = f"upper(regexp_replace(coalesce({col}, ''), '^{WS}+|{WS}+$', '', 'g'))"
    return (
        f"CASE WHEN {t} = '' THEN 'Unknown' ELSE coalesce((SELECT max(a.district) FROM district_aliases a "
        f"WHERE a.scheme = 'canonical' AND upper(a.alias) = {t}), {t}) END"
    )


# unclear_share_by_district: buckets, unclear share and verification rate per district.
UNCLEAR_SHARE_BY_DISTRICT_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL}),
b AS (
  SELECT {canonical_sql('district_name')} AS district_name,
    CASE WHEN death_flag = 'Death Reported' THEN 'Deceased'
         WHEN status_category = 'Known - Studying' THEN 'Studying'
         WHEN status_category = 'Known - Not Studying / Dropout' THEN 'Not Studying'
         ELSE 'Unclear' END AS bucket
  FROM c
), g AS (
  SELECT district_name, count(*) AS total,
    count(*) FILTER (WHERE bucket = 'Studying') AS studying,
    count(*) FILTER (WHERE bucket = 'Not Studying') AS not_studying,
    count(*) FILTER (WHERE bucket = 'Unclear') AS unclear,
    count(*) FILTER (WHERE bucket = 'Deceased') AS deceased
  FROM b GROUP BY district_name
)
SELECT district_name, total, studying, not_studying, unclear, deceased,
  {pct_exact_sql('unclear', 'total')} AS unclear_pct,
  {pct_exact_sql('studying + not_studying', 'total')} AS verification_rate_pct
FROM g
"""

# canonical_districts: canonical upper-case district per answer.
CANONICAL_DISTRICTS_SQL = f"""
SELECT row_id, {canonical_sql('district_name')} AS district FROM survey_responses
"""


# clean_text: cleaned status and remark with lower-cased copies.
CLEAN_TEXT_SQL = f"""
SELECT row_id, {_clean('current_status')} AS status_clean, lower({_clean('current_status')}) AS status_lower,
  {_clean('remark')} AS remark_clean, lower({_clean('remark')}) AS remark_lower
FROM survey_responses
"""

# match_rule_families: one any-match flag per family.
MATCH_RULE_FAMILIES_SQL = f"""
SELECT row_id, f_garbage AS garbage, f_studying AS studying, f_negation AS negation, f_forcing AS forcing,
  f_not_studying AS not_studying, f_contact AS contact_failure, f_unwilling AS unwilling, f_status_death AS death,
  r_studying AS remark_studying, r_negation AS remark_negation, r_not_studying AS remark_not_studying,
  r_death AS remark_death
FROM ({CLASSIFIED_ANSWERS_SQL})
"""

# resolve_status: first-pass status by precedence.
RESOLVE_STATUS_SQL = f"SELECT row_id, st1 AS status FROM ({CLASSIFIED_ANSWERS_SQL})"

# demote_contact_failures: not studying with a contact failure becomes unclear.
DEMOTE_CONTACT_FAILURES_SQL = f"""
SELECT row_id, CASE WHEN st1 = 'Known - Not Studying / Dropout' AND f_contact
  THEN 'Unclear/Other (needs manual review)' ELSE st1 END AS status
FROM ({CLASSIFIED_ANSWERS_SQL})
"""

# phrase_overrides: status or remark equals a confirmed phrase.
PHRASE_OVERRIDES_SQL = f"SELECT row_id, overridden FROM ({CLASSIFIED_ANSWERS_SQL})"

# flag_deaths: a death word in status or remark.
FLAG_DEATHS_SQL = f"SELECT row_id, death_flag FROM ({CLASSIFIED_ANSWERS_SQL})"

# resolve_bare_numbers: still-unclear one- or two-digit statuses are not studying.
RESOLVE_BARE_NUMBERS_SQL = f"""
SELECT row_id, CASE WHEN st2 = 'Unclear/Other (needs manual review)' AND regexp_full_match(status_clean, '\\p{{Nd}}{{1,2}}')
  THEN 'Known - Not Studying / Dropout' ELSE st2 END AS status
FROM ({CLASSIFIED_ANSWERS_SQL})
"""

# fallback_to_remark: still-unclear long digit statuses are judged by the remark.
FALLBACK_TO_REMARK_SQL = f"""
SELECT row_id, CASE WHEN st2 = 'Unclear/Other (needs manual review)' AND regexp_full_match(status_clean, '\\p{{Nd}}{{3,}}') THEN
    CASE WHEN r_studying AND NOT r_negation THEN 'Known - Studying'
         WHEN r_not_studying THEN 'Known - Not Studying / Dropout'
         ELSE 'Unclear/Other (needs manual review)' END
  ELSE st2 END AS status
FROM ({CLASSIFIED_ANSWERS_SQL})
"""

# split_willingness: willingness of not-studying answers.
SPLIT_WILLINGNESS_SQL = f"SELECT row_id, willingness_category FROM ({CLASSIFIED_ANSWERS_SQL})"

# split_buckets: report subset memberships.
SPLIT_BUCKETS_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL})
SELECT row_id, CASE status_category WHEN 'Known - Studying' THEN 'studying'
  WHEN 'Known - Not Studying / Dropout' THEN 'not_studying' ELSE 'garbage_unclear' END AS subset FROM c
UNION ALL SELECT row_id, 'unwilling' FROM c
  WHERE status_category = 'Known - Not Studying / Dropout' AND willingness_category = 'Unwilling - Does Not Want to Study'
UNION ALL SELECT row_id, 'death' FROM c WHERE death_flag = 'Death Reported'
"""

# district_pivot: raw district by three statuses.
DISTRICT_PIVOT_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL})
SELECT district_name, count(*) AS total_entries,
  count(*) FILTER (WHERE status_category = 'Known - Studying') AS known_studying,
  count(*) FILTER (WHERE status_category = 'Known - Not Studying / Dropout') AS known_not_studying,
  count(*) FILTER (WHERE status_category NOT IN ('Known - Studying', 'Known - Not Studying / Dropout')) AS unclear
FROM c WHERE district_name IS NOT NULL GROUP BY district_name
"""

# report_summary: the summary sheet of the classification report.
REPORT_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL}), a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE status_category = 'Known - Studying') AS s,
    count(*) FILTER (WHERE status_category = 'Known - Not Studying / Dropout') AS ns,
    count(*) FILTER (WHERE status_category = 'Known - Not Studying / Dropout'
                     AND willingness_category = 'Willing (economic/external reason or unspecified)') AS w,
    count(*) FILTER (WHERE status_category = 'Known - Not Studying / Dropout'
                     AND willingness_category = 'Unwilling - Does Not Want to Study') AS u,
    count(*) FILTER (WHERE status_category IN ('Garbage / No Info (khanapurti)',
                                               'Unclear/Other (needs manual review)')) AS g
  FROM c
)
SELECT 1 AS sort_order, 'Known - Studying' AS label, s AS count, {pct_exact_sql('s', 'n')} AS pct FROM a
UNION ALL SELECT 2, 'Known - Not Studying / Dropout', ns, {pct_exact_sql('ns', 'n')} FROM a
UNION ALL SELECT 3, '    > Willing', w, NULL FROM a
UNION ALL SELECT 4, '    > Unwilling', u, NULL FROM a
UNION ALL SELECT 5, 'Garbage / Unclear', g, {pct_exact_sql('g', 'n')} FROM a
UNION ALL SELECT 6, 'TOTAL (this file)', n, 100.0 FROM a
"""


def _trimmed_upper(col: str) -> str:
    return f"upper(regexp_replace(coalesce({col}, ''), '^{WS}+|{WS}+$', '', 'g'))"


# standardize_class: class 6-12 or null.
STANDARDIZE_CLASS_SQL = f"""
WITH s AS (SELECT row_id, {_trimmed_upper('class_name')} AS s FROM survey_responses),
r AS (SELECT row_id, s, regexp_replace(s, '(ST|ND|RD|TH)$', '') AS rest FROM s),
n AS (
  SELECT row_id, CASE
    WHEN regexp_full_match(rest, '[0-9]+') THEN TRY_CAST(rest AS INTEGER)
    ELSE CASE s WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 WHEN 'V' THEN 5
      WHEN 'VI' THEN 6 WHEN 'VII' THEN 7 WHEN 'VIII' THEN 8 WHEN 'IX' THEN 9 WHEN 'X' THEN 10
      WHEN 'XI' THEN 11 WHEN 'XII' THEN 12 END END AS n
  FROM r
)
SELECT row_id, CASE WHEN n BETWEEN 6 AND 12 THEN n END AS class_num FROM n
"""


def _first_label(col: str, family: str) -> str:
    s = f"lower(regexp_replace(coalesce({col}, ''), '^{WS}+|{WS}+$', '', 'g'))"
    return (
        f"coalesce((SELECT arg_min(r.label, r.priority) FROM rule_patterns r WHERE r.profile = 'standardize' "
        f"AND r.family = '{family}' AND regexp_matches({s}, r.pattern)), 'Unspecified')"
    )


# standardize_category and standardize_gender: first matching standard label.
STANDARDIZE_CATEGORY_SQL = f"SELECT row_id, {_first_label('category', 'category')} AS category_std FROM survey_responses"
STANDARDIZE_GENDER_SQL = f"SELECT row_id, {_first_label('gender', 'gender')} AS gender_std FROM survey_responses"

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def title_sql(x: str) -> str:
    """Python-style title case: runs of cased letters get an upper first letter."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(list_aggr(list_transform("
        f"regexp_extract_all({x}, '([{_CASED}]+|[^{_CASED}]+)'), lambda x: CASE WHEN regexp_matches(x, '^[{_CASED}]') "
        f"THEN upper(left(x, 1)) || lower(substr(x, 2)) ELSE x END), 'string_agg', ''), '') END"
    )


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


# classify_if_missing: labels kept per file when the file carries any.
CLASSIFY_IF_MISSING_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL}),
s AS (SELECT row_id, source_file, status_category AS given FROM survey_responses),
f AS (SELECT source_file, count(status_category) > 0 AS has FROM survey_responses GROUP BY source_file)
SELECT s.row_id,
  CASE WHEN f.has THEN s.given ELSE c.status_category END AS status_category,
  CASE WHEN f.has THEN NULL ELSE c.willingness_category END AS willingness_category,
  CASE WHEN f.has THEN '' ELSE c.death_flag END AS death_flag
FROM s JOIN f USING (source_file) JOIN c USING (row_id)
"""

_REPORTING = f"""
SELECT m.*, c.status_clean, c.remark_clean,
  CASE WHEN m.death_flag = 'Death Reported' THEN 'Death Case'
       WHEN m.status_category = 'Known - Studying' THEN 'Known - Studying'
       WHEN m.status_category = 'Known - Not Studying / Dropout' THEN 'Known - Not Studying / Dropout'
       ELSE 'Unclear' END AS status_category_full
FROM ({CLASSIFY_IF_MISSING_SQL}) m JOIN ({CLASSIFIED_ANSWERS_SQL}) c USING (row_id)
"""

_SIMPLE = """CASE status_category_full WHEN 'Death Case' THEN 'Deceased' WHEN 'Known - Studying' THEN 'Studying'
  WHEN 'Known - Not Studying / Dropout' THEN 'Not Studying' ELSE 'Unclear' END"""

# reporting_status: long and short reporting labels.
REPORTING_STATUS_SQL = f"SELECT row_id, status_category_full, {_SIMPLE} AS current_status_simple FROM ({_REPORTING})"


def _first(profile: str, family: str, text: str) -> str:
    return (
        f"(SELECT arg_min(r.label, r.priority) FROM rule_patterns r WHERE r.profile = '{profile}' "
        f"AND r.family = '{family}' AND regexp_matches({text}, r.pattern))"
    )


def _answer_reason(profile: str) -> str:
    t = "lower(status_clean || ' ' || remark_clean)"
    template = profile == "template"
    ns, un, st = ("'Other'", "'Other'", "''") if template else ("'Other Reason'", "'Unclear Reason'", "'N/A'")
    return (
        "CASE status_category_full WHEN 'Death Case' THEN 'Death (Student/Family Member)' "
        f"WHEN 'Known - Not Studying / Dropout' THEN coalesce({_first(profile, 'not_studying_reason', t)}, {ns}) "
        f"WHEN 'Unclear' THEN coalesce({_first(profile, 'unclear_reason', t)}, "
        f"CASE WHEN status_clean = '' AND remark_clean = '' THEN 'Yet to be Contacted' ELSE {un} END) "
        f"WHEN 'Known - Studying' THEN {st} END"
    )


# reason_fact: fact and template reasons of each answer.
REASON_FACT_SQL = f"""
SELECT row_id, {_answer_reason('fact')} AS reason_fact, {_answer_reason('template')} AS reason_template
FROM ({_REPORTING})
"""

_WILLING = """CASE WHEN status_category_full = 'Known - Not Studying / Dropout' THEN
  CASE WHEN coalesce(willingness_category, '') = 'Unwilling - Does Not Want to Study' THEN 'No' ELSE 'Yes' END"""

# willing_to_resume: Yes/No as the fact table and the template print it.
WILLING_TO_RESUME_SQL = f"""
SELECT row_id, {_WILLING} ELSE 'N/A' END AS willing_fact, {_WILLING} ELSE '' END AS willing_template
FROM ({_REPORTING})
"""

# unwilling_reason: why an unwilling answer is unwilling.
UNWILLING_REASON_SQL = f"""
SELECT row_id, CASE WHEN willingness_category = 'Unwilling - Does Not Want to Study' THEN
  coalesce({_first('unwilling', 'unwilling_reason', "lower(status_clean || ' ' || remark_clean)")},
           'Reason unclear (matched general unwilling keyword)') END AS reason
FROM ({CLASSIFIED_ANSWERS_SQL})
"""


def display_sql(col: str) -> str:
    t = _trimmed(f"coalesce({col}, '')")
    return (
        f"coalesce((SELECT max(a.district) FROM district_aliases a WHERE a.scheme = 'display' "
        f"AND upper(a.alias) = upper({t})), {title_sql(t)})"
    )


# display_districts: display name of each answer's district.
DISPLAY_DISTRICTS_SQL = f"SELECT row_id, {display_sql('district_name')} AS district FROM survey_responses"

def _fill(p: str = "") -> str:
    return f"""
  {_trimmed(title_sql(f"coalesce({p}block_name, 'Unknown Block')"))} AS block_name,
  {_trimmed(title_sql(f"coalesce({p}gender, 'Unknown')"))} AS gender,
  {_trimmed(f"upper(coalesce({p}category, 'General'))")} AS category,
  {_trimmed(f"coalesce({p}class_name, 'Unknown Class')")} AS class_name,
  {_trimmed(f"coalesce({p}dropout_year, 'Unknown')")} AS dropout_year"""


# fill_dimensions: defaults and tidy case for the fact table's dimensions.
FILL_DIMENSIONS_SQL = f"SELECT row_id, {_fill()} FROM survey_responses"

# build_fact: one BI fact row per answer.
BUILD_FACT_SQL = f"""
WITH r AS ({_REPORTING})
SELECT s.row_id, {display_sql('s.district_name')} AS district_name, {_fill('s.')},
  s.student_name, s.father_name,
  {_SIMPLE.replace('status_category_full', 'r.status_category_full')} AS current_status_simple,
  r.status_category_full,
  {_answer_reason('fact').replace('status_category_full', 'r.status_category_full')} AS reason_category,
  {_WILLING.replace('status_category_full', 'r.status_category_full')} ELSE 'N/A' END AS willing_to_resume,
  r.death_flag,
  CAST(r.status_category_full IN ('Known - Studying', 'Known - Not Studying / Dropout') AS INTEGER) AS is_verified,
  CAST(r.status_category_full = 'Known - Studying' AS INTEGER) AS is_studying,
  CAST(r.status_category_full = 'Known - Not Studying / Dropout' AS INTEGER) AS is_not_studying,
  CAST(r.status_category_full = 'Unclear' AS INTEGER) AS is_unclear,
  CAST(r.status_category_full = 'Death Case' AS INTEGER) AS is_deceased
FROM survey_responses s JOIN r USING (row_id)
"""


def _rint_pct(n: str, d: str) -> str:
    y = f"(({n})::DOUBLE / ({d})::DOUBLE * 100.0 * 10.0)"
    f = f"floor({y})"
    return (
        f"(CASE WHEN ({d}) = 0 THEN 0.0 ELSE (CASE WHEN {y} - {f} > 0.5 THEN {f} + 1 WHEN {y} - {f} < 0.5 THEN {f} "
        f"WHEN {f} % 2 = 0 THEN {f} ELSE {f} + 1 END) / 10.0 END)"
    )


# district_rates: per display district of the fact table.
DISTRICT_RATES_SQL = f"""
WITH f AS ({BUILD_FACT_SQL}), g AS (
  SELECT district_name, count(student_name) AS total_students, sum(is_verified) AS total_verified,
    sum(is_studying) AS total_studying, sum(is_not_studying) AS total_not_studying,
    sum(is_unclear) AS total_unclear, sum(is_deceased) AS total_deceased
  FROM f GROUP BY district_name
)
SELECT *, {_rint_pct('total_verified', 'total_students')} AS verification_rate_pct,
  {_rint_pct('total_studying', 'total_verified')} AS studying_rate_of_verified_pct,
  {_rint_pct('total_not_studying', 'total_verified')} AS dropout_rate_of_verified_pct
FROM g
"""

# unclear_text_review: the most frequent unclear status texts.
UNCLEAR_TEXT_REVIEW_SQL = f"""
WITH c AS ({CLASSIFIED_ANSWERS_SQL}), g AS (
  SELECT sl AS text, count(*) AS rows, count(DISTINCT {canonical_sql('district_name')}) AS districts
  FROM c WHERE status_category = 'Unclear/Other (needs manual review)' GROUP BY sl
)
SELECT * FROM (SELECT row_number() OVER (ORDER BY rows DESC, text) AS rank, text, rows, districts FROM g)
WHERE rank <= 200
"""

# rule_hits: answers each classify rule matches.
RULE_HITS_SQL = f"""
WITH t AS (SELECT lower({_clean('current_status')}) AS sl, lower({_clean('remark')}) AS rl FROM survey_responses),
r AS (SELECT rule_id, family, pattern,
        CASE WHEN family = 'garbage_exact' THEN '^(?:' || pattern || ')' ELSE pattern END AS p
      FROM rule_patterns WHERE profile = 'classify')
SELECT r.rule_id, r.family, r.pattern,
  (SELECT count(*) FROM t WHERE regexp_matches(t.sl, r.p)) AS status_hits,
  (SELECT count(*) FROM t WHERE regexp_matches(t.rl, r.p)) AS remark_hits
FROM r
"""

# add_serial: position of each answer in row_id order.
ADD_SERIAL_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) AS sr_no FROM survey_responses"

# classify_exports: the stored labelled answers.
CLASSIFY_EXPORTS_SQL = f"""
SELECT s.row_id, s.source_file, c.status_category, c.willingness_category, c.death_flag
FROM survey_responses s JOIN ({CLASSIFIED_ANSWERS_SQL}) c USING (row_id)
"""

# bi_fact_export: the written fact rows.
BI_FACT_EXPORT_SQL = BUILD_FACT_SQL

_TEMPLATE_LABELS = f"""
SELECT c.*, CASE WHEN c.death_flag = 'Death Reported' THEN 'Death Case'
       WHEN c.status_category = 'Known - Studying' THEN 'Known - Studying'
       WHEN c.status_category = 'Known - Not Studying / Dropout' THEN 'Known - Not Studying / Dropout'
       ELSE 'Unclear' END AS status_category_full
FROM ({CLASSIFIED_ANSWERS_SQL}) c
"""


def _raw(c: str) -> str:
    return f"coalesce(s.{c}, '') AS {c}"


# template_feed_export: the 21-column template feed.
TEMPLATE_FEED_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY s.row_id) AS sr_no, {display_sql('s.district_name')} AS district,
  coalesce(s.block_name, '') AS block, {_raw('student_name')}, {_raw('father_name')}, {_raw('gender')},
  {_raw('category')}, {_raw('class_name')}, {_raw('dropout_year')}, {_raw('address')}, {_raw('mobile_no')},
  {_SIMPLE.replace('status_category_full', 't.status_category_full')} AS current_status,
  t.status_category_full AS status_category,
  {_answer_reason('template').replace('status_category_full', 't.status_category_full')
   .replace('status_clean', 't.status_clean').replace('remark_clean', 't.remark_clean')} AS reason_category,
  {_trimmed("coalesce(s.current_status, '')")} || ' | ' || {_trimmed("coalesce(s.remark, '')")} AS remark_verbatim,
  {_WILLING.replace('status_category_full', 't.status_category_full')
   .replace('willingness_category', 't.willingness_category')} ELSE '' END AS willing_to_resume,
  '' AS referred_open_school, '' AS duplicate_flag, '' AS collected_by, '' AS collection_date, '' AS nios_interest
FROM survey_responses s JOIN ({_TEMPLATE_LABELS}) t USING (row_id)
"""
