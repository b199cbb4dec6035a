"""Reconciliation of the sheet's bucket tabs, which share no row id.

The three partition tabs (studying, not studying, unclear) hold every answer
once; the unwilling and death tabs repeat some of those rows. A row is matched
by its workbook and its twelve trimmed answer columns, as a multiset: for one
key with D death entries and U unwilling entries, its not-studying rows and then
its unclear rows are numbered rn = 1, 2, ... by row_no; rn <= D is deceased, and
a not-studying row with D < rn <= D + U is unwilling.

Numbering never needs a whole key in one task: rows are grouped into chunks of
at most CHUNK_ROWS consecutive row numbers per (key, role); chunk sizes are
aggregated (partial aggregation), turned into running offsets per key over that
small table, and each row's rn is its offset plus its number inside the chunk.
A key repeated across millions of rows (blank lines, say) is spread over many
chunks and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import nfc, strip_ws
from tracewell.operators import labels as L
from tracewell.sources.workbook import ANSWER_COLUMNS, PARTITION_ROLES

CHUNK_ROWS = 100_000

KEY_COLUMNS = [f"k_{c}" for c in ANSWER_COLUMNS]

# The Hindi word for "studying" and its negation "not", as the unclear-tab
# audit reads them.
HINDI_STUDYING = "अध्ययनरत"
HINDI_NOT = "नहीं"


def with_match_key(records: DataFrame) -> DataFrame:
    """Add the trimmed answer columns that, with the workbook, form the match key."""
    return records.withColumns({f"k_{c}": strip_ws(F.col(c)) for c in ANSWER_COLUMNS})


def union_tabs(records: DataFrame) -> DataFrame:
    """The three partition tabs of every workbook, stacked; subset tabs add no rows."""
    return records.where(F.col("role").isin(*PARTITION_ROLES))


def audit_text(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "_audit_s": F.lower(nfc(F.col("current_status"))),
            "_audit_a": F.lower(nfc(F.concat(F.col("current_status"), F.lit(" "), F.col("remark")))),
        }
    )


def demoted_expr(rules: RulePack) -> Column:
    """Studying-tab audit: no veto in status + remark, and a strong signal in the
    status or a weak one in status + remark."""
    s, a = F.col("_audit_s"), F.col("_audit_a")
    return ~rules.any_match(a, "audit", "veto") & (
        rules.any_match(s, "audit", "strong") | rules.any_match(a, "audit", "weak")
    )


def promoted_expr() -> Column:
    """Unclear-tab audit: some occurrence of the Hindi 'studying' not followed by
    optional white space and the Hindi 'not'."""
    return F.col("_audit_a").rlike(f"{HINDI_STUDYING}(?![\\s\\p{{Z}}]*{HINDI_NOT})")


def overlay_marks(keyed: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every partition-tab record with rn (not-studying and unclear records
    only), D and U.

    One grouped aggregation over all records gives, per (workbook, key, role,
    chunk), the chunk size for numbered roles and the death/unwilling counts;
    running offsets per key come from a window over that small table, and one
    join plus a window per chunk brings them to the rows."""
    order = F.when(F.col("role") == "not_studying", F.lit(0)).when(F.col("role") == "unclear", F.lit(1))
    keyed = keyed.withColumns(
        {
            "_role_order": order,
            "_chunk": F.when(order.isNotNull(), F.floor(F.col("row_no") / F.lit(chunk_rows))).cast("long"),
        }
    )
    key = ["workbook", *KEY_COLUMNS]
    group = [*key, "_role_order", "_chunk"]
    g = keyed.where(F.col("role").isin("not_studying", "unclear", "death", "unwilling")).groupBy(*group).agg(
        F.count_if(F.col("role").isin("not_studying", "unclear")).alias("_size"),
        F.count_if(F.col("role") == "death").alias("_d"),
        F.count_if(F.col("role") == "unwilling").alias("_u"),
    )
    per_key = Window.partitionBy(*key)
    before = per_key.orderBy("_role_order", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = g.select(
        *group,
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_d").over(per_key).cast("long").alias("D"),
        F.sum("_u").over(per_key).cast("long").alias("U"),
    ).where(F.col("_role_order").isNotNull())
    rows = keyed.where(F.col("role").isin(*PARTITION_ROLES))
    local = F.row_number().over(Window.partitionBy(*group).orderBy("row_no", "tab"))
    numbered = rows.where(order.isNotNull()).join(marks, group).withColumn("rn", (F.col("_offset") + local).cast("long"))
    # Other rows need no number, so equal ones are never brought together.
    plain = rows.where(order.isNull()).withColumns(
        {"rn": F.lit(None).cast("long"), "D": F.lit(0).cast("long"), "U": F.lit(0).cast("long")}
    )
    return numbered.drop("_offset").unionByName(plain).drop("_role_order", "_chunk")


def overlay(keyed: DataFrame) -> DataFrame:
    """Not-studying and unclear records with rn, D and U attached."""
    return overlay_marks(keyed).where(F.col("role").isin("not_studying", "unclear"))


def unmatched_deaths(keyed: DataFrame) -> DataFrame:
    """Per key with more death entries than not-studying plus unclear rows."""
    g = keyed.groupBy("workbook", *KEY_COLUMNS).agg(
        F.count_if(F.col("role") == "death").alias("D"),
        F.count_if(F.col("role").isin("not_studying", "unclear")).alias("R"),
    )
    return g.where(F.col("D") > F.col("R")).select(
        "workbook",
        *[F.col(f"k_{c}").alias(c) for c in ANSWER_COLUMNS],
        (F.col("D") - F.col("R")).cast("long").alias("unmatched"),
    )


def reconcile(records: DataFrame, rules: RulePack) -> DataFrame:
    """One row per partition-tab record with bucket, willingness, the audit and
    overlay marks, and all answer columns."""
    rows = audit_text(overlay_marks(with_match_key(records)))
    role, rn, d, u = F.col("role"), F.col("rn"), F.col("D"), F.col("U")
    rows = rows.withColumns(
        {
            "demoted": (role == "studying") & demoted_expr(rules),
            "deceased": role.isin("not_studying", "unclear") & (rn <= d),
            "unwilling": (role == "not_studying") & (rn > d) & (rn <= d + u),
        }
    )
    rows = rows.withColumn("promoted", (role == "unclear") & ~F.col("deceased") & promoted_expr())
    bucket = (
        F.when(role == "studying", F.when(F.col("demoted"), F.lit(L.B_NOT_STUDYING)).otherwise(F.lit(L.B_STUDYING)))
        .when(F.col("deceased"), F.lit(L.B_DECEASED))
        .when(role == "not_studying", F.lit(L.B_NOT_STUDYING))
        .when(F.col("promoted"), F.lit(L.B_STUDYING))
        .otherwise(F.lit(L.B_UNCLEAR))
    )
    rows = rows.withColumn("bucket", bucket)
    willingness = F.when(
        F.col("bucket") == L.B_NOT_STUDYING,
        F.when(F.col("unwilling"), F.lit(L.UNWILLING)).otherwise(F.lit(L.WILLING_SHEET)),
    ).otherwise(F.lit(""))
    return rows.select(
        "workbook", "tab", "row_no", "role", *ANSWER_COLUMNS, "bucket", "demoted", "promoted", "deceased",
        "unwilling", willingness.alias("willingness"),
    )
