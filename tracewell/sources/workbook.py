"""The shared sheet's bucket tabs, stored as a raw cell grid.

``tab_cells`` holds one row per sheet row: (workbook, tab, row_no, cells). Up to
two title rows may precede the header, header order differs between tabs, and
some tabs spell headers as other exports do. This module finds each tab's header
with one grouped aggregation and maps every later row to the twelve standard
answer columns by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.operators.joins import bounded_broadcast

HEADER_MARKER = "District Name"
MAX_HEADER_ROW = 3

# Tab name -> role of its rows.
TAB_ROLES = {
    "Known - Studying": "studying",
    "Known - Not Studying": "not_studying",
    "Unclear": "unclear",
    "Garbage_Unclear": "unclear",
    "Unwilling - Does Not Want to Study": "unwilling",
    "Unwilling (with reason)": "unwilling",
    "Death Cases": "death",
}
PARTITION_ROLES = ["studying", "not_studying", "unclear"]
ROLE_ORDER = {"studying": 0, "not_studying": 1, "unclear": 2, "unwilling": 3, "death": 4}

# Standard answer column -> header names accepted for it (leftmost match wins).
ANSWER_HEADERS = {
    "district_name": ["District Name"],
    "block_name": ["Block Name"],
    "student_name": ["Student Name"],
    "father_name": ["Father Name"],
    "gender": ["Gender"],
    "category": ["Category", "Social Category"],
    "class_name": ["Class", "Last Class"],
    "dropout_year": ["Droupout Year"],
    "address": ["Address"],
    "mobile_no": ["Mobile No."],
    "current_status": [
        "current Status",
        "Current Status",
        "Student Sub Status",
        "Current Status (Study/Not Study)",
    ],
    "remark": ["Remark", "Remarks", "Remark (Verbatim)"],
}
ANSWER_COLUMNS = list(ANSWER_HEADERS)

# Label columns a re-imported report sheet may carry.
LABEL_HEADERS = {
    "status_category": ["Status_Category", "Status Category"],
    "willingness_category": ["Willingness_Category", "Willing to Resume Studies"],
    "death_flag": ["Death_Flag"],
}


def role_of(tab: Column) -> Column:
    expr = None
    for name, role in TAB_ROLES.items():
        expr = F.when(tab == name, F.lit(role)) if expr is None else expr.when(tab == name, F.lit(role))
    return expr


def detect_header(cells: DataFrame) -> DataFrame:
    """One row per (workbook, tab): header_row, header cells and record count."""
    rn = F.col("row_no")
    marked = (rn <= MAX_HEADER_ROW) & F.array_contains(F.col("cells"), HEADER_MARKER)
    g = cells.groupBy("workbook", "tab").agg(
        F.min(F.when(marked, rn)).alias("_hr"),
        *[F.any_value(F.when(rn == i, F.col("cells")), True).alias(f"_h{i}") for i in range(1, MAX_HEADER_ROW + 1)],
        *[F.count_if(rn > i).alias(f"_n{i}") for i in range(1, MAX_HEADER_ROW + 1)],
    )
    hr = F.coalesce(F.col("_hr"), F.lit(1))
    header, records = None, None
    for i in range(1, MAX_HEADER_ROW + 1):
        header = F.when(hr == i, F.col(f"_h{i}")) if header is None else header.when(hr == i, F.col(f"_h{i}"))
        records = F.when(hr == i, F.col(f"_n{i}")) if records is None else records.when(hr == i, F.col(f"_n{i}"))
    return g.select(
        "workbook",
        "tab",
        hr.cast("int").alias("header_row"),
        F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        records.cast("long").alias("records"),
    )


def _position(header: Column, names: list[str]) -> Column:
    """1-based position of the leftmost header cell equal to any of names, or null."""
    return F.least(*[F.nullif(F.array_position(header, n), F.lit(0)) for n in names]) if len(names) > 1 else F.nullif(
        F.array_position(header, names[0]), F.lit(0)
    )


def _cell(pos: Column) -> Column:
    return F.when(pos.isNotNull(), F.coalesce(F.try_element_at(F.col("cells"), pos.cast("int")), F.lit(""))).otherwise(
        F.lit("")
    )


def workbook_rows(cells: DataFrame, with_labels: bool = False) -> DataFrame:
    """One record per data row of a known tab, with the twelve standard answer
    columns (untrimmed; '' where the header or cell is missing).

    Headers are looked for in the first rows of each tab only. That table has one row
    per tab and is broadcast after a check of its size, so the grid isn't shuffled.
    """
    known = role_of(F.col("tab")).isNotNull()
    headers = detect_header(cells.where(known & (F.col("row_no") <= MAX_HEADER_ROW)))
    wanted = dict(ANSWER_HEADERS)
    if with_labels:
        wanted.update(LABEL_HEADERS)
    headers = headers.select(
        "workbook",
        "tab",
        "header_row",
        *[_position(F.col("header"), names).alias(f"_p_{c}") for c, names in wanted.items()],
    )
    grid = cells.where(known).select("workbook", "tab", "row_no", "cells", role_of(F.col("tab")).alias("role"))
    j = grid.join(bounded_broadcast(headers), ["workbook", "tab"], "left")
    j = j.where(F.col("row_no") > F.coalesce("header_row", F.lit(1)))
    return j.select(
        "workbook", "tab", "row_no", "role", *[_cell(F.col(f"_p_{c}")).alias(c) for c in wanted]
    )
