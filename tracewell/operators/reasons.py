"""Reason categories.

Each report keeps its own reason profile (rule order and fallback labels), so
one answer can carry different reasons in different reports. A profile is a
first-match over ``status + ' ' + remark``, case-insensitive, conditional on the
answer's bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import nfc, strip_ws
from tracewell.operators import labels as L

UNWILLING_UNCLEAR = "Reason unclear (matched general unwilling keyword)"


def reason_for_answer(rules: RulePack, profile: str, status_full: Column, status_clean: Column,
                      remark_clean: Column) -> Column:
    """Reason for a labelled answer (profiles 'fact' and 'template').

    status_full is the reporting status (Death Case, Known - Studying,
    Known - Not Studying / Dropout, Unclear)."""
    t = F.lower(F.concat(status_clean, F.lit(" "), remark_clean))
    template = profile == "template"
    ns_default = "Other" if template else "Other Reason"
    un_default = "Other" if template else "Unclear Reason"
    studying = "" if template else "N/A"
    both_blank = (status_clean == "") & (remark_clean == "")
    return (
        F.when(status_full == L.DEATH_CASE, F.lit(L.DEATH_REASON))
        .when(
            status_full == L.NOT_STUDYING,
            F.coalesce(rules.first_match(t, profile, "not_studying_reason"), F.lit(ns_default)),
        )
        .when(
            status_full == L.UNCLEAR_SHORT,
            F.coalesce(
                rules.first_match(t, profile, "unclear_reason"),
                F.when(both_blank, F.lit(L.YET_TO_BE_CONTACTED)).otherwise(F.lit(un_default)),
            ),
        )
        .when(status_full == L.STUDYING, F.lit(studying))
    )


def reason_for_bucket(rules: RulePack, profile: str, bucket: Column, status: Column, remark: Column) -> Column:
    """Reason for a reconciled row (profiles 'dashboard' and 'detailed')."""
    s = F.coalesce(status, F.lit(""))
    r = F.coalesce(remark, F.lit(""))
    t = F.lower(nfc(F.concat(s, F.lit(" "), r)))
    both_blank = (strip_ws(s) == "") & (strip_ws(r) == "")
    return (
        F.when(bucket == L.B_DECEASED, F.lit(L.DEATH_REASON))
        .when(
            bucket == L.B_NOT_STUDYING,
            F.coalesce(rules.first_match(t, profile, "not_studying_reason"), F.lit("Other")),
        )
        .when(
            bucket == L.B_UNCLEAR,
            F.coalesce(
                rules.first_match(t, profile, "unclear_reason"),
                F.when(both_blank, F.lit(L.YET_TO_BE_CONTACTED)).otherwise(F.lit("Other")),
            ),
        )
    )


def unwilling_reason(rules: RulePack, willingness: Column, status_clean: Column, remark_clean: Column) -> Column:
    t = F.lower(F.concat(status_clean, F.lit(" "), remark_clean))
    return F.when(
        willingness == L.UNWILLING,
        F.coalesce(rules.first_match(t, "unwilling", "unwilling_reason"), F.lit(UNWILLING_UNCLEAR)),
    )


def willing_to_resume(status_full: Column, willingness: Column, template: bool) -> Column:
    """'No' for unwilling not-studying answers, 'Yes' for the other not-studying
    ones; 'N/A' (fact) or '' (template) elsewhere."""
    other = "" if template else "N/A"
    return F.when(
        status_full == L.NOT_STUDYING,
        F.when(F.coalesce(willingness, F.lit("")) == L.UNWILLING, F.lit("No")).otherwise(F.lit("Yes")),
    ).otherwise(F.lit(other))
