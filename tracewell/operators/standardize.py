"""Standardisation of districts and demographic fields.

District names are mapped through an alias dimension table (two schemes: the
canonical upper-case name used by the dashboard, and the display name used by
the BI table and template). Class, category and gender are parsed with
Column expressions; category and gender use the ``standardize`` rule profile.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.functions.rules import RulePack
from tracewell.functions.text import col_of, strip_ws, title_case
from tracewell.operators.joins import bounded_broadcast

UNKNOWN = "Unknown"
UNSPECIFIED = "Unspecified"

# Roman numerals accepted as a class, I to XII, with their values.
ROMAN_CLASSES = {
    "I": 1, "II": 2, "III": 3, "IV": 4, "V": 5, "VI": 6,
    "VII": 7, "VIII": 8, "IX": 9, "X": 10, "XI": 11, "XII": 12,
}

# Every script's decimal digits, and the ASCII digits they stand for.
SCRIPT_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
PLAIN_DIGITS = "".join(str(unicodedata.digit(c)) for c in SCRIPT_DIGITS)


def _trim_blank(c: str | Column) -> Column:
    return strip_ws(F.coalesce(col_of(c), F.lit("")))


def alias_table(aliases: DataFrame, scheme: str) -> DataFrame:
    """alias -> district for one scheme; aliases compared trimmed and upper-cased."""
    return (
        aliases.where(F.col("scheme") == scheme)
        .select(F.upper(strip_ws("alias")).alias("_alias"), F.col("district").alias("_alias_district"))
        .dropDuplicates(["_alias"])
    )


def canonical_districts(df: DataFrame, aliases: DataFrame, source: str = "district_name",
                        out: str = "district") -> DataFrame:
    """Trim and upper-case; a canonical alias maps to its master name; blank is
    'Unknown'; unlisted names pass through upper-cased."""
    s = F.upper(_trim_blank(source))
    table = bounded_broadcast(alias_table(aliases, "canonical"), bound=aliases)
    j = df.withColumn("_alias", s).join(table, "_alias", "left")
    return j.withColumn(
        out,
        F.when(F.col("_alias") == "", F.lit(UNKNOWN)).otherwise(
            F.coalesce(F.col("_alias_district"), F.col("_alias"))
        ),
    ).drop("_alias", "_alias_district")


def display_districts(df: DataFrame, aliases: DataFrame, source: str = "district_name",
                      out: str = "district") -> DataFrame:
    """A display alias on the upper-cased name, else the trimmed name in title case."""
    t = _trim_blank(source)
    table = bounded_broadcast(alias_table(aliases, "display"), bound=aliases)
    j = df.withColumn("_t", t).withColumn("_alias", F.upper(F.col("_t"))).join(table, "_alias", "left")
    return j.withColumn(out, F.coalesce(F.col("_alias_district"), title_case(F.col("_t")))).drop(
        "_t", "_alias", "_alias_district"
    )


def class_number(c: str | Column, lo: int = 6, hi: int = 12) -> Column:
    """Digits with an optional ST/ND/RD/TH suffix, or a Roman numeral I-XII, as
    an integer in [lo, hi]; anything else is null."""
    s = F.upper(_trim_blank(c))
    rest = F.translate(F.regexp_replace(s, r"(ST|ND|RD|TH)$", ""), SCRIPT_DIGITS, PLAIN_DIGITS)
    roman = F.create_map(*[x for k, v in ROMAN_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    n = F.when(
        rest.rlike(r"^[0-9]+$"),
        F.coalesce(F.regexp_replace(rest, r"^0+(?=[0-9])", "").try_cast("int"), F.lit(hi + 1)),
    ).otherwise(F.try_element_at(roman, s))
    return F.when(n.between(lo, hi), n.cast("int"))


def standard_label(c: str | Column, rules: RulePack, family: str, profile: str = "standardize") -> Column:
    """First matching rule label on the trimmed, lower-cased value; else Unspecified."""
    s = F.lower(_trim_blank(c))
    return F.coalesce(rules.first_match(s, profile, family), F.lit(UNSPECIFIED))


def fill_dimensions(df: DataFrame) -> DataFrame:
    """Defaults for null dimension values (only null, '' stays ''), title or
    upper case, and outer white space removed."""
    return df.withColumns(
        {
            "block_name": strip_ws(title_case(F.coalesce(F.col("block_name"), F.lit("Unknown Block")))),
            "gender": strip_ws(title_case(F.coalesce(F.col("gender"), F.lit("Unknown")))),
            "category": strip_ws(F.upper(F.coalesce(F.col("category"), F.lit("General")))),
            "class_name": strip_ws(F.coalesce(F.col("class_name"), F.lit("Unknown Class"))),
            "dropout_year": strip_ws(F.coalesce(F.col("dropout_year"), F.lit("Unknown"))),
        }
    )
