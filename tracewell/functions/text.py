"""Text cleaning expressions.

Free text arrives with tabs, no-break spaces and newlines around it, in any case,
and with Hindi written in both composed and decomposed forms. Matching only works
after the same cleaning is applied to text and rules alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as outer white space: Java's \s, every Unicode separator
# (\p{Z}, which includes the no-break space), NEL and the four ASCII separators.
WHITE_SPACE_CLASS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"

# Letters that have case; a title-cased word starts at the first of these after
# any other character.
CASED_LETTER_CLASS = r"[\p{Lu}\p{Ll}\p{Lt}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept."""
    return F.regexp_replace(col_of(c), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def blank_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def nfc(c: str | Column) -> Column:
    """Unicode NFC composition, computed in the JVM.

    Spark has no NFC function, but it ships ICU4J (used for collations), whose
    static ``Normalizer.compose(text, false)`` is NFC; ``reflect`` calls it per
    value inside the task. Pure-ASCII values are already NFC and short-circuit
    before the call. ``reflect`` is marked non-deterministic, so Spark computes
    the value once and never re-evaluates it; filters on other columns are best
    applied before cleaning.
    """
    c = col_of(c)
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c.rlike(r"^[\x00-\x7F]*$"), c).otherwise(composed)


def clean(c: str | Column) -> Column:
    """'' for null, outer white space stripped, then NFC."""
    return nfc(strip_ws(blank_if_null(c)))


def title_case(c: str | Column) -> Column:
    """Upper-case each cased letter that follows a non-cased character (or starts
    the text) and lower-case the other cased letters; other characters stay."""
    runs = F.regexp_extract_all(
        col_of(c), F.lit(rf"({CASED_LETTER_CLASS}+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+)"), 1
    )
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(rf"^{CASED_LETTER_CLASS}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))
