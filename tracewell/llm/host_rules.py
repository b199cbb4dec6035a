"""Quality rules judged by host: a host most of whose documents fail a rule goes.

Every document is measured on its whole text. Failures of each rule are counted per
host, and a host's rate is shrunk towards the corpus by a beta prior whose strength
comes from how much hosts differ beyond what chance does to hosts of their sizes, so a
host with few documents isn't judged by them alone. A host whose shrunk rate for any rule passes BLOCK_RATE is blocked, and its
documents go with it. A document that fails the base rules goes whatever its host.

A null host is a host of its own. Null and empty texts have no words and fail the base
rules. Repeated rows count each time. An empty table gives an empty result. Only
DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.llm.tables import WORD, stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
BLOCK_RATE = 0.5
# Bounds of the prior's strength, in documents.
WEAKEST, STRONGEST = 1.0, 1000.0

# A document fails a rule if the expression holds; all are about its measurements.
BASE_RULES = {
    "few_words": f"n_words < {LEAST_WORDS}",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words inside a window of three that the text has twice or more. ``windows`` are
    (hash, place), sorted, so equal windows are neighbours."""

    def place_if_repeated(x: Column, i: Column) -> Column:
        same = [F.coalesce(F.get(windows, i + step)["hash"] == x["hash"], F.lit(False)) for step in (-1, 1)]
        return F.when(same[0] | same[1], x["place"])

    places = F.sort_array(F.array_compact(F.transform(windows, place_if_repeated)))

    def cover(state: Column, place: Column) -> Column:
        fresh = place + 3 - F.greatest(place, state["end"])
        return F.struct((place + 3).alias("end"), (state["words"] + fresh).alias("words"))

    return F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), cover, lambda s: s["words"])


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Input columns but the text, with the measurements of each whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    first = df.select(
        *[c for c in df.columns if c != text_col],
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    hashed = F.transform("words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("place")))
    windows = F.sort_array(F.slice(hashed, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    second = first.withColumn("windows", windows)
    return second.select(
        *[c for c in df.columns if c != text_col],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def host_rates(measured: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """Per host: documents, the shrunk failure rate of each rule, and blocked."""
    failed = [F.avg(F.expr(rule).cast("int")).alias(name) for name, rule in rules.items()]
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *failed)
    moments = [
        m
        for name in rules
        for m in (
            (F.sum(F.col(name) * F.col("documents")) / F.sum("documents")).alias(f"{name}_mean"),
            F.avg(name).alias(f"{name}_typical"),
            F.var_pop(name).alias(f"{name}_variance"),
        )
    ]
    prior = hosts.agg(F.avg(1 / F.col("documents")).alias("chance"), *moments)  # one row

    def shrunk(name: str) -> Column:
        mean, typical, variance = (F.col(f"{name}_{moment}") for moment in ("mean", "typical", "variance"))
        # If hosts didn't differ, their rates would still vary by spread * chance.
        spread = typical * (1 - typical)
        excess = variance - spread * F.col("chance")
        fitted = F.when(excess > 1e-12, (spread - variance) / excess).otherwise(STRONGEST)
        strength = F.least(F.greatest(fitted, F.lit(WEAKEST)), F.lit(STRONGEST))
        return ((F.col(name) * F.col("documents") + mean * strength) / (F.col("documents") + strength)).alias(name)

    rates = hosts.join(F.broadcast(prior)).select("host", "documents", *[shrunk(name) for name in rules])
    return rates.withColumn("blocked", reduce(or_, [F.col(name) > BLOCK_RATE for name in rules]))


def judge(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per input row: id_col, the measurements, base_failed, host_blocked and kept."""
    narrow = df.select(F.col(id_col), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    measured = stored(measure(narrow, "text"), "rule-measurements")
    verdicts = host_rates(measured).select(F.col("host").alias("judged"), F.col("blocked").alias("host_blocked"))
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")))
    base = reduce(or_, [F.expr(rule) for rule in BASE_RULES.values()])
    return joined.drop("host", "judged").withColumn("base_failed", base).withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_blocked"))
