"""Secrets in texts, judged by who owns them across the whole corpus.

Three fixed patterns find assignments, access keys and hex keys. Beside them, long
mixed tokens are candidates only: a real credential stays with its owner, while an
example from a manual is copied widely. So every candidate's hash is counted over
distinct repositories and distinct owners, and a mixed token is reported only if it is live:
at most ``max_owners`` owners and ``max_repositories`` repositories have it. Spans found by
the fixed patterns always stay; their ``live`` flag carries the same verdict.

The patterns read each text once, and what they find is stored before it is judged. Offsets
are code points, end exclusive; they are summed up in blocks, so a text with very many
secrets costs little more than its length. Null and empty texts have no spans; a null owner
counts as one owner. Equal texts get equal spans. An empty table gives an empty result.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.llm.tables import stored, text_key

# kind, pattern, group that holds the secret, fewest characters of that group
PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
MIXED = ("mixed", r"[A-Za-z0-9_-]{20,}", 0, 20)
KINDS = [kind for kind, *_ in PATTERNS] + [MIXED[0]]
MASK = "<secret>"
BLOCK = 100
_FOUND = "array<struct<gap:int,size:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _before(values: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of int, all earlier values folded into one, from 0 on."""
    def running(some: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(some, first, lambda s, x: F.struct(fold(s["at"], x).alias("at"), F.array_append(s["out"], s["at"]).alias("out")), lambda s: s["out"])

    def in_blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(starts, lambda i: F.slice(v, i, BLOCK))
        return _let(blocks, lambda bs: F.flatten(F.zip_with(
            bs, running(F.transform(bs, lambda b: F.aggregate(b, F.lit(0), lambda a, x: fold(a, x))), F.lit(0)), running)))

    return _let(values, in_blocks)


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches: the characters since the one before, those of the
    match, and the secret in it."""
    hits, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    sizes = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.when(hit.isNotNull(), F.struct(F.length(gap).alias("gap"), F.length(hit).alias("size"))))
    found = F.zip_with(F.array_compact(sizes), values, lambda m, value: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), value.alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_FOUND))


def _spans(found: Column, kind: str, least: int) -> Column:
    """The matches with a secret of ``least`` characters or more, by their offsets."""
    ends = _before(F.transform(found, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
    spans = F.zip_with(found, ends, lambda m, before: F.struct(
        (before + m["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (before + m["gap"] + m["size"]).alias("end"), m["value"].alias("value")))
    return F.filter(spans, lambda s: F.length(s["value"]) >= least)


def _apart(mixed: Column, fixed: Column) -> Column:
    """Mixed tokens that are long enough to hold a digit, a lower-case and an upper-case
    letter, and overlap no fixed span."""
    parts = ("[0-9]", "[a-z]", "[A-Z]")
    varied = F.filter(mixed, lambda s: reduce(and_, (s["value"].rlike(p) for p in parts)))
    return F.when(F.size(varied) == 0, varied).otherwise(F.filter(
        varied, lambda m: ~F.exists(fixed, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))))


def scan_secrets(df: DataFrame, max_owners: int = 2, max_repositories: int = 1000, text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """Input rows as the struct ``row`` with ``spans``: start, end, kind (a position in
    KINDS), value, how many owners and repositories have the value, and live."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = stored(df.select(F.struct("*").alias("row"), text_key(text_col).alias("key"), F.col(repository_col).cast("string").alias("repository"),
                            F.col(owner_col).cast("string").alias("owner"), *[_found(text, *p).alias(p[0]) for p in [*PATTERNS, MIXED]]), "secret-matches")
    some = reduce(lambda a, b: a | b, [F.size(kind) > 0 for kind in KINDS])
    fixed = F.array_sort(F.concat(*[_spans(F.col(kind), kind, least) for kind, _, _, least in PATTERNS]))
    spans = read.where(some).select("row", "key", "repository", "owner", fixed.alias("fixed"), _spans(F.col(MIXED[0]), MIXED[0], MIXED[3]).alias("mixed"))
    spans = spans.withColumn("spans", F.concat("fixed", _apart(F.col("mixed"), F.col("fixed"))))
    hits = spans.select("key", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"),
                        F.posexplode("spans.value").alias("place", "value")).withColumn("digest", F.sha2("value", 256)).drop("value")
    hits = stored(hits.distinct(), "secret-candidates")
    spread = hits.groupBy("digest").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    # Equal texts have equal spans, so each distinct text gets its counts once, in order of the spans.
    counts = hits.select("key", "place", "digest").distinct().join(spread, "digest").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("place", "owners", "repositories"))).alias("counts"))

    def judged(s: Column, n: Column) -> Column:
        live = (n["owners"] <= max_owners) & (n["repositories"] <= max_repositories)
        return F.struct(*[s[f].alias(f) for f in ("start", "kind", "end", "value")], n["owners"].alias("owners"), n["repositories"].alias("repositories"), live.alias("live"))

    # A text whose matches all lack a secret has no spans, and so no counts.
    known = F.coalesce("counts", F.array().cast(counts.schema["counts"].dataType))
    kept = F.filter(F.zip_with("spans", known, judged), lambda s: s["live"] | (s["kind"] < len(PATTERNS)))
    with_spans = spans.join(counts, "key", "left").select("row", F.array_sort(kept).alias("spans"))
    none = F.array().cast(with_spans.schema["spans"].dataType)
    return read.where(~some).select("row", none.alias("spans")).union(with_spans)


def redact(text: Column, spans: Column) -> Column:
    """The text with the secret part of every span replaced by MASK. Pieces are cut out of
    blocks, as finding a place in a text takes time in proportion to its offset."""
    def keep(spans: Column) -> Column:
        covered = _before(F.transform(spans, lambda s: s["end"]), F.greatest)
        pieces = F.zip_with(spans, covered, lambda s, at: F.when(s["end"] > at, F.struct(
            at.alias("from"), F.greatest(s["end"] - F.length(s["value"]), at).alias("to"))))
        return F.array_compact(pieces)

    def block(pieces: Column) -> Column:
        start = pieces[0]["from"]
        part = F.substring(text, start + 1, F.element_at(pieces, -1)["to"] - start)
        return _let(part, lambda own: F.array_join(F.transform(
            pieces, lambda p: F.concat(F.substring(own, p["from"] - start + 1, p["to"] - p["from"]), F.lit(MASK))), ""))

    def masked(pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        return F.array_join(F.transform(starts, lambda i: _let(F.slice(pieces, i, BLOCK), block)), "")

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(_let(_let(spans, keep), masked), F.substring(text, end + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
