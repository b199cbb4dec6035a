"""Mix documents of several sources to target weights by Pareto order sampling.

A source's target divided by its size says how often its documents belong in the mix, for
example 1.4 times on average. Documents of LONG_WORDS words or more are preferred: they
belong in it PREFERENCE times as often as shorter ones, up to the most copies allowed. The
whole copies are certain. What remains is a document's inclusion probability: documents are
ranked by their random odds over their inclusion odds, and the best-ranked are taken until
the source's words are used up, so the sample has a fixed size in words rather than a random
one. One more document, the one that fits best, closes most of the gap that whole documents
leave.

The random numbers are hashes of the rows, so reruns agree. Rows that repeat in every column
are sampled as one unit, whose copies are then dealt evenly to them. Ranks are summed in
RANK_BINS bins per source: only documents in the bin where the words run out are sorted, so a
source with most of the rows is never gathered. A null source is a source of its own; null
and empty texts have no words, and a source without words gets target 0. An empty table gives
an empty result. Only DataFrame functions are used. What is ordered in one task is a table
with one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewell.llm.tables import WORD, stored, text_key
from tracewell.operators.joins import bounded_broadcast

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
LONG_WORDS = 100
PREFERENCE = 1.5
RANK_BINS = 1024
REPEATS = 10_000  # repeated rows written by one task at a time


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size). Sources by code point, null
    last, take the weights in turn. Targets share ``share`` of all sizes by weight, stop
    at ``most`` times the source's size, and the excess goes to the others by weight."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.select("source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
                           (F.col("source_size") * most).alias("cap"))
    # With sources in the order in which they fill up, the level per weight is the
    # highest one that any number of full sources implies.
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    heavy = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    level = weighed.withColumn("level", left / heavy).withColumn("level", F.max("level").over(everyone))
    return level.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def rates(sizes: DataFrame, most: float = MOST_COPIES, preference: float = PREFERENCE) -> DataFrame:
    """Adds ``long_rate`` and ``short_rate``, how often long and short documents belong in the
    mix, to a table of (source, source_size, long_size, target)."""
    short_size = F.col("source_size") - F.col("long_size")
    long_rate = F.when(F.col("source_size") > 0, F.least(
        F.lit(most), F.col("target") * preference / (F.col("long_size") * preference + short_size))).otherwise(0.0)
    short_rate = F.when(short_size > 0, (F.col("target") - F.col("long_rate") * F.col("long_size")) / short_size).otherwise(0.0)
    return sizes.withColumn("long_rate", F.round(long_rate, 9)).withColumn("short_rate", F.round(short_rate, 9))


def _ranked(units: DataFrame, plan: DataFrame, rows: Column) -> DataFrame:
    """Adds the source's plan and each unit's certain copies (``whole``), inclusion probability
    (``part``), Pareto rank from 0 to 1 and bin. A unit stands for ``rows`` equal rows."""
    joined = units.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    copies = F.when(F.col("size") >= LONG_WORDS, F.col("long_rate")).otherwise(F.col("short_rate")) * rows
    # With r = odds of u / odds of part, this is r / (1 + r): the order is the same.
    far, near = F.col("u") * (1 - F.col("part")), (1 - F.col("u")) * F.col("part")
    return (joined.withColumn("whole", F.floor(copies)).withColumn("part", copies - F.col("whole"))
            .withColumn("rank", far / (far + near)).withColumn("bin", F.floor(F.col("rank") * RANK_BINS).cast("int")))


def mix(df: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, seed: int = 7,
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Input rows as the struct ``row`` with size (words), source_size, target and
    ``copies``, how often the mix takes the document."""
    others = F.to_json(F.struct(*[df[c] for c in df.columns if c != text_col]))
    key = F.struct(F.xxhash64(others).alias("others"), F.col(text_col).isNull().alias("no_text"), text_key(text_col).alias("text"))
    docs = df.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), key.alias("key"), word_count(F.col(text_col)).alias("size"))
    docs = docs.withColumn("u", (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / F.lit(float(1 << 53)))
    units = stored(docs.groupBy("source", "key", "size", "u").agg(F.count(F.lit(1)).alias("rows")), "mix-units")

    words = F.col("size") * F.col("rows")
    sizes = units.groupBy("source").agg(F.sum(words).alias("source_size"), F.sum(F.when(F.col("size") >= LONG_WORDS, words).otherwise(0)).alias("long_size"))
    wanted = targets(sizes, weights, share, most).join(sizes.select(F.col("source").alias("s"), "long_size"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = stored(rates(wanted, most), "mix-rates")
    ranked = _ranked(units, bounded_broadcast(plan), F.col("rows"))

    # The bin in which the words that certain copies leave to a source run out.
    open_ = F.when(F.col("part") > 0, F.col("size")).otherwise(0)
    bins = stored(ranked.groupBy("source", "target", "bin").agg(F.sum(open_).alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain")), "mix-bins")
    whole = Window.partitionBy("source")
    before = F.sum("words").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    running = bins.select("source", "bin", "words", F.coalesce(before, F.lit(0)).alias("before"), (F.col("target") - F.sum("certain").over(whole)).alias("rest"))
    over = F.when(F.col("before") + F.col("words") > F.col("rest"), F.struct("bin", "before"))
    cut = running.groupBy(F.col("source").alias("s")).agg(F.max("rest").alias("rest"), F.min(over).alias("cut"), F.sum("words").alias("all"))
    plan = stored(plan.join(cut, F.col("source").eqNullSafe(F.col("s"))).select(
        plan["*"], "rest", F.coalesce("cut.bin", F.lit(RANK_BINS + 1)).alias("cut"), F.coalesce("cut.before", "all").alias("before")), "mix-cuts")

    # In that bin, take units in Pareto order while they fit.
    ranked = _ranked(units, bounded_broadcast(plan), F.col("rows")).where("part > 0 and bin >= cut")
    through = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0))
    taken = ranked.where("bin = cut").withColumn("through", F.col("before") + through).where("through <= rest")
    taken = stored(taken.select("source", "key", "through"), "mix-edge")

    # The best fit for the words still missing, among units not taken yet.
    done = taken.groupBy(F.col("source").alias("s")).agg(F.max("through").alias("through"))
    left = ranked.join(taken.select("key"), "key", "left_anti").join(bounded_broadcast(done, bound=plan), F.col("source").eqNullSafe(F.col("s")), "left")
    fit = left.withColumn("gap", F.col("rest") - F.coalesce("through", "before")).withColumn("miss", F.abs(F.col("size") - F.col("gap"))).where("miss < gap")
    last = stored(fit.groupBy("source").agg(F.min(F.struct("miss", "rank", "key", "bin")).alias("x")).select("source", "x.key", "x.bin"), "mix-last")
    extra = taken.select("key").union(last.select("key")).withColumn("more", F.lit(1))
    also = last.select(F.col("source").alias("s"), F.col("bin").alias("also"))
    plan = stored(plan.join(also, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "mix-plan")

    # Only units of the two special bins need a look at the table of exceptions.
    columns = ["row", "size", "source_size", "target"]
    special = (F.col("bin") == F.col("cut")) | F.col("bin").eqNullSafe(F.col("also"))
    plain = F.when((F.col("part") > 0) & (F.col("bin") < F.col("cut")), 1).otherwise(0)
    total = F.col("whole") + F.greatest(F.coalesce("more", F.lit(0)), plain)
    repeated = units.where("rows > 1")
    single = docs if repeated.isEmpty() else docs.join(bounded_broadcast(repeated.select("key")), "key", "left_anti")
    decided = _ranked(single, bounded_broadcast(plan), F.lit(1))
    usual = decided.where(~special).select(*columns, (F.col("whole") + plain).cast("int").alias("copies"))
    rare = decided.where(special).join(extra, "key", "left").select(*columns, total.cast("int").alias("copies"))
    if repeated.isEmpty():
        return usual.union(rare)

    # Equal rows are written anew from one of them, in blocks, so that none of them meet in one task.
    one = docs.join(bounded_broadcast(repeated.select("key")), "key", "left_semi").groupBy("key").agg(F.any_value("row").alias("row"))
    dealt = _ranked(repeated, bounded_broadcast(plan), F.col("rows")).join(extra, "key", "left").withColumn("total", total).join(one, "key")
    blocks = dealt.select(*columns, "rows", "total", F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(REPEATS))).alias("first"))
    numbers = F.sequence("first", F.least(F.col("first") + REPEATS, "rows") - 1)
    each = blocks.repartition("first", "size").select("*", F.explode(numbers).alias("number"))
    base = F.floor(F.col("total") / F.col("rows"))
    again = each.select(*columns, (base + (F.col("number") < F.col("total") - base * F.col("rows")).cast("int")).cast("int").alias("copies"))
    return usual.union(rare).union(again)
