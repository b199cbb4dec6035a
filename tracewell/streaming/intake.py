"""Keep the collection table and the progress figures current from a stream
of form posts.

Posts land as Parquet files (post_id, received_at, body). Each micro-batch is
parsed with a fixed schema and triaged; rejected posts go to a quarantine
folder for that batch; accepted ones are merged into the collection with the
same latest-per-PEN rule as the batch job.

Storage. Batch N writes one segment, ``collection/segment=N-N``: the newest accepted row of
each PEN in that batch, so it writes in proportion to its own posts. Readers merge the
segments that together cover all batches. Whenever FANOUT, FANOUT ** 2, ... batches are
complete, their segments are merged into one that covers the same batches; readers go on
using the parts until it is complete, so every reader sees one consistent state. A row is
rewritten once per power of FANOUT, and few segments are left to merge on reading. The
newest two snapshots stay readable; segments of the running stream that neither of them
needs are removed as it goes on.

Progress. The summary, district and reason figures are kept as counts. For the students a
batch changes, their previous rows count -1 and their new rows +1, so a resubmission moves a
student out of the old bucket; the new figures are the previous ones plus these deltas.

Restarts and replays. The stream checkpoint records which files each batch
read, so a restart neither loses nor repeats posts. A batch that runs again
after a crash rewrites only its own folders (keyed by batch id), and the merge is a max over (updated_at, seq), so
duplicate deliveries, client retries and late posts give the same rows whatever
the batch boundaries. State is kept for every PEN and never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.functions.rounding import pct_half_up
from tracewell.functions.text import strip_ws
from tracewell.operators import collection as CO
from tracewell.sources.tables import FORM_POSTS_SCHEMA
from tracewell.workspace import list_subdirs, path_exists, remove_folder, write_replace

FANOUT = 8
SEGMENT_PREFIX = "segment="
BATCH_PREFIX = "batch="

SUMMARY_COUNTS = ["collected", "studying", "not_studying", "deceased", "willing", "unwilling", "mode_regular",
                  "mode_nios"]


def _name(batch_id: int) -> str:
    return f"{BATCH_PREFIX}{batch_id:012d}"


def _batches(spark: SparkSession, base: str, before: int | None = None) -> list[int]:
    """Batch ids under base, newest first."""
    ids = []
    for name in list_subdirs(spark, base):
        if not name.startswith(BATCH_PREFIX):
            continue
        bid = int(name[len(BATCH_PREFIX):])
        if before is not None and bid >= before:
            continue
        ids.append(bid)
    return sorted(ids, reverse=True)


def _latest(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The newest batch with a completed write."""
    return next((b for b in _batches(spark, base, before) if path_exists(spark, f"{base}/{_name(b)}/_SUCCESS")), None)


def _segment(out: str, first: int, last: int) -> str:
    return f"{out}/collection/{SEGMENT_PREFIX}{first:012d}-{last:012d}"


def segments_up_to(spark: SparkSession, out: str, last: int, first: int = 0) -> list[tuple[int, int]]:
    """The fewest complete segments, newest first, that together hold batches first to last."""
    names = [n[len(SEGMENT_PREFIX):] for n in list_subdirs(spark, f"{out}/collection") if n.startswith(SEGMENT_PREFIX)]
    found, chosen = [tuple(map(int, n.split("-"))) for n in names], []
    while last >= first:
        ending = sorted(s for s in found if s[1] == last and s[0] >= first)
        whole = next((s for s in ending if path_exists(spark, f"{_segment(out, *s)}/_SUCCESS")), None)
        if whole is None:
            raise RuntimeError(f"no complete segment in {out}/collection ends with batch {last}")
        chosen.append(whole)
        last = whole[0] - 1
    return chosen


def newest_batch(spark: SparkSession, out: str) -> int:
    """The newest batch whose rows are stored; -1 if there is none."""
    names = [n for n in list_subdirs(spark, f"{out}/collection") if n.startswith(SEGMENT_PREFIX)]
    ends = {int(n.split("-")[1]): n for n in names if path_exists(spark, f"{out}/collection/{n}/_SUCCESS")}
    return max(ends, default=-1)


def _read_segments(spark: SparkSession, out: str, segments: list[tuple[int, int]]) -> DataFrame:
    """The segments' rows, not merged yet."""
    if not segments:
        return spark.createDataFrame([], CO.collection_schema())
    return spark.read.schema(CO.collection_schema()).parquet(*[_segment(out, *s) for s in segments])


def read_posts_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FORM_POSTS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """One row per collection row with its trimmed progress fields and a sign."""
    st = strip_ws(F.col("current_status"))
    rs = strip_ws(F.col("reason"))
    d = strip_ws(F.col("district"))
    return rows.select(
        F.lit(sign).alias("sign"),
        F.when(d == "", F.lit("Unknown")).otherwise(d).alias("district"),
        st.alias("st"),
        rs.alias("rs"),
        strip_ws(F.col("willing")).alias("w"),
        strip_ws(F.col("mode")).alias("m"),
    )


def _summary_deltas(c: DataFrame) -> DataFrame:
    s, st, rs = F.col("sign"), F.col("st"), F.col("rs")
    living_ns = (st == "Not Studying") & (rs != "Death")

    def tally(cond):
        return F.sum(F.when(cond, s).otherwise(F.lit(0))).cast("long")

    return c.agg(
        F.sum(s).cast("long").alias("collected"),
        tally(st == "Studying").alias("studying"),
        tally(living_ns).alias("not_studying"),
        tally((st == "Not Studying") & (rs == "Death")).alias("deceased"),
        tally(living_ns & (F.col("w") == "Yes")).alias("willing"),
        tally(living_ns & (F.col("w") == "No")).alias("unwilling"),
        tally(living_ns & (F.col("m") == "Regular")).alias("mode_regular"),
        tally(living_ns & (F.col("m") == "NIOS")).alias("mode_nios"),
    )


def _district_deltas(c: DataFrame) -> DataFrame:
    s, st, rs = F.col("sign"), F.col("st"), F.col("rs")

    def tally(cond):
        return F.sum(F.when(cond, s).otherwise(F.lit(0))).cast("long")

    return c.groupBy("district").agg(
        F.sum(s).cast("long").alias("collected"),
        tally(st == "Studying").alias("studying"),
        tally((st == "Not Studying") & (rs != "Death")).alias("not_studying"),
        tally((st == "Not Studying") & (rs == "Death")).alias("deceased"),
    )


def _reason_deltas(c: DataFrame) -> DataFrame:
    picked = c.where((F.col("st") == "Not Studying") & (F.col("rs") != ""))
    return picked.groupBy(F.col("rs").alias("reason")).agg(F.sum("sign").cast("long").alias("students"))


def _add(prev: DataFrame | None, delta: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    if prev is not None:
        delta = delta.unionByName(prev.select(*keys, *counts))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    return delta.groupBy(*keys).agg(*sums) if keys else delta.agg(*sums)


def make_batch_writer(out: str, roster: DataFrame | None = None, fanout: int = FANOUT):
    """foreachBatch function: triage, quarantine, store the batch's segment, update the
    progress figures (with a roster), and merge segments that are due."""
    written: set[tuple[int, int]] = set()  # segments of this run that still exist

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        triaged = CO.triage(batch, distinct=False).select(
            "post_id", "received_at", "body", "reject_reason", *CO.COLLECTION_COLUMNS
        )
        triaged.persist()
        try:
            write_replace(
                triaged.where(F.col("reject_reason").isNotNull())
                .select("post_id", "received_at", "reject_reason", "body")
                .dropDuplicates(["post_id"]),
                f"{out}/rejects/{_name(batch_id)}",
            )
            accepted = CO.latest_per_pen(triaged.where(F.col("reject_reason").isNull()))
            write_replace(accepted, _segment(out, batch_id, batch_id))
        finally:
            triaged.unpersist()
        before = segments_up_to(spark, out, batch_id - 1)
        if roster is not None:
            _update_progress(spark, out, batch_id, before, roster)
        width = 1
        while (batch_id + 1) % (width * fanout) == 0:
            width *= fanout
        first = batch_id + 1 - width
        if width > 1:
            parts = _read_segments(spark, out, segments_up_to(spark, out, batch_id, first))
            write_replace(CO.latest_per_pen(parts), _segment(out, first, batch_id))
        # A replay of this batch, or a reader of the one before, needs the segments before it.
        written.update({(batch_id, batch_id), (first, batch_id)})
        needed = {*before, *segments_up_to(spark, out, batch_id)}
        for segment in written - needed:
            remove_folder(spark, _segment(out, *segment))
        written.intersection_update(needed)

    return write_batch


def _update_progress(spark: SparkSession, out: str, batch_id: int, before: list[tuple[int, int]], roster: DataFrame) -> None:
    """Progress figures after this batch = figures before it + deltas of the
    students it changed (old row -1, new row +1)."""
    changed = _read_segments(spark, out, [(batch_id, batch_id)])
    old = CO.latest_per_pen(_read_segments(spark, out, before).join(changed.select("pen"), "pen", "left_semi"))
    c = _contributions(CO.upsert(old, changed), +1).unionByName(_contributions(old, -1))
    base = _latest(spark, f"{out}/progress/summary", before=batch_id)

    def prev_table(name):
        return spark.read.parquet(f"{out}/progress/{name}/{_name(base)}") if base is not None else None

    counts = _add(prev_table("summary_counts"), _summary_deltas(c), [], SUMMARY_COUNTS)
    write_replace(counts.coalesce(1), f"{out}/progress/summary_counts/{_name(batch_id)}")
    counts = spark.read.parquet(f"{out}/progress/summary_counts/{_name(batch_id)}")
    target = roster.agg(F.count(F.lit(1)).alias("target_total"))
    summary = target.crossJoin(counts).select(
        "target_total",
        *SUMMARY_COUNTS,
        pct_half_up(F.col("collected"), F.col("target_total")).alias("collected_pct"),
        pct_half_up(F.col("studying"), F.col("collected")).alias("studying_pct"),
        pct_half_up(F.col("not_studying"), F.col("collected")).alias("not_studying_pct"),
    )
    districts = _add(prev_table("districts"), _district_deltas(c), ["district"],
                     ["collected", "studying", "not_studying", "deceased"]).where(F.col("collected") > 0)
    reasons = _add(prev_table("reasons"), _reason_deltas(c), ["reason"], ["students"]).where(F.col("students") > 0)
    write_replace(districts, f"{out}/progress/districts/{_name(batch_id)}")
    write_replace(reasons, f"{out}/progress/reasons/{_name(batch_id)}")
    # Written last: its completion marks the batch's progress as complete.
    write_replace(summary.coalesce(1), f"{out}/progress/summary/{_name(batch_id)}")


def run_intake(spark: SparkSession, source_dir: str, out: str, glob: str = "*.parquet",
               roster: DataFrame | None = None, max_files_per_trigger: int | None = None,
               available_now: bool = True, processing_time: str | None = None, fanout: int = FANOUT):
    """Start (or resume, from out/_checkpoint) the intake stream. With
    available_now the call returns once every file present has been read;
    otherwise the running query is returned."""
    stream = read_posts_stream(spark, source_dir, glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(make_batch_writer(out, roster, fanout)).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "30 seconds").start()


def current_collection(spark: SparkSession, out: str) -> DataFrame:
    """The collection as of the newest complete batch."""
    segments = segments_up_to(spark, out, newest_batch(spark, out))
    return CO.latest_per_pen(_read_segments(spark, out, segments))


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined posts over all batches, one row per post id."""
    base = f"{out}/rejects"
    if not path_exists(spark, base):
        return spark.createDataFrame([], "post_id long, received_at timestamp, reject_reason string, body string")
    return spark.read.parquet(base).drop("batch").dropDuplicates(["post_id"])


def current_progress(spark: SparkSession, out: str, table: str = "summary") -> DataFrame | None:
    """A progress table (summary, districts or reasons) as of the newest batch
    whose progress is complete."""
    bid = _latest(spark, f"{out}/progress/summary")
    if bid is None:
        return None
    return spark.read.parquet(f"{out}/progress/{table}/{_name(bid)}")
