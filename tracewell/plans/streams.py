"""Streaming jobs over the stored form posts.

The posts table is read as a file stream: all part files of its folder, or the one
file it consists of, so the same code serves a landing folder that new post files
keep arriving in. Reruns resume from the checkpoint. A single posts file that has been
replaced is another stream, with its own checkpoint and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewell.operators import roster as RO
from tracewell.sources import tables as T
from tracewell.streaming import intake
from tracewell.workspace import file_version, job_dir

FILES_PER_BATCH = 256


def _run(spark: SparkSession, root: str, job: str, roster: DataFrame | None = None) -> str:
    """Take in all posts not read yet; returns the folder of the stream's state."""
    posts = T.table_path(root, "form_posts")
    version = file_version(spark, posts)
    out = job_dir(spark, job, root, *([version] if version else []))
    folder, name = (root, posts.rpartition("/")[2]) if version else (posts, "*.parquet")
    intake.run_intake(spark, folder, out, glob=name, roster=roster, max_files_per_trigger=FILES_PER_BATCH)
    return out


def submission_stream(spark: SparkSession, root: str) -> DataFrame:
    out = _run(spark, root, "collection_intake")
    return intake.current_collection(spark, out)


def progress_stream(spark: SparkSession, root: str) -> DataFrame:
    roster = T.target_students(spark, root)
    out = _run(spark, root, "progress_intake", roster)
    summary = intake.current_progress(spark, out, "summary")
    if summary is None:
        return RO.summary(intake.current_collection(spark, out), roster)
    return summary
