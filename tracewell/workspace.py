"""Where jobs write their tables, checkpoints and stream state.

Everything goes under one shared folder that every executor can reach: the
session setting ``spark.tracewell.output.dir`` if given, else a ``tracewell`` folder
inside the cluster's ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tracewell import __version__

OUTPUT_DIR_KEY = "spark.tracewell.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ck = checkpoint_dir(spark)
    if not ck:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return f"{ck.rstrip('/')}/tracewell"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the configured shared folder if none is set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ck = checkpoint_dir(spark) or f"{output_root(spark)}/_checkpoints"
        sc.setCheckpointDir(ck)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs; a rerun replaces its content."""
    base = f"{output_root(spark)}/{job}"
    if inputs:
        digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
        base = f"{base}/{digest}"
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared folder; survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


VERSION_PREFIX = "version="


def publish(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None, **options) -> str:
    """Write a table as a new version under path and return the version's folder.

    A version counts once its ``_SUCCESS`` file is there, which Spark writes last. Readers
    of ``current`` therefore see the earlier table as a whole while a rerun writes, and
    after one that failed. Earlier versions stay, for readers that still use them, until
    whoever runs the jobs removes them."""
    taken = [int(name[len(VERSION_PREFIX):]) for name in list_subdirs(df.sparkSession, path) if name.startswith(VERSION_PREFIX)]
    folder = f"{path}/{VERSION_PREFIX}{max(taken, default=0) + 1:06d}"
    writer = df.write.format(fmt).options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)
    return folder


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version under path."""
    versions = [name for name in list_subdirs(spark, path) if name.startswith(VERSION_PREFIX)]
    return next((f"{path}/{v}" for v in reversed(versions) if path_exists(spark, f"{path}/{v}/_SUCCESS")), None)


def write_replace(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  **options) -> None:
    """Write a folder that belongs to one step alone, such as one batch of a stream;
    the step may run again after a crash."""
    w = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def input_version(spark: SparkSession, *paths: str) -> str:
    """Digest of the names, sizes and times of all files of the tables at paths, and of
    this library's version. It changes whenever one of them does."""
    found = [__version__]
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def file_version(spark: SparkSession, path: str) -> str | None:
    """Size and time of a single file; None for a folder."""
    fs, p = _fs(spark, path)
    status = fs.getFileStatus(p)
    return None if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under path ([] if path does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def single_file(spark: SparkSession, folder: str, target: str, suffix: str) -> str:
    """Move the one part file a ``coalesce(1)`` write left in folder to target
    (a file path), and remove the folder this run wrote. Returns target."""
    fs, p = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one {suffix} part file in {folder}, found {len(parts)}")
    jvm = spark.sparkContext._jvm
    dest = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dest):
        fs.delete(dest, False)
    fs.rename(parts[0], dest)
    fs.delete(p, True)
    return target
