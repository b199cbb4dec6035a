"""From raw documents to training tokens: quality, near-duplicates, secrets, mix, BPE.

``run`` applies the stages in turn. Each reads what its predecessor kept, stored as
Parquet in the cluster's shared folder, so a lost executor never repeats a whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.llm import bpe, mixing, quality, secrets, simhash
from tracewell.llm.tables import DOCUMENT_COLUMNS, documents, stored
from tracewell.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(model) >= quality.THRESHOLD).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one(docs, words=3, distance=3).select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked in the text; every document stays."""
    found = secrets.scan_secrets(docs).select("row.*", "spans")
    text = secrets.redact(F.col("text"), F.col("spans"))
    masked = found.withColumns({"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("n_chars"))})
    return masked.select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document appears as often as the weighted mix of sources takes it."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*").select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the bytes they decode to, which shows
    that they give back the text."""
    coded = docs.select("doc_id", "lang", "source", bpe.encode_and_decode(F.col("text")).alias("x"))
    return coded.select("doc_id", "lang", "source", F.col("x.ids").alias("token_ids"), F.size("x.ids").alias("n_tokens"),
                        F.sha2("x.bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
