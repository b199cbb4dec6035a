"""The operators over a stored documents table, as functions of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewell.llm import bpe, exact_copies, host_rules, language, mixing, quality, secrets, sharding, simhash
from tracewell.llm.tables import documents
from tracewell.sources.tables import read_table


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard (0 to 7) and slot; shards have near equal bytes."""
    dealt = sharding.shard_documents(documents(spark, root), shards=8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.mix(documents(spark, root)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of good quality and whether it is kept."""
    docs = documents(spark, root)
    score = quality.score(quality.train(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", score.alias("score")).select("*", (F.col("score") >= quality.THRESHOLD).alias("kept"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component it belongs to."""
    return simhash.near_duplicates(documents(spark, root), words=3, distance=3)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of their decoding."""
    coded = documents(spark, root).select("doc_id", bpe.encode_and_decode(F.col("text")).alias("x"))
    return coded.select(
        "doc_id",
        F.size("x.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("x.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("x.bytes", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, and all spans."""
    found = secrets.scan_secrets(documents(spark, root)).select("row.doc_id", "spans")
    fixed = F.filter("spans", lambda s: s["kind"] < len(secrets.PATTERNS))

    def count(kind: str):
        number = secrets.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents."""
    docs = documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def host_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and whether it and its host pass the rules."""
    return host_rules.judge(documents(spark, root))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and the document of it that stays, the one
    with the largest id."""
    return exact_copies.find_copies(documents(spark, root), largest=True)
