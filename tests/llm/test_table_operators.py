"""Operators on whole tables: shards, mixes, near-duplicates and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tracewell.llm import mixing, simhash

TABLES = ["odd", "documents"]


def _water_level(sizes, weights, share=1.5, most=2.0):
    """Share out by weight, stop at the cap, share the excess again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while open_ and left > 1e-9:
        part, total = left, sum(weights[s] for s in open_)
        for s in list(open_):
            give = min(part * weights[s] / total, most * sizes[s] - target[s])
            target[s] += give
            left -= give
            if target[s] >= most * sizes[s] - 1e-9:
                open_.discard(s)
    return target


def test_repeated_rows_share_their_copies(spark):
    # made up for the test: one row 2,700 times beside single ones
    same = spark.range(2700).select(F.lit(1).alias("doc_id"), F.lit("ten words " * 5).alias("text"), F.lit("b").alias("source"))
    words = F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 150).cast("int")), " ")
    rest = spark.range(10, 910).select("id", words, F.when(F.col("id") % 3 > 0, "b").otherwise("a"))
    rows = mixing.mix(same.union(rest)).select("row.doc_id", "row.source", "size", "target", "copies").toPandas()
    assert len(rows) == 3600 and rows["copies"].between(0, 2).all()
    for _, part in rows.groupby("source"):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= part["size"].max() / 2
    assert rows[rows["doc_id"] == 1]["copies"].nunique() == 2


def _fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints):
    label = np.arange(len(prints))
    near = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3] for p in prints]
    while True:
        new = np.array([min(label[n]) for n in near])
        if (new == label).all():
            return label
        label = new


def test_chains_of_close_fingerprints_are_one_component(spark):
    rng, chain = np.random.default_rng(4), [0]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << int(b) for b in rng.choice(63, 3, replace=False)))
    prints = [p for p in dict.fromkeys(chain)] + [int(x) for x in rng.integers(0, 2**62, 50)]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in simhash.components(simhash.links(df, group_limit=2)).collect()}
    ordered = sorted(prints)
    assert {p: found.get(p, p) for p in ordered} == {p: ordered[c] for p, c in zip(ordered, _components(ordered))}


def test_the_pipeline_masks_secrets_and_keeps_one_copy(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert once.groupBy("text").count().where("count > 1").count() == 0
    masked = corpus_pipeline.mask_secrets(spark, once, sf0001)
    assert masked.count() == once.count()
    assert masked.where(F.col("text").rlike("[0-9a-f]{24}")).count() == 0
    assert corpus_pipeline.run(spark, sf0001).where("n_tokens = 0").count() == 0
