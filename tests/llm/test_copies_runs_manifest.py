"""Exact copies, periodic runs and the Merkle manifest, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracewell.llm import exact_copies, merkle, periodic_runs

TABLES = ["odd", "documents"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_copies_spread_over_many_ranges_and_batches(spark):
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {key: spark.conf.get(key) for key in changed}
    texts = ["often", "often", "often", "o" * 70 + "a", "o" * 70 + "b", None]
    rows = [(i, texts[i * i % 6]) for i in range(900)]
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        found = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found} == {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_copies_compare_the_normalised_text(spark):
    rows = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.kept) for r in exact_copies.find_copies(rows, F.lower("text")).collect()) == [(1, True), (2, False), (3, True)]


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(80))]
        if words and rng.random() < 0.5:
            words = (words[: rng.randrange(1, 12)] * 20)[: rng.randrange(1, 60)] + words
        shortest = rng.choice([2, 12])
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64), shortest).tolist()] == all_runs(words, shortest)


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and every node's siblings from the bottom up."""
    paths, below, row = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(row) > 1:
        runs = [range(i, min(i + 3, len(row))) for i in range(0, len(row), 3)]
        for run in runs:
            for i in run:
                for member in below[i]:
                    paths[member] += [row[k] for k in run if k != i]
        below = [[m for i in run for m in below[i]] for run in runs]
        row = [digest("".join(row[i] for i in run)) for run in runs]
    return row[0], paths


def manifest_of(rows: list[tuple]) -> list[tuple]:
    def leaf(doc_id, text, lang, source, n_chars):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0], leaf(*row[:5])))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(sources[s])]) for s in ordered]
    root, tops = tree([t[0] for t in trees])
    return [
        (doc_id, own, subroot, root, digest("".join(path + top)))
        for s, (subroot, paths), top in zip(ordered, trees, tops)
        for (_, doc_id, own), path in zip(sorted(sources[s]), paths)
    ]


def _manifest(df):
    found = merkle.manifest(df, changed=merkle.leaf(text=F.concat("text", F.lit("!"))))
    path = F.col("path")
    return found.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(path).alias("proof"),
                        merkle.fold(F.col("leaf"), path).alias("folded"), merkle.fold(F.col("changed"), path).alias("other"))


@pytest.mark.parametrize("size", [0, 1, 4, 3 ** merkle.LEVELS, 3 ** merkle.LEVELS * 2 + 1])
def test_manifest_of_one_source_in_blocks(spark, size):
    rows = [(i, f"t{i}", "en", "s" if i % 50 else None, i) for i in range(size)]
    found = _manifest(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()
    assert sorted(tuple(r[:5]) for r in found) == (sorted(manifest_of(rows)) if rows else [])
    assert all(r.folded == r.root for r in found)
