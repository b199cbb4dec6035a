"""Operators on single texts, against brute force, exact round trips or held-out data."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tracewell.llm import bpe, host_rules, language, paragraph_sketch, quality, secrets, token_counts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TABLES = ["odd", "documents"]


@pytest.fixture(scope="module")
def tokenizer():
    ranks = bpe.read_ranks(bpe.ranks_path())
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_bpe_of_long_unbroken_words(spark, tokenizer):
    rng, codec = random.Random(4), bpe.codec(bpe.ranks_path())
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "aé中ab", "a", "=", "sth", " ", "\n"]
    words = ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(700))) for _ in range(300)]
    words += ["".join(rng.choices(alphabets[0], k=100_000)), "ab" * 50_000]
    assert codec.encode(words).to_pylist() == [tokenizer.encode_ordinary(w) for w in words]


def test_bpe_forgets_rare_pieces_only(monkeypatch, tokenizer):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 40)
    codec = bpe.Codec(bpe.ranks_path())
    for i in range(30):
        texts = [f"often zq{i}x zq{i + 1}x", None, "often qqz often"]
        assert codec.encode(texts).to_pylist() == [tokenizer.encode_ordinary(t or "") for t in texts]
    assert len(codec.known) <= 40 and " qqz" in codec.known


def test_edits_give_the_counts_of_the_edited_text(tokenizer):
    rng, known = random.Random(5), token_counts.pieces(bpe.ranks_path())
    alphabet = ["it's ", "word", " ", "\n", "\n\n", "  ", "'", "re", "é", "12", "!?", "😀", "long text here "]
    for _ in range(150):
        text = "".join(rng.choices(alphabet, k=rng.randrange(120)))
        doc = token_counts.Counted(known, text, *map(token_counts.sums, token_counts.leaves(known, text)))
        for _ in range(4):
            start = rng.randrange(len(text) + 3)
            end, new = start + rng.randrange(12), "".join(rng.choices(alphabet, k=rng.randrange(4)))
            start, end = min(start, len(text)), min(end, len(text))
            text = text[:start] + new + text[end:]
            doc.edit(start, end, new)
            assert doc.text == text
            assert doc.tree[1][0] == len(tokenizer.encode_ordinary(text))
            assert doc.tree[0][0] == len(text)


def test_an_edit_of_a_long_text_encodes_little_of_it():
    known, text = token_counts.pieces(bpe.ranks_path()), "some plain words " * 5000
    doc = token_counts.Counted(known, text, *map(token_counts.sums, token_counts.leaves(known, text)))
    doc.edit(40_000, 40_010, "other")
    assert doc.encoded < 500


def _measures(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    symbols = sum((text or "").count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_a_host_of_failures_takes_its_good_document_along(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"bad {i}", "junk.example") for i in range(40)] + [(100, good, "junk.example")]
    rows += [(200 + i, good + str(i), f"fine{i % 5}.example") for i in range(60)] + [(300, good, "one.example"), (301, "bad", "one.example")]
    kept = {r.doc_id for r in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(200, 260), 300}


def test_tiny_hosts_that_do_not_differ_are_not_blocked(spark):
    rng, sizes = np.random.default_rng(1), [1] * 3000 + [3] * 300
    hosts = [(f"h{i}",) for i, n in enumerate(sizes) for _ in range(n)]
    rows = [(host, bool(fails)) for (host,), fails in zip(hosts, rng.random(len(hosts)) < 0.2)]
    rates = host_rules.host_rates(spark.createDataFrame(rows, "host string, fails boolean"), {"rule": "fails"}).collect()
    assert len(rates) == len(sizes) and not any(r.blocked for r in rates)


def test_small_hosts_that_differ_are_blocked_beside_a_large_one(spark):
    rows = [("large", i % 10 == 0) for i in range(5000)] + [(f"h{i}", i % 4 == 0) for i in range(200) for _ in range(5)]
    rates = host_rules.host_rates(spark.createDataFrame(rows, "host string, fails boolean"), {"rule": "fails"}).collect()
    assert {r.host for r in rates if r.blocked} == {f"h{i}" for i in range(0, 200, 4)}


# Patterns without the (?i) flag, so that only A-Z and a-z match.
_KEY = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in k) for k in ("password", "passwd", "secret", "token", "api_?key"))
_BASE = [
    (re.compile(rf"""({_KEY})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    (re.compile("[0-9a-f]+"), 0, 24),
]


def test_workers_close_the_tokenizer_database(spark):
    path = bpe.ranks_path()

    @F.arrow_udf("boolean")
    def is_open(ids: pa.Array) -> pa.Array:
        return pa.array(["db" in vars(bpe.codec(path))] * len(ids))

    df = spark.createDataFrame([("some unusualwords here",)] * 2, "text string").coalesce(1)
    coded = df.select(bpe.encode_and_decode(F.col("text")).alias("x"))
    assert [bytes(r.x.bytes) for r in coded.collect()] == [b"some unusualwords here"] * 2
    assert [r.open for r in coded.select(is_open("x.ids").alias("open")).collect()] == [False] * 2


def test_texts_whose_matches_are_too_short(spark):
    # credentials made up for the test
    texts = ["token: abc", "see AKIAAKIA", "plain_words_but_long_enough", "token: abc secret=abcdef12"]
    found = secrets.scan_secrets(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    rows = found.select("row.*", secrets.span_list(F.col("spans")).alias("spans"), secrets.redact(F.col("row.text"), F.col("spans")).alias("masked")).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["", "", "", "assign:11:26"]
    assert [r.masked for r in rows] == [*texts[:3], "token: abc secret=<secret>"]


def test_widely_copied_tokens_are_examples(spark):
    # credentials made up for the test
    own, copied = "ghp_a1B2c3D4e5F6g7H8i9J0", "ghp_Z1y2X3w4V5u6T7s8R9q0"
    rows = [(i, f"see {copied} here", f"owner{i}") for i in range(6)] + [(9, f"key {own}", "owner1"), (10, f"again {own}", "owner1")]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where(F.size("spans") > 0).select("row.doc_id").collect()} == {9, 10}


def test_examples_in_many_repositories_of_one_owner(spark):
    # credentials made up for the test
    rows = [(i, "see ghp_Z1y2X3w4V5u6T7s8R9q0 here", "owner") for i in range(6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert secrets.scan_secrets(df, max_repositories=5).where(F.size("spans") > 0).count() == 0
    spans = [r.spans for r in secrets.scan_secrets(df, max_repositories=6).collect()]
    assert [(len(s), s[0].owners, s[0].repositories, s[0].live) for s in spans] == [(1, 1, 6, True)] * 6


def test_a_text_with_very_many_secrets(spark):
    # credentials made up for the test
    text = "é ".join(f"token=abc{i:06d} deadbeefdeadbeefdeadbeef{i:06x}\n" for i in range(12_000))
    start = time.monotonic()
    row = secrets.scan_secrets(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")).select(
        F.size("spans").alias("n"), F.try_element_at("spans", F.lit(-1)).alias("last"), secrets.redact(F.col("row.text"), F.col("spans")).alias("masked")).first()
    assert time.monotonic() - start < 60
    assert row.n == 24_000 and text[row.last.start : row.last.end] == f"deadbeefdeadbeefdeadbeef{11_999:06x}"
    assert row.masked == "é ".join(["token=<secret> <secret>\n"] * 12_000)


def _summed(word, grid, chances):
    """All segmentations, by exact fractions: no scaling and no parts."""
    numbers = {}
    for n in range(1, len(grid.by_length) + 1):
        for start in range(len(word) - n + 1):
            numbers[start, n] = int(grid.find([word[start : start + n]], n)[-1, -n, 0])

    @cache
    def onward(start):
        ways = [(n, numbers[start, n]) for n in range(1, len(grid.by_length) + 1) if (start, n) in numbers]
        return Fraction(1) if start == len(word) else sum(Fraction(chances[i]) * onward(start + n) for n, i in ways if i >= 0)

    for start in range(len(word), -1, -1):
        onward(start)
    return onward(0)


def test_scores_sum_all_segmentations():
    grid, rng = language.lattice(language.pieces_path()), np.random.default_rng(3)
    assert len(grid.by_length) == 16
    chances = np.vstack([rng.random((grid.size, 2)) ** 9 + 1e-9, np.zeros(2)])
    words = ["▁thing", "▁", "é中", "▁internationalization", "▁" + "straightforwardresponsibilities" * 2, "-" * 33, "representation" * 40, "x" * 64]
    model = language.Model(language.pieces_path(), ["a", "b"], chances[:-1])
    model.learn(words)
    for word, found in zip(words, model.odds):
        for column in (0, 1):
            exact = _summed(word, grid, chances[:, column])
            assert found[column] == pytest.approx(math.log(exact.numerator) - math.log(exact.denominator), rel=1e-9)


def test_pieces_are_counted_by_the_chance_of_their_segmentations():
    grid, word = language.lattice(language.pieces_path()), "▁thing"
    chances = np.append(np.random.default_rng(5).random(grid.size), 0)
    expected, total = np.zeros(len(chances)), 0

    def walk(start, chance, used):
        nonlocal total
        if start == len(word):
            total += chance
            np.add.at(expected, used, chance)
        for n in range(1, len(word) - start + 1):
            piece = int(grid.find([word[start : start + n]], n)[-1, -n, 0])
            if piece >= 0:
                walk(start + n, chance * chances[piece], [*used, piece])

    walk(0, 1.0, [])
    found = language.expected_counts(grid.find([word], len(word)), chances[:, None], np.array([3]))
    assert np.allclose(found, 3 * expected / total)


def test_quality_on_labels_it_has_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 3 > 0"))
    rows = docs.join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", quality.score(model).alias("score")).collect()
    assert np.mean([(r.score >= quality.THRESHOLD) == (r.quality == 1) for r in rows]) > 0.95


def test_quality_learns_from_all_other_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.where("doc_id % 3 > 0")
    model = quality.train(docs, labels)
    rows = docs.join(labels, "doc_id", "left").orderBy("doc_id").toPandas()
    views = [np.array([quality.content_features((t or "").encode()) for t in rows.text]),
             np.array([quality.metadata_features(*m) for m in zip(rows.source, rows.lang, rows.n_chars)])]
    views = [x.astype(np.float32).astype(float) for x in views]
    known = rows.quality.isin([0, 1]).to_numpy()
    rest, seen = [x[~known] for x in views], []

    def others(teachers, pupils, shift):
        seen.append(sum(np.abs(teachers[0].log_odds(rest[0]) + shift) > 3))
        return quality.exchange(rest, teachers, pupils, shift)

    expected = quality.co_train([x[known] for x in views], rows.quality[known].to_numpy(int), others)
    assert min(seen) > 0
    for found, own in zip(model.views, expected.views):
        np.testing.assert_allclose(found.weights, own.weights, atol=1e-6)


@pytest.mark.parametrize("n_bad", [1, 2, 5])
def test_quality_with_few_bad_labels(spark, sf001, n_bad):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    bad = labels.where("quality = 0").orderBy("doc_id")
    few = labels.where("quality = 1").union(bad.limit(n_bad))
    # Fewer places than labels, so that a plain sample would miss most bad ones.
    model = quality.train(docs, few, labelled=400)
    scores = docs.join(few, "doc_id").select("quality", quality.score(model).alias("score")).collect()
    assert all(r.score < quality.THRESHOLD for r in scores if r.quality == 0)
    assert np.mean([r.score >= quality.THRESHOLD for r in scores if r.quality == 1]) > 0.95


def test_sketches_recover_exactly_what_differs():
    rng = random.Random(2)
    lines = [f"line number {i}" for i in range(400)]
    pairs = [(rng.sample(lines, rng.randrange(300)), rng.choices(lines, k=rng.randrange(300))) for _ in range(40)] + [([], []), (lines, lines)]
    left, right = ([paragraph_sketch.digests("\n".join(p[i]).encode()) for p in pairs] for i in (0, 1))
    pair, digest, side = paragraph_sketch.difference(left, right)
    for i, (a, b) in enumerate(zip(left, right)):
        assert set(digest[(pair == i) & (side == 1)]) == set(a) - set(b)
        assert set(digest[(pair == i) & (side == -1)]) == set(b) - set(a)


def test_stored_fingerprints_subtract(spark):
    text = "\n".join(f"line number {i}" for i in range(500))
    rows = spark.createDataFrame([(text, text + "\none more"), (text, text), (text, "all\n" * 60), (None, None)], "a string, b string")
    prints = rows.select(paragraph_sketch.compare(F.col("a"), F.col("b")).fingerprints.alias("p"))
    found = [r[0] for r in prints.select(paragraph_sketch.fingerprint_difference(F.col("p")[0], F.col("p")[1])).collect()]
    assert [(d.digest, d.side) for d in found[0]] == [(f"{int(paragraph_sketch.digests(b'one more')[0]):016x}", -1)]
    assert found[1:] == [[], None, []]
