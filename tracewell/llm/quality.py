"""Quality classifier by co-training: two views of a document teach each other.

One classifier sees only the text's content, the other only the page's metadata
(source, language, length). Both start from labelled documents. In each round, each labels
all other documents of which it is sure, and the other learns from them too: Spark's tasks
add up what those documents contribute to a step towards the best weights, so any number of
documents can take part and only one matrix per view comes back. Both are
calibrated on labelled documents that neither has learned from, before each round and at
the end, when their evidence is added up to score every document.

At most LABELLED labelled documents are used, those with the lowest hash of the id. Each
class has half of the places, and what a rare class leaves free goes to the other, so a
rare class is never missed. Scores follow the classes' shares among all labelled documents,
not those in the sample. All documents are scored on their whole text. Null and empty texts
score by metadata and an all-zero content vector; null metadata is a value of its own. If
the labelled documents hold only one class or none, every document scores 1. Repeated rows
score alike. An empty table has nothing to learn from and gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewell.llm.tables import stored

LABELLED = 12_000
ROUNDS = 3
# Steps of each classifier per round; each reads all documents' features.
STEPS = 2
# A view labels a document for the other one if it is this sure.
SURE = 0.95
# A document is rejected if its chance of good quality is lower than this.
THRESHOLD = 0.5

# Character classes: other, lower, upper, digit, blank, line end, sentence mark, symbol.
_CLASS = np.full(256, 1, np.uint8)
for _number, _members in enumerate(
    (b"", b"", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"-()?", b"!#$%&*+/<=>@[\\]^_`{|}~")
):
    _CLASS[list(_members)] = _number
_CLASS[:9] = 0
_CLASSES = 8


def content_features(text: bytes) -> np.ndarray:
    """How character classes follow each other, and how much words and lines repeat."""
    out = np.zeros(_CLASSES * _CLASSES + 6)
    if not text:
        return out
    kinds = _CLASS[np.frombuffer(text, np.uint8)]
    steps = np.bincount(kinds[:-1] * np.uint8(_CLASSES) + kinds[1:], minlength=_CLASSES * _CLASSES)
    out[: _CLASSES * _CLASSES] = np.sqrt(steps / len(text))
    words = text.split()
    if words:
        lines = text.split(b"\n")
        pairs = len(words) - 1
        out[-6:] = (
            1,
            len(set(words)) / len(words),
            len(set(zip(words, words[1:]))) / pairs if pairs else 1,
            sum(map(bytes.__eq__, words, words[1:])) / pairs if pairs else 0,
            len(set(lines)) / len(lines),
            np.log1p(len(words)) / 10,
        )
    return out


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """One-hot source (32 buckets), language (16) and length class (24)."""
    out = np.zeros(32 + 16 + 24)
    out[0 if source is None else 1 + zlib.crc32(source.encode()) % 31] = 1
    out[32 + (0 if lang is None else 1 + zlib.crc32(lang.encode()) % 15)] = 1
    out[48 + (0 if n_chars is None else 1 + min(22, int(max(n_chars, 0)).bit_length()))] = 1
    return out


class Classifier(NamedTuple):
    """Logistic regression; log_odds of the positive class."""

    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 60) -> Classifier:
        fitted = Classifier(np.zeros(x.shape[1] + 1))
        for _ in range(steps):
            fitted = fitted.step(fitted.sums(x, y), penalty)
        return fitted

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What rows add to a step: the slope, and behind it a bound of the curvature, with
        which a step never goes too far, however wrong the current weights are."""
        x = np.column_stack([x, np.ones(len(x))])
        odds = np.clip(x @ self.weights, -30, 30)
        size = np.maximum(np.abs(odds), 1e-3)
        return np.vstack([x.T @ (1 / (1 + np.exp(-odds)) - y), (x * (np.tanh(size / 2) / (2 * size))[:, None]).T @ x])

    def step(self, sums: np.ndarray, penalty: float = 1.0) -> Classifier:
        ridge = np.full(len(self.weights), penalty)
        ridge[-1] = 1e-6
        return Classifier(self.weights - np.linalg.solve(sums[1:] + np.diag(ridge), sums[0] + ridge * self.weights))

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> Classifier:
        """The same view of documents, with odds that fit the given ones."""
        scale, offset = Classifier.fit(self.log_odds(x)[:, None], y, 1e-3).weights
        return Classifier(self.weights * scale + np.eye(len(self.weights))[-1] * offset)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


class Model(NamedTuple):
    """Both views' calibrated classifiers, and the log odds of good quality among all
    labelled documents and among those that calibrated."""

    views: tuple[Classifier, Classifier]
    prior: float
    held_prior: float

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        total = np.full(len(content), self.prior)
        for view, x in zip(self.views, (content, metadata)):
            total += view.log_odds(x) - self.held_prior
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log(np.sum(labels == 1) / np.sum(labels == 0)))


def split(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents to learn from and of those that calibrate: every fourth of
    each class, but at least one. A class's only document does both."""
    learned, held = [], []
    for own in (np.flatnonzero(labels == quality) for quality in (0, 1)):
        held.append(own[3::4] if len(own) > 3 else own[-1:])
        learned.append(np.setdiff1d(own, held[-1]) if len(own) > 1 else own)
    return np.sort(np.concatenate(learned)), np.sort(np.concatenate(held))


def exchange(views: list[np.ndarray], teachers: list[Classifier], pupils: list[Classifier], shift: float) -> list[np.ndarray]:
    """For each pupil, the sums over the documents that the other view's teacher is sure of."""
    found = []
    for own, other in ((0, 1), (1, 0)):
        odds = teachers[other].log_odds(views[other]) + shift
        sure = np.abs(odds) >= np.log(SURE / (1 - SURE))
        found.append(pupils[own].sums(views[own][sure], odds[sure] > 0))
    return found


def co_train(views: list[np.ndarray], labels: np.ndarray, others: Callable[..., list[np.ndarray]], rounds: int = ROUNDS,
             prior: float | None = None) -> Model | None:
    """Learn from labelled documents (1 or 0) and from ``others``, which does the work of
    ``exchange`` over all other documents. ``prior``: log odds of good quality where the
    labelled documents come from, if they are not a plain sample of it."""
    if not {0, 1} <= set(labels.tolist()):
        return None
    learned, held = split(labels)
    prior = _log_odds(labels) if prior is None else prior
    held_prior = _log_odds(labels[held])
    fitted = [Classifier.fit(x[learned], labels[learned]) for x in views]
    for _ in range(rounds):
        teachers = [f.calibrate(x[held], labels[held]) for f, x in zip(fitted, views)]
        for _ in range(STEPS):
            sums = others(teachers, fitted, prior - held_prior)
            fitted = [f.step(f.sums(x[learned], labels[learned]) + more) for f, x, more in zip(fitted, views, sums)]
    return Model(tuple(f.calibrate(x[held], labels[held]) for f, x in zip(fitted, views)), prior, held_prior)


def _views(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> list[np.ndarray]:
    content = [content_features(t.as_py() or b"") for t in text.cast(pa.binary())]
    metadata = [metadata_features(*m) for m in zip(source.to_pylist(), lang.to_pylist(), n_chars.to_pylist())]
    return [np.array(content), np.array(metadata)]


def _columns() -> list[Column]:
    return [F.col("text").cast("string"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("long")]


def _matrices(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch[name].flatten().to_numpy().reshape(len(batch), -1).astype(float) for name in ("content", "metadata")]


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> Model | None:
    """Fit on at most ``labelled`` documents with a quality of 0 or 1, and on all others.
    None if the labelled documents don't hold both classes."""

    @F.arrow_udf("struct<content:array<float>,metadata:array<float>>")
    def features(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        lists = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in _views(text, source, lang, n_chars)]
        return pa.StructArray.from_arrays(lists, ["content", "metadata"])

    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "quality-labels")
    sizes = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    bad, good = sizes.get(0, 0), sizes.get(1, 0)
    if not bad or not good:
        return None
    half = labelled // 2
    places = {0: max(half, labelled - good), 1: max(labelled - half, labelled - bad)}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    first, second = (known.where(F.col("quality") == q).orderBy(*order).limit(n) for q, n in places.items())
    sample = F.broadcast(first.union(second))  # at most ``labelled`` rows of two numbers
    rows = stored(docs.select("doc_id", features(*_columns()).alias("x")).select("doc_id", "x.*"), "quality-features")
    chosen = rows.join(sample, "doc_id").toArrow().sort_by("doc_id")
    rest = rows.join(sample, "doc_id", "left_anti").select("content", "metadata")

    def others(teachers: list[Classifier], pupils: list[Classifier], shift: float) -> list[np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(sum(len(p.weights) * (len(p.weights) + 1) for p in pupils))
            for batch in batches:
                if len(batch):
                    totals += np.concatenate([s.ravel() for s in exchange(_matrices(batch), teachers, pupils, shift)])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)], ["place", "value"])

        sums = rest.mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        flat = np.zeros(sum(len(p.weights) * (len(p.weights) + 1) for p in pupils))
        flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
        size = len(pupils[0].weights)
        return [part.reshape(-1, len(p.weights)) for part, p in zip(np.split(flat, [size * (size + 1)]), pupils)]

    return co_train(_matrices(chosen.combine_chunks().to_batches()[0]), chosen["quality"].to_numpy(), others, rounds, float(np.log(good / bad)))


def score(model: Model | None) -> Column:
    """Chance of good quality (0 to 1) of a row of documents."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def quality(text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array(model.score(*_views(text, source, lang, n_chars)) if len(text) else [], pa.float64())

    return quality(*_columns())
