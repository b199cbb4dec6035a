"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word
can be cut into pieces in many ways; a forward pass adds up the probability of all of
them. A text's evidence is the sum over its words, so long texts are scored whole. Words
of any length are too: the sums at the end of one part of a long word start the next part.
The piece probabilities are learned by expectation-maximisation from the words of a
bounded sample of labelled documents: SAMPLE_PER_LANGUAGE of each language, SAMPLE in
all. There, and only there, words of over PART_CHARS characters are cut into words of that
length. The expectation step runs in Spark's tasks; only one number per piece and language
comes back.

Null texts and texts without a letter are ``und`` with score 0, as is every text if
there is nothing to learn from. Letter case is ignored. Repeated rows score alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewell.llm.tables import steps, stored

PIECES_FILE = "piece_bpe_32k.model"
SAMPLE_PER_LANGUAGE = 1500
SAMPLE = 20_000
PART_BITS = 8
ROUNDS = 3
UNKNOWN = "und"
# Places of a word that are summed before the sums are scaled, so that they stay above zero.
PART_CHARS = 32
KNOWN_CHARS = 2_500_000
STEP_CHARS = 1_000_000
STEP_WORDS = 4_000
_LEAST = 1e-9
_START, _PRIME = np.uint64(14_695_981_039_346_656_037), np.uint64(1_099_511_628_211)


def pieces_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


class Lattice:
    """Finds the vocabulary's pieces inside words, many words at a time."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i)}
        self.by_length = []  # hashes of the pieces of each length, sorted, and their first number
        self.size = 1  # number 0 stands for a character that is no piece
        for length in range(1, max(map(len, pieces)) + 1):
            own = [p for p in pieces if len(p) == length]
            hashes = np.full(len(own), _START)
            for codes in self._codes(own, length):
                hashes = (hashes ^ codes) * _PRIME
            self.by_length.append((np.sort(hashes), self.size))
            self.size += len(own)

    @staticmethod
    def _codes(words: list[str], width: int) -> np.ndarray:
        """(place, word): the characters."""
        padded = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass")
        return np.frombuffer(padded, "<u4").reshape(len(words), width).T.astype(np.uint64)

    def find(self, words: list[str], width: int) -> np.ndarray:
        """(place, length, word): the number of the piece that ends at a place, or -1. The
        longest pieces come first, so the last n are those of up to n characters."""
        codes = self._codes(words, width)
        found = np.full((width, len(self.by_length), len(words)), -1, np.int32)
        hashes = np.full((width + 1, len(words)), _START)
        for length, (known, first) in enumerate(self.by_length[:width], 1):
            hashes = (hashes[:-1] ^ codes[length - 1 :]) * _PRIME  # of every run of this length
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(hashes.shape, bool)
            found[length - 1 :, -length] = np.where(hit, at + first, 0 if length == 1 else -1)
        return found


@cache
def lattice(path: str) -> Lattice:
    return Lattice(path)


def forward(found: np.ndarray, chances: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """(place, word, language): the summed probability of all ways to reach a place.
    ``chances`` has a row per piece and a last row of zeros for "no piece". ``before`` holds
    the sums of the first places, if they are known; else words start at the first place."""
    width, longest, words = found.shape
    sums = np.empty((width + 1, words, chances.shape[1]))
    known = 1 if before is None else len(before)
    sums[:known] = 1 if before is None else before
    for end in range(known, width + 1):
        most = min(longest, end)
        np.einsum("lwk,lwk->wk", sums[end - most : end], chances[found[end - 1, -most:]], out=sums[end])
    return sums


def log_chances(words: list[str], grid: Lattice, chances: np.ndarray) -> np.ndarray:
    """(word, language): the logarithm of the summed probability of all segmentations."""
    sizes, every = np.fromiter(map(len, words), np.int64, len(words)), np.arange(len(words))
    width, longest = int(sizes.max()), len(grid.by_length)
    total, before = np.zeros((len(words), chances.shape[1])), None
    for done in range(0, width, PART_CHARS):
        start = done - (0 if before is None else len(before) - 1)
        end = min(done + PART_CHARS, width)
        sums = forward(grid.find([w[start:end] for w in words], end - start), chances, before)
        last = sums[np.minimum(sizes, end) - start, every]
        total += np.log(last)
        before = sums[-longest:] / last
    return total


def expected_counts(found: np.ndarray, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each piece occurs, weighing each word's segmentations by probability."""
    before = forward(found, chances)[:, :, 0]
    width, longest, words = found.shape
    after = np.zeros((width + 1, words))
    after[width] = 1
    counts = np.zeros(len(chances))
    for end in range(width, 0, -1):
        most = min(longest, end)
        piece = found[end - 1, -most:]
        onward = chances[piece, 0] * after[end]
        after[end - most : end] += onward
        share = before[end - most : end] * onward / before[width]
        counts += np.bincount((piece % len(chances)).ravel(), (share * weights).ravel(), len(chances))
    return counts


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the words of each length, in steps. Lengths of more than one part are
    rounded up to whole parts."""
    sizes = np.fromiter(map(len, words), np.int64)
    sizes = np.where(sizes > PART_CHARS, -(-sizes // PART_CHARS) * PART_CHARS, sizes)
    for width in np.unique(sizes):
        rows = np.flatnonzero(sizes == width)
        for k in range(0, len(rows), STEP_WORDS):
            yield int(width), rows[k : k + STEP_WORDS]


def words_of(text: str) -> list[str]:
    """Lower-case words with the vocabulary's mark for a word's start."""
    return ["▁" + w for w in text.lower().split()]


class Model:
    """Piece probabilities of each language, and the words a task has scored."""

    def __init__(self, path: str, languages: list[str], chances: np.ndarray):
        self.path, self.languages = path, languages
        self.chances = np.vstack([chances, np.zeros(len(languages))])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.odds = np.empty((0, len(self.languages)))

    def learn(self, words: list[str]) -> None:
        odds = np.empty((len(words), len(self.languages)))
        for _, rows in _by_length(words):
            odds[rows] = log_chances([words[r] for r in rows], lattice(self.path), self.chances)
        self.letters += sum(map(len, words))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.odds = np.concatenate([self.odds, odds])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its chance."""
        cut = [words_of(t) for t in texts]
        distinct = set(chain.from_iterable(cut))
        fresh = distinct - self.known.keys()
        if self.letters + sum(map(len, fresh)) > KNOWN_CHARS:
            self.forget()
            fresh = distinct
        if fresh:
            self.learn(list(fresh))
        total = np.zeros((len(cut), len(self.languages)))
        for row, words in enumerate(cut):
            if words:
                total[row] = self.odds[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[i] for i in best], share


def train(docs: DataFrame, path: str | None = None, rounds: int = ROUNDS, per_language: int = SAMPLE_PER_LANGUAGE,
          most: int = SAMPLE) -> Model | None:
    """Learn from documents with a lang. None if there are none."""
    path = path or pieces_path()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    labelled = docs.where("lang is not null and doc_id is not null")
    # A language's documents are ranked within ranges of the hash; what earlier ranges hold
    # is added from a small table, so a common language is never sorted in one task.
    part = F.shiftright(F.xxhash64("doc_id"), 64 - PART_BITS).alias("part")
    within = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    ahead = labelled.select("doc_id", "lang", part).withColumn("within", within).where(F.col("within") <= per_language)
    earlier = F.sum("n").over(Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = ahead.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n")).select("lang", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    ranked = ahead.join(before.where(F.col("before") < per_language), ["lang", "part"]).withColumn("turn", F.col("before") + F.col("within"))
    chosen = ranked.where(F.col("turn") <= per_language).orderBy("turn", *order).limit(most)
    # At most ``most`` ids.
    texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                words = [w[i : i + PART_CHARS] for w in words_of(text or "") for i in range(0, len(w), PART_CHARS)]
                columns = [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word"])

    words = stored(texts.mapInArrow(cut, "lang string, word string").groupBy("lang", "word").count(), "language-words")
    languages = [r[0] for r in words.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return None
    size = lattice(path).size
    chances = np.full((size, len(languages)), 1 / size)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size + 1, len(languages)))
        known = np.vstack([chances, np.zeros(len(languages))])
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch.column(0).to_pylist()])
            word, count = np.array(batch.column(1).to_pylist(), dtype=object), batch.column(2).to_numpy()
            for number in np.unique(lang):
                own, counts = word[lang == number].tolist(), count[lang == number]
                for width, rows in _by_length(own):
                    found = lattice(path).find([own[r] for r in rows], width)
                    totals[:, number] += expected_counts(found, known[:, [number]], counts[rows])
        piece, number = np.nonzero(totals[:size])
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(number), pa.array(totals[piece, number])], ["piece", "number", "n"])

    for _ in range(rounds):
        sums = words.mapInArrow(expect, "piece long, number long, n double").groupBy("piece", "number").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full((size, len(languages)), 0.01)
        counts[sums["piece"].to_numpy(), sums["number"].to_numpy()] += sums["n"].to_numpy()
        chances = np.maximum(counts / counts.sum(axis=0), _LEAST)
    return Model(path, languages, chances)


def identify(model: Model | None, text: str | Column = "text") -> Column:
    """Struct of lang and score (0 to 1) of each whole text."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        lang, score, texts = [], [], pc.fill_null(texts, "")
        for a, b in steps(pc.binary_length(texts).to_numpy(zero_copy_only=False), STEP_CHARS):
            found = model.predict(texts[a:b].to_pylist())
            lang += found[0]
            score += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
