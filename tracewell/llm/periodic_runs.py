"""Periodic runs: stretches of words that repeat with a fixed period, and texts without them.

A run with smallest period p is a stretch of at least two periods in which words p apart
are equal and which no neighbouring word extends. Each step builds a dictionary of basic
factors: for every power of two, stretches of that many words get the same number if they
are equal. A stretch of L words taken at every L-th word then proposes the distances to
its successors (2L - 1 to 4L - 2 words on) as periods: every run of such a period holds
one of these stretches a whole period before its end. Successors in an arithmetic
progression that begins at the stretch itself belong to a run of that shorter period,
which a smaller L has proposed. Proposals are extended both ways by means of the
dictionary, and runs found more than once keep their smallest period.

Words are numbered per document, so no run crosses documents. Null, empty and blank texts
have no runs and collapse to an empty text. Repeated rows get equal results. A step takes
whole texts of about STEP_CHARS characters in all, or one longer text; its dictionary holds
four bytes for each word and each power of two up to the longest repeated stretch.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewell.llm.tables import steps

SHORTEST = 12
STEP_CHARS = 1_000_000
# Successors compared at a time.
COMPARED = 4_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _shared_numbers(keys: np.ndarray) -> np.ndarray:
    """A number from 1 that equal keys share; 0 for a key that occurs once."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[number] > 1, number + 1, 0).astype(np.int32)


class Factors:
    """The numbers of all stretches of 1, 2, 4, ... words, by first word. Behind the last
    word comes a 0, which equals nothing."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.levels = [np.append(_shared_numbers(words), np.int32(0))]
        while True:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            at = np.flatnonzero((last[:-half] > 0) & (last[half:] > 0))
            numbers = _shared_numbers(last[at].astype(np.int64) << 32 | last[at + half])
            if not numbers.any():
                return
            self.levels.append(np.zeros_like(last))
            self.levels[-1][at] = numbers

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a on equal those from b on, or before a those before b."""
        done = np.zeros_like(a)
        for k in range(len(self.levels) - 1, -1, -1):
            move = -done - (1 << k) if back else done
            x, y = a + move, b + move
            inside = (x >= 0) & (y < self.size)
            x, y = self.levels[k][np.where(inside, x, self.size)], self.levels[k][np.where(inside, y, self.size)]
            done += ((x == y) & (x > 0)).astype(done.dtype) << k
        return done

    def proposals(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of stretches of 2**k words and the periods that their successors propose."""
        numbers, length = self.levels[k], 1 << k
        blocks = np.arange(0, self.size, length)
        blocks = blocks[numbers[blocks] > 0]
        ahead = np.lib.stride_tricks.sliding_window_view(np.append(numbers, np.zeros(4 * length, np.int32)), 2 * length)
        places, periods = [], []
        group = max(1, COMPARED // (2 * length))
        for own in (blocks[i : i + group] for i in range(0, len(blocks), group)):
            row, after = np.nonzero(ahead[own + 2 * length - 1] == numbers[own][:, None])
            found, first, count = np.unique(row, return_index=True, return_counts=True)
            many = count > 2
            start, first, last = own[found[many]], first[many], (first + count - 1)[many]
            step = after[first + 1] - after[first]
            whole = self.common(start, start + step) + step >= after[last] + 3 * length - 1
            keep = ~np.isin(row, found[many][whole])
            places.append(own[row[keep]])
            periods.append(after[keep] + 2 * length - 1)
        return np.concatenate([blocks[:0], *places]), np.concatenate([blocks[:0], *periods])


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``shortest`` words or more, in order of
    start and period."""
    factors = Factors(words)
    found = [np.empty((0, 3), np.int64)]
    for k in range(len(factors.levels)):
        place, period = factors.proposals(k)
        before = factors.common(place, place + period, back=True)
        length = before + period + factors.common(place, place + period)
        long = length >= np.maximum(shortest, 2 * period)
        found.append(np.column_stack([place - before, length, period])[long])
    runs = np.concatenate(found)
    runs = runs[np.argsort(runs[:, 2], kind="stable")]
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, shortest: int) -> pa.StructArray:
    cut = [(t.as_py() or b"").split() for t in texts.cast(pa.binary())]
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(np.int64)
    numbers = np.empty(bounds[-1], np.int64)
    for words, start, end in zip(cut, bounds, bounds[1:]):
        known: dict[bytes, int] = {}
        numbers[start:end] = [known.setdefault(w, start + len(known)) for w in words]
    runs = find_runs(numbers, shortest)
    start, length, period = runs.T
    repeated = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    owner = np.searchsorted(bounds, start, "right") - 1
    values = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], fields=list(_RUN))
    places = pa.array(np.searchsorted(owner, np.arange(len(cut) + 1)), pa.int32())
    left = [b" ".join(compress(words, kept[a:b])) for words, a, b in zip(cut, bounds, bounds[1:])]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(places, values), pa.array(left, pa.binary()).cast(pa.string())], ["runs", "text"])


def collapse_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """``runs`` (start, length and period in words) of ``shortest`` words or more in each
    whole text, and ``text``: its words joined by one blank, without those that any run
    holds after its first period."""

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,text:string>")
    def collapsed(texts: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        return pa.concat_arrays([_collapse(texts[a:b], shortest) for a, b in steps(sizes, STEP_CHARS)])

    return collapsed.asNondeterministic()(text)
