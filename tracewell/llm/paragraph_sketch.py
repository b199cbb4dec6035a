"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A paragraph (a line, in parts of PART_WORDS words) is hashed to a digest, and every
digest is added to three cells of a sketch: a count, the XOR of the digests and the XOR
of their check values. Subtracting two sketches cancels what the texts share. A cell
that holds a single digest gives it away; taking that digest out of its other cells
frees further ones, until all paragraphs that differ are known. If cells remain, both
sketches were too small and larger ones are tried, so the difference is always exact.

A fingerprint is the smallest sketch, written out whole, so two stored fingerprints can be
subtracted without their texts (``fingerprint_difference``).

White space between words doesn't matter. A repeated paragraph counts as often as it
occurs. Null and empty texts have an empty sketch; two empty ones are alike (1.0). Texts of
any length are read whole, in steps of about STEP_BYTES bytes, or of one longer text. An
empty table gives an empty result, and repeated rows get equal results.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewell.llm.tables import steps

PART_WORDS = 4
SMALLEST = 12  # cells of the first sketch, which is the fingerprint
GROWTH = 4
STEP_BYTES = 4_000_000


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def digests(text: bytes) -> np.ndarray:
    """One number per paragraph part; the n-th copy of a part has a number of its own."""
    parts = []
    for line in text.split(b"\n"):
        words = line.split()
        parts += [b" ".join(words[i : i + PART_WORDS]) for i in range(0, len(words), PART_WORDS)]
    found = np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)))
    first = np.searchsorted(found, found)
    return found ^ _mix((np.arange(len(found)) - first).astype(np.uint64), 1) if len(found) else found


# A cell of a stored fingerprint.
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u8")])


class Sketches:
    """Sketches of equal size of many documents, as rows of cells."""

    def __init__(self, documents: int, cells: int):
        self.cells = cells
        self.count = np.zeros(documents * cells, np.int64)
        self.digest = np.zeros(documents * cells, np.uint64)
        self.check = np.zeros(documents * cells, np.uint64)

    def add(self, document: np.ndarray, digest: np.ndarray, times: np.ndarray | int = 1) -> None:
        """Add digests to documents, or take them away (times = -1)."""
        third = self.cells // 3
        for table in range(3):
            at = document * self.cells + table * third + (_mix(digest, 2 + table + self.cells) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, at, times)
            np.bitwise_xor.at(self.digest, at, digest)
            np.bitwise_xor.at(self.check, at, _mix(digest, 0))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents, digests and sides (1 or -1) recovered, and which documents failed."""
        out = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        while True:
            pure = np.flatnonzero((np.abs(self.count) == 1) & (_mix(self.digest, 0) == self.check))
            if not len(pure):
                break
            keys = np.zeros(len(pure), [("document", np.int64), ("digest", np.uint64)])
            keys["document"], keys["digest"] = pure // self.cells, self.digest[pure]
            _, once = np.unique(keys, return_index=True)
            found = keys["document"][once], keys["digest"][once], self.count[pure][once]
            out.append(found)
            self.add(found[0], found[1], -found[2])
        left = (self.count != 0) | (self.digest != 0) | (self.check != 0)
        return *map(np.concatenate, zip(*out)), left.reshape(-1, self.cells).any(axis=1)


def sketch(texts: list[np.ndarray], cells: int = SMALLEST) -> Sketches:
    out = Sketches(len(texts), cells)
    if texts:
        out.add(np.repeat(np.arange(len(texts)), list(map(len, texts))), np.concatenate(texts))
    return out


def difference(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, digest, side) of all paragraphs that only one text of a pair has; side is 1
    if the left one has it, else -1."""
    todo, cells, out = np.arange(len(left)), SMALLEST, []
    while len(todo):
        a, b = (sketch([texts[i] for i in todo], cells) for texts in (left, right))
        a.count -= b.count
        a.digest ^= b.digest
        a.check ^= b.check
        pair, digest, side, failed = a.peel()
        whole = ~failed[pair]
        out.append((todo[pair[whole]], digest[whole], side[whole]))
        todo, cells = todo[failed], cells * GROWTH
    return tuple(map(np.concatenate, zip(*out))) if out else (np.empty(0, np.int64),) * 3


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Share of common paragraphs among all paragraphs of each pair (0 to 1)."""
    differ = np.bincount(difference(left, right)[0], minlength=len(left)).astype(float)
    total = np.array([len(a) + len(b) for a, b in zip(left, right)], float)
    return np.where(total + differ > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """The smallest sketch of each text, in hexadecimal digits."""
    s = sketch(texts)
    cells = np.empty((len(texts), s.cells), _CELL)
    for name in _CELL.names:
        cells[name] = getattr(s, name).reshape(cells.shape)
    return [row.tobytes().hex() for row in cells]


def subtract(left: str, right: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Digests and sides (1: left text only, -1: right one only) of all paragraphs in which
    two fingerprinted texts differ; None if there are more than the fingerprints can tell."""
    a, b = (np.frombuffer(bytes.fromhex(x), _CELL) for x in (left, right))
    rest = Sketches(1, len(a))
    rest.count, rest.digest, rest.check = a["count"].astype(np.int64) - b["count"], a["digest"] ^ b["digest"], a["check"] ^ b["check"]
    _, digest, side, failed = rest.peel()
    return None if failed[0] else (digest, side)


def fingerprint_difference(left: Column, right: Column) -> Column:
    """What ``subtract`` recovers from two fingerprints, as an array of digest (16
    hexadecimal digits) and side."""

    @F.arrow_udf("array<struct<digest:string,side:int>>")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [None if None in ab else subtract(*ab) for ab in zip(a.to_pylist(), b.to_pylist())]
        rows = [x and [{"digest": f"{d:016x}", "side": s} for d, s in zip(*(v.tolist() for v in x))] for x in found]
        return pa.array(rows, pa.list_(pa.struct([("digest", pa.string()), ("side", pa.int32())])))

    return run(left, right)


def compare(text: Column, *others: Column) -> Column:
    """Struct of the fingerprints of all texts (array) and the first text's likeness to
    each of the others (array)."""

    @F.arrow_udf("struct<fingerprints:array<string>,likeness:array<double>>")
    def run(*columns: pa.Array) -> pa.Array:
        prints, alike = [], []
        sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy(zero_copy_only=False) for c in columns)
        for a, b in steps(sizes, STEP_BYTES) if len(sizes) else []:
            part = [[digests(t.as_py() or b"") for t in c[a:b].cast(pa.binary())] for c in columns]
            prints += zip(*map(fingerprints, part))
            alike += zip(*[likeness(part[0], other) for other in part[1:]])
        return pa.StructArray.from_arrays(
            [pa.array(map(list, prints), pa.list_(pa.string())), pa.array(map(list, alike), pa.list_(pa.float64()))],
            ["fingerprints", "likeness"])

    return run.asNondeterministic()(text, *others)
