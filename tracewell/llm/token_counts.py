"""Token counts that follow edits without encoding the whole text again.

A document's text is cut into pre-tokens, the pieces that the tokenizer merges on their
own. ``count`` stores a segment tree per document: the leaves are runs of LEAF
pre-tokens with their characters and tokens, every inner node is the sum of two
children. ``recount`` applies edits: it re-cuts only from the leaf before an edit until
the new cuts meet old ones again, encodes that stretch, and rebuilds the sums above it.

Null and empty texts have an empty tree and no tokens. An edit replaces the code points
from start to end (both cut to the text) by a replacement; null counts as empty. A
document without edits keeps its tree. Repeated rows are counted each.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewell.llm.bpe import SPLIT, ranks_path, read_ranks

LEAF = 16
KNOWN_PIECES = 250_000
# The split pattern looks at most this far past a piece's end (an apostrophe suffix).
CONTEXT = 3
TREE = "struct<chars:array<int>,tokens:array<int>>"


class Pieces(dict):
    """Token counts of the pre-tokens a task has met; unknown ones are encoded."""

    def __init__(self, path: str):
        self.codec = tiktoken.Encoding("pieces", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(path), special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = n = len(self.codec.encode_ordinary(piece))
        return n


@cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


def leaves(known: Pieces, text: str) -> list[np.ndarray]:
    """Characters and tokens of each run of LEAF pre-tokens."""
    cut = SPLIT.findall(text)
    starts = np.arange(0, len(cut), LEAF)
    both = (np.fromiter(map(f, cut), np.int32, len(cut)) for f in (len, known.__getitem__))
    return [np.add.reduceat(x, starts) if len(cut) else x for x in both]


def _recut(known: Pieces, text: str, start: int, meet: dict[int, int]) -> tuple[list[int], list[int], int | None]:
    """Leaves from ``start`` until a pre-token ends where an old leaf begins (``meet``),
    and that place; from there on the old leaves still hold."""
    chars, tokens, first, run = [], [], start, []
    for match in SPLIT.finditer(text, start):
        run.append(match[0])
        end = match.end()
        if len(run) == LEAF or end in meet or end == len(text):
            chars.append(end - first)
            tokens.append(sum(map(known.__getitem__, run)))
            first, run = end, []
            if end in meet:
                return chars, tokens, end
    return chars, tokens, None


def sums(leaves: np.ndarray) -> np.ndarray:
    """The tree as one array: node k has the children 2k + 1 and 2k + 2, leaves last."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    level, levels = np.pad(leaves, (0, width - len(leaves))), []
    while len(level) > 1:
        levels.append(level)
        level = level.reshape(-1, 2).sum(axis=1)
    return np.concatenate([level, *levels[::-1]]).astype(np.int32)


def leaf_at(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The leaf that holds a character, and where it starts; walks down from the root."""
    node, start, inner = 0, 0, len(tree) // 2
    while node < inner:
        left = 2 * node + 1
        if place < start + tree[left]:
            node = left
        else:
            start += int(tree[left])
            node = left + 1
    return node - inner, start


class Counted:
    """A text with its leaves; edits keep both current."""

    def __init__(self, known: Pieces, text: str, chars: np.ndarray, tokens: np.ndarray):
        self.known, self.text, self.encoded = known, text, 0
        self.tree = chars, tokens

    def edit(self, start: int, end: int, replacement: str) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        chars_tree, tokens_tree = self.tree
        inner = len(chars_tree) // 2
        chars, tokens = chars_tree[inner:], tokens_tree[inner:]
        chars, tokens = chars[: np.count_nonzero(chars)], tokens[: np.count_nonzero(chars)]
        # The piece before an edit can grow or end elsewhere: step back one leaf.
        leaf, _ = leaf_at(chars_tree, max(start - CONTEXT, 0)) if len(chars) else (0, 0)
        leaf = max(min(leaf, len(chars) - 1) - 1, 0)
        begin = int(chars[:leaf].sum())
        self.text = self.text[:start] + replacement + self.text[end:]
        shift = len(replacement) - (end - start)
        # Old leaf starts behind the edit and its context, at their new places.
        old = np.cumsum(chars) - chars
        meet = {int(old[i]) + shift: i for i in np.flatnonzero(old > end + CONTEXT)}
        new_chars, new_tokens, met = _recut(self.known, self.text, begin, meet)
        self.encoded += sum(new_chars)
        rest = meet[met] if met is not None else len(chars)
        self.tree = tuple(
            sums(np.concatenate([part[:leaf], np.array(new, np.int32), part[rest:]]))
            for part, new in ((chars, new_chars), (tokens, new_tokens))
        )


def count(text: Column, path: str | None = None) -> Column:
    """The segment tree of each whole text; ``tokens[0]`` is its token count."""
    path = path or ranks_path()

    @F.arrow_udf(TREE)
    def tree(texts: pa.Array) -> pa.Array:
        built = [[sums(part) for part in leaves(pieces(path), t.as_py() or "")] for t in texts]
        return pa.StructArray.from_arrays([pa.array([b[i] for b in built], pa.list_(pa.int32())) for i in (0, 1)], ["chars", "tokens"])

    return tree.asNondeterministic()(F.coalesce(text, F.lit("")))


def recount(text: Column, tree: Column, edits: Column, path: str | None = None) -> Column:
    """Struct of the edited text, its tree, and how many characters were encoded again.
    ``edits``: array of (start, end, replacement), applied in turn."""
    path = path or ranks_path()

    @F.arrow_udf(f"struct<text:string,tree:{TREE},encoded_chars:long>")
    def apply(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        texts_out, trees_out, encoded = [], [], []
        for t, tree, edits in zip(texts, trees, changes):
            chars, tokens = (np.array(tree[part].values, np.int32) for part in ("chars", "tokens"))
            doc = Counted(pieces(path), t.as_py() or "", chars, tokens)
            for change in edits.as_py() or []:
                doc.edit(change["start"], change["end"], change["replacement"] or "")
            texts_out.append(doc.text)
            trees_out.append(doc.tree)
            encoded.append(doc.encoded)
        parts = [pa.array([t[i] for t in trees_out], pa.list_(pa.int32())) for i in (0, 1)]
        return pa.StructArray.from_arrays(
            [pa.array(texts_out, pa.string()), pa.StructArray.from_arrays(parts, ["chars", "tokens"]), pa.array(encoded, pa.int64())],
            ["text", "tree", "encoded_chars"])

    return apply.asNondeterministic()(F.coalesce(text, F.lit("")), tree, edits)
