"""Byte-level BPE: texts to token ids and back, by recursive SQL inside each task.

The split pattern cuts a text into pieces that merge on their own. Each worker keeps its
distinct pieces and encodes new ones with a recursive DuckDB query: a piece is a list
of tokens, its neighbouring tokens are rows that join the table of merges, the
leftmost pair of the lowest rank is contracted, and the query ends when no piece has a
pair left. Decoding joins token positions with the vocabulary and aggregates the bytes
in order.

A piece longer than PART_BYTES is encoded in parts, and the tokens around each cut are
encoded again: tokens are those of the whole piece if every two neighbours are the tokens
of their own bytes. So a long unbroken word costs little more than its length.

Null and empty texts have no tokens; no ids decode to an empty value; an empty table gives
an empty result. Texts of any length are encoded whole. Text that looks like a special token
is ordinary text. A vocabulary is a file of lines "base64 rank".
"""

from __future__ import annotations

import base64
import os
from contextlib import closing
from functools import cache, cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewell.llm.tables import steps

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pieces per recursive query, texts' characters per step, and pieces a task remembers.
QUERY_PIECES = 20_000
STEP_CHARS = 1_000_000
KNOWN_PIECES = 300_000
STEP_TOKENS = 250_000
# Longest part of a piece in one recursion, and tokens encoded again on both sides of a cut.
PART_BYTES = 64
NEAR_CUT = 8

ENCODE_SQL = """
with recursive state(piece, tokens, step) as (
    select piece, tokens, 0 from pieces
    union all
    select s.piece, s.tokens[:place - 1] || [merged] || s.tokens[place + 2:], step + 1
    from state s join (
        select piece, (min(best) & 1048575)::int as place, (min(best) >> 20)::int as merged
        from (
            select piece, token::bigint << 20 | i as best
            from (
                select piece, generate_subscripts(tokens[2:], 1) as i,
                       unnest(tokens[:-2])::bigint << 32 | unnest(tokens[2:]) as pair
                from state where len(tokens) > 1
            ) join merges using (pair)
        ) group by piece
    ) using (piece)
)
select arg_max(tokens, step) as tokens from state group by piece order by piece
"""
# One thread aggregates the rows in the order in which they arrive.
DECODE_SQL = """
select text, string_agg(bytes, '') as bytes
from (
    select text, bytes
    from (select text, unnest(tokens) as token, generate_subscripts(tokens, 1) as i from texts)
    join vocabulary using (token) order by text, i
) group by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Codec:
    """The merges, the vocabulary and the pieces that a worker knows. The database opens when
    it is needed. ``close`` it after each batch of texts: workers live on after a task, and an
    open database would keep its memory from what they and their executor do next."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.bytes = {token: piece for piece, token in self.ranks.items()}
        self.byte_tokens = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs = [
            (self.ranks[piece[:i]] << 32 | self.ranks[piece[i:]], rank)
            for piece, rank in self.ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ranks and piece[i:] in self.ranks
        ]
        pair, token = zip(*pairs) if pairs else ((), ())
        # Bytes travel through SQL as the characters of the same numbers.
        self.tables = {
            "merges": pa.table({"pair": pa.array(pair, pa.int64()), "token": pa.array(token, pa.int32())}),
            "vocabulary": pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "bytes": [b.decode("latin-1") for b in self.ranks]}),
        }
        self.forget()

    @cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "preserve_insertion_order": False})
        for name, table in self.tables.items():
            db.register("incoming", table)
            db.execute(f"create table {name} as select * from incoming")
            db.unregister("incoming")
        return db

    def close(self) -> None:
        if "db" in vars(self):
            self.db.close()
            del self.db
        pa.default_memory_pool().release_unused()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the pieces that came up more than once, unless they fill half of the places."""
        often = np.flatnonzero(self.uses > 1)
        known, kept = list(self.known), self._recall(often)
        self.forget()
        if len(often) <= KNOWN_PIECES // 2:
            self._remember([known[i] for i in often], *kept)

    def _remember(self, pieces: list[str], tokens: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.tokens = np.append(self.tokens, tokens)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.uses = np.append(self.uses, np.zeros(len(pieces), np.int64))

    def _recall(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the known pieces with these numbers in a row, and how many each has."""
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        done = np.cumsum(sizes) - sizes
        return self.tokens[np.arange(sizes.sum()) + np.repeat(starts - done, sizes)], sizes

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in a row, and how many each has."""
        flat, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for k in range(0, len(pieces), QUERY_PIECES):
            group = pieces[k : k + QUERY_PIECES]
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in group])])
            tokens = pa.array(self.byte_tokens[np.frombuffer(b"".join(group), np.uint8)])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens)
            self.db.register("pieces", pa.table({"piece": pa.array(range(len(group)), pa.int32()), "tokens": lists}))
            merged = self.db.sql(ENCODE_SQL).to_arrow_table()["tokens"].combine_chunks()
            flat.append(merged.flatten().to_numpy())
            sizes.append(np.diff(merged.offsets.to_numpy()))
        return np.concatenate(flat), np.concatenate(sizes)

    def _merge_each(self, pieces: list[bytes]) -> list[np.ndarray]:
        flat, sizes = self._merge(pieces)
        return np.split(flat, np.cumsum(sizes)[:-1]) if pieces else []

    def _join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """Tokens of two neighbouring parts as one. The cut is mended once the outermost
        tokens around it stay as they were."""
        done: dict[int, np.ndarray] = {}
        left, near = list(range(len(pairs))), NEAR_CUT
        while left:
            around = [(pairs[i][0][-near:], pairs[i][1][:near]) for i in left]
            again = self._merge_each([b"".join(map(self.bytes.__getitem__, np.concatenate(ab).tolist())) for ab in around])
            for i, (a, b), mended in zip(left, around, again):
                before, after = pairs[i][0][:-near], pairs[i][1][near:]
                if (not len(before) or mended[0] == a[0]) and (not len(after) or mended[-1] == b[-1]):
                    done[i] = np.concatenate([before, mended, after])
            left, near = [i for i in left if i not in done], 2 * near
        return [done[i] for i in range(len(pairs))]

    def _merge_long(self, pieces: list[bytes]) -> list[np.ndarray]:
        cut = [[p[i : i + PART_BYTES] for i in range(0, len(p), PART_BYTES)] for p in pieces]
        parts = iter(self._merge_each(list(chain.from_iterable(cut))))
        rows = [[next(parts) for _ in c] for c in cut]
        while any(len(row) > 1 for row in rows):
            joined = iter(self._join([(row[i], row[i + 1]) for row in rows for i in range(0, len(row) - 1, 2)]))
            rows = [[next(joined) for _ in range(len(row) // 2)] + row[len(row) // 2 * 2 :] for row in rows]
        return [row[0] for row in rows]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not known yet. A piece that is a token needs no merging."""
        whole, tokens, short, long = [], [], [], []
        for piece in pieces:
            encoded = piece.encode()
            token = self.ranks.get(encoded)
            if token is not None:
                whole.append(piece)
                tokens.append(token)
            else:
                (short if len(encoded) <= PART_BYTES else long).append(piece)
        self._remember(whole, np.array(tokens, np.int32), np.ones(len(whole), np.int64))
        self._remember(short, *self._merge([p.encode() for p in short]))
        each = self._merge_long([p.encode() for p in long])
        self._remember(long, np.concatenate([self.tokens[:0], *each]), np.array([len(t) for t in each], np.int64))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        cut = [SPLIT.findall(t) if t else [] for t in texts]
        pieces = set(chain.from_iterable(cut))
        fresh = pieces - self.known.keys()
        if len(self.known) + len(fresh) > KNOWN_PIECES:
            self.forget_rare()
            fresh = pieces - self.known.keys()
        if fresh:
            self.learn(fresh)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        self.uses += np.bincount(at, minlength=len(self.uses))
        flat, sizes = self._recall(at)
        done = np.concatenate([[0], np.cumsum(sizes)])
        bounds = done[np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        self.db.register("texts", pa.table({"text": pa.array(range(len(tokens)), pa.int32()), "tokens": tokens}))
        out = [b""] * len(tokens)
        found = self.db.sql(DECODE_SQL).to_arrow_table()
        for text, value in zip(found["text"].to_pylist(), found["bytes"]):
            out[text] = value.as_py().encode("latin-1")
        return out


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _token_ids(codec: Codec, texts: pa.Array) -> pa.Array:
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    return pa.concat_arrays([codec.encode(texts[a:b].to_pylist()) for a, b in steps(sizes, STEP_CHARS)])


def _token_bytes(codec: Codec, lists: pa.Array) -> pa.Array:
    sizes = np.diff(np.asarray(lists.offsets))
    return pa.array(chain.from_iterable(codec.decode(lists[a:b]) for a, b in steps(sizes, STEP_TOKENS)), pa.binary())


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids (array of int) of each whole text. Spark is told not to repeat the
    work where the ids are used more than once."""
    path = path or ranks_path()

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        with closing(codec(path)) as known:
            return _token_ids(known, texts)

    return token_ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(tokens: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for."""
    path = path or ranks_path()

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        with closing(codec(path)) as known:
            return _token_bytes(known, lists)

    return token_bytes(tokens)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """``ids`` of each whole text and the ``bytes`` that they decode to. A task needs one
    Python worker for both, and the ids cross over to it only once."""
    path = path or ranks_path()

    @F.arrow_udf("struct<ids:array<int>,bytes:binary>")
    def both_ways(texts: pa.Array) -> pa.Array:
        with closing(codec(path)) as known:
            ids = _token_ids(known, texts)
            return pa.StructArray.from_arrays([ids, _token_bytes(known, ids)], ["ids", "bytes"])

    return both_ways.asNondeterministic()(F.coalesce(text, F.lit("")))
