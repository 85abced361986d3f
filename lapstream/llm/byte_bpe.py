"""Byte-level BPE on numpy matrices.

Texts are cut by the tokenizer's split pattern, and each distinct piece is encoded once per batch. Pieces
of similar length form a padded matrix of token ids. In every round, each row merges its leftmost pair of
lowest rank: the ranks of neighbouring pairs come from a hash table, and the row is closed up behind
the merge. Rows without a pair to merge are done.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark.sql import DataFrame

from lapstream.llm.texts import joined, slices, text_array

# The split pattern that belongs to the rank files.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    # White space as Unicode defines it; the regex module's \s has four control characters more.
    .replace(r"\S", r"\P{White_Space}")
    .replace(r"\s", r"\p{White_Space}")
)
_NO_RANK = np.int32(2**31 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
# Pieces of up to this many bytes share matrices by length; longer ones go one by one.
_MOST_CELLS = 1 << 22
# Closing up after each merge would take quadratic time in pieces of more bytes than this; they go through a heap.
LONG_PIECE = 2_000


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: str) -> None:
        store, path = fs.FileSystem.from_uri(rank_file)
        with store.open_input_file(path) as file:
            lines = file.read().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        self.split = regex.compile(PATTERN).findall
        self.space = regex.compile(r"\p{White_Space}").match
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pairs: dict[int, int] | None = None
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._fill_table(np.array([p for p, _ in pairs], np.uint64), np.array([r for _, r in pairs], np.int32))

    def _fill_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """Put each pair at its hash or the next free place behind it."""
        size = 1 << max(_TABLE_BITS, int(len(keys)).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - size.bit_length() + 1), np.int64(size - 1)
        self.keys, self.ranks, self.probes = np.full(size, 2**64 - 1, np.uint64), np.full(size, _NO_RANK), 0
        at = (keys * _MULTIPLIER >> self.shift).astype(np.int64)
        while len(keys):
            self.probes += 1
            free = self.ranks[at] == _NO_RANK
            _, first = np.unique(at[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[at[placed]], self.ranks[at[placed]] = keys[placed], ranks[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, ranks, at = keys[rest], ranks[rest], (at[rest] + 1) & self.mask

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or _NO_RANK; padding is -1 and never matches."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        at = (keys * _MULTIPLIER >> self.shift).astype(np.int64)
        found = np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK)
        open_ = np.flatnonzero((found == _NO_RANK) & (self.ranks[at] != _NO_RANK))
        flat, at, keys = found.reshape(-1), at.reshape(-1), keys.reshape(-1)
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self.mask
            there = at[open_]
            hit = self.keys[there] == keys[open_]
            flat[open_[hit]] = self.ranks[there[hit]]
            open_ = open_[~hit & (self.ranks[there] != _NO_RANK)]
        return found

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix padded with -1 as far as it goes."""
        if ids.shape[1] < 2:
            return ids
        result, rows = ids.copy(), np.arange(len(ids))
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        columns = np.arange(ids.shape[1])
        while True:
            at = ranks.argmin(1)  # the leftmost of equals
            lowest = ranks[np.arange(len(ranks)), at]
            active = lowest != _NO_RANK
            if not active.all():
                result[rows[~active]] = -1
                result[rows[~active], : ids.shape[1]] = ids[~active]
                ids, ranks, rows, at, lowest = ids[active], ranks[active], rows[active], at[active], lowest[active]
            if not len(ids):
                return result
            every = np.arange(len(ids))
            # Close up: what stands right of the merge moves one place to the left.
            source = columns[None, : ids.shape[1] - 1] + (columns[None, : ids.shape[1] - 1] > at[:, None])
            ids = np.take_along_axis(ids, source, 1)
            ids[every, at] = lowest
            if ids.shape[1] < 2:
                result[rows] = -1
                result[rows, :1] = ids
                return result
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], ranks.shape[1] - 1), 1)
            left = np.maximum(at - 1, 0)
            ranks[every, left] = self._pair_ranks(ids[every, left], ids[every, left + 1])
            right = np.minimum(at, ranks.shape[1] - 1)
            ranks[every, right] = self._pair_ranks(ids[every, right], ids[every, right + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long piece: the next merge comes from a heap, and neighbours are linked."""
        if self.pairs is None:
            used = self.ranks != _NO_RANK
            self.pairs = dict(zip(self.keys[used].tolist(), self.ranks[used].tolist()))
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank_of = self.pairs.get
        heap = [
            (rank, at, left, right)
            for at, (left, right) in enumerate(zip(ids, ids[1:]))
            if (rank := rank_of(left << 32 | right)) is not None
        ]
        heapify(heap)
        while heap:
            rank, at, left, right = heappop(heap)
            second = after[at]
            if ids[at] != left or second == len(ids) or ids[second] != right:
                continue  # one of the two has been merged since
            ids[at], ids[second] = rank, -1
            after[at] = third = after[second]
            if third < len(ids):
                before[third] = at
            for first in (before[at], at):
                if first >= 0 and after[first] < len(ids):
                    pair = ids[first], ids[after[first]]
                    if (rank := rank_of(pair[0] << 32 | pair[1])) is not None:
                        heappush(heap, (rank, first, *pair))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        encoded = pa.array(pieces, pa.string()).cast(pa.binary())
        lengths = pc.binary_length(encoded).to_numpy(zero_copy_only=False)
        content = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)
        starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        order, done = np.argsort(lengths, kind="stable"), 0
        result: list[bytes] = [b""] * len(pieces)
        while done < len(order):
            # Rows up to a quarter longer than the first share its matrix, within a bound on cells.
            longest = int(lengths[order[done]] * 5 // 4) + 1
            stop = int(np.searchsorted(lengths[order], longest, "right"))
            stop = min(stop, done + max(1, _MOST_CELLS // longest))
            rows, done = order[done:stop], stop
            width = int(lengths[rows].max())
            if not width:
                continue
            if width > LONG_PIECE:
                for row in rows.tolist():
                    piece = self.of_byte[content[starts[row] : starts[row + 1]]].tolist()
                    result[row] = np.array(self._merge_long(piece), "<u4").tobytes()
                continue
            cells = np.arange(width)
            inside = cells < lengths[rows][:, None]
            at = np.where(inside, starts[rows][:, None] + cells, 0)
            merged = self._merge(np.where(inside, self.of_byte[content[at]], np.int32(-1)))
            counts = (merged >= 0).sum(1)
            flat = merged[merged >= 0].astype("<u4").tobytes()
            ends = np.cumsum(counts) * 4
            for row, end, count in zip(rows.tolist(), ends.tolist(), counts.tolist()):
                result[row] = flat[end - 4 * count : end]
        return result

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # A piece always begins at a space before a visible character, so texts are cut there and each
        # distinct stretch is split by the pattern once. Texts with other spaces are split whole.
        lists = pc.split_pattern(texts, " ")
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        flat = lists.flatten().dictionary_encode()
        codes, stretches = flat.indices.to_numpy(zero_copy_only=False).astype(np.int64), flat.dictionary.to_pylist()
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        odd = np.array([not s or self.space(s) is not None for s in stretches], bool)[codes]
        odd[starts[:-1]] = False  # no space stands before the first stretch
        whole = np.unique(owner[odd])
        firsts = [stretches[c] for c in codes[starts[:-1]]]
        for text in whole.tolist():
            firsts[text] = texts[text].as_py()
        keep = np.ones(len(codes), bool)
        keep[starts[:-1]] = False
        keep &= ~np.isin(owner, whole)
        numbers: dict[str, int] = {}
        number = numbers.setdefault
        cut = [[number(p, len(numbers)) for p in self.split(" " + s)] for s in stretches]
        cut_firsts = [[number(p, len(numbers)) for p in self.split(s)] for s in firsts]
        pieces = self.encode_pieces(list(numbers))
        rest = joined([b"".join([pieces[p] for p in c]) for c in cut], codes[keep], owner[keep], len(texts))
        return [b"".join([pieces[p] for p in c]) + r for c, r in zip(cut_firsts, rest)]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def _bpe(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_documents(
    docs: DataFrame, rank_file: str, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id and ``tokens``: its ids as little-endian unsigned 32-bit integers.

    NULL texts are empty ones and have no tokens. Names of special tokens are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(rank_file)
        for batch in slices(batches, "text", 4 << 20):
            tokens = pa.array(bpe.encode(text_array(batch, "text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], [id_column, "tokens"])

    rows = docs.selectExpr(f"`{id_column}` id", f"`{text_column}` text")
    return rows.mapInArrow(encode, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, tokens binary")


def decode_documents(encoded: DataFrame, rank_file: str, *, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes that each document's ``tokens`` stand for (NULL for NULL)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(rank_file)
        for batch in slices(batches, "tokens"):
            tokens = batch.column("tokens")
            decoded = pa.array([None if t is None else bpe.decode(t) for t in tokens.to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens, decoded], [id_column, "tokens", "decoded"])

    rows = encoded.selectExpr(f"`{id_column}` id", "tokens")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"`{id_column}` {kind}, tokens binary, decoded binary")
