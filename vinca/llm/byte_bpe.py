"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into pre-tokens by ``vinca.llm.pretokens``; each distinct
pre-token is merged once per worker and its ids are kept, so a document is a
join of kept byte strings. The byte offset at which every token ends is kept
beside its id, and decoding places the tokens' bytes by those offsets.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vinca.llm import pretokens
from vinca.llm.batches import small_batches, worker_table
from vinca.llm.words import HashIndex

# Kept pre-tokens per worker (about 500 bytes each); beyond it they start anew.
KEPT_PIECES = 50_000

NO_PAIR = (1 << 31) - 1


class Ranks:
    """The tokens of a rank file: bytes of each id and id of each byte string."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            pairs = (line.split() for line in f if line.strip())
            self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ids.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.kept: dict[str, bytes] = {}
        self._index_pairs()

    def _index_pairs(self) -> None:
        """From each (left id, right id) to the id of their joined bytes."""
        ids = self.ids
        pairs = np.fromiter(((left << 32 | right, rank) for token, rank in ids.items()
                             for i in range(1, len(token))
                             if (left := ids.get(token[:i])) is not None
                             and (right := ids.get(token[i:])) is not None),
                            [("key", np.uint64), ("rank", np.int32)])
        self.pairs = HashIndex(pairs["key"])
        self.joined = np.append(pairs["rank"], np.int32(NO_PAIR))

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each pair's joined bytes, or NO_PAIR."""
        return self.joined[self.pairs.find((left.astype(np.int64) << 32 | right).astype(np.uint64))]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each pre-token: join the neighbours whose joined bytes rank
        lowest, the leftmost first, until no neighbours join. Every round joins
        one pair in each of the pre-tokens that are not finished."""
        out: list = [None] * len(pieces)
        for i, piece in enumerate(pieces):
            if len(piece) > 100:
                out[i] = np.array(self._merge_long(piece), np.int32)
        live = np.array([i for i, piece in enumerate(pieces) if out[i] is None], np.int64)
        if not len(live):
            return out
        sizes = np.array([len(pieces[i]) for i in live], np.int64)
        parts = self.bytes[np.frombuffer(b"".join([pieces[i] for i in live]), np.uint8)]
        while True:
            stops = np.cumsum(sizes)
            ranks = np.full(len(parts), NO_PAIR, np.int32)
            ranks[:-1] = self._join(parts[:-1], parts[1:])
            ranks[stops - 1] = NO_PAIR
            order = ranks.astype(np.int64) << 32 | np.arange(len(parts))
            low = np.minimum.reduceat(order, stops - sizes)
            joins = low >> 32 != NO_PAIR
            for i in np.flatnonzero(~joins).tolist():
                out[live[i]] = parts[stops[i] - sizes[i]:stops[i]].copy()
            if not joins.any():
                return out
            at = low[joins] & 0xFFFFFFFF
            parts[at] = low[joins] >> 32
            keep = np.repeat(joins, sizes)
            keep[at + 1] = False
            parts, live, sizes = parts[keep], live[joins], sizes[joins] - 1

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap, for pre-tokens of any length."""
        ids, n = self.ids, len(piece)
        end = list(range(1, n + 1))      # of the part that starts here; 0 when joined
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := ids.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ids.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ids.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ids[piece[i:end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, as int32 arrays."""
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        kept, cut = self.kept, pretokens.cut(texts)
        new = list(set().union(*cut).difference(kept))
        for piece, ids in zip(new, self.merge([piece.encode() for piece in new])):
            kept[piece] = ids.tobytes()
        return [np.frombuffer(b"".join(map(kept.__getitem__, pieces)), np.int32)
                for pieces in cut]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, each token ending at its offset in ``ends``."""
        lengths = self.lengths[ids]
        shift = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.pool[shift + np.arange(len(shift))]


def load_ranks(path: str) -> Ranks:
    """The rank file at ``path``, read once per worker."""
    return worker_table(Ranks, path)


def _offsets(parts: list) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum([len(p) for p in parts])]), pa.int32())


def _encoded(ranks: Ranks, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``ids`` and ``ends`` of a batch of documents, in short runs."""
    at = 0
    for texts in pretokens.text_runs(part.column("text")):
        ids = ranks.encode(texts)
        ends = [np.cumsum(ranks.lengths[i]) for i in ids]
        offsets = _offsets(ids)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").slice(at, len(texts)),
             pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
             pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ends), pa.int32()))],
            names=["doc_id", "ids", "ends"])
        at += len(texts)


def _decoded(ranks: Ranks, part: pa.RecordBatch) -> pa.RecordBatch:
    """``part`` with the bytes of its ``ids`` as ``decoded``."""
    ids, ends = part.column("ids"), part.column("ends")
    flat, bounds = ids.flatten().to_numpy(), ids.offsets.to_numpy()
    flat_ends = ends.flatten().to_numpy()
    bounds = bounds - bounds[0]
    texts = [ranks.decode(flat[a:b], flat_ends[a:b]).tobytes()
             for a, b in zip(bounds[:-1], bounds[1:])]
    return part.append_column("decoded", pa.array(texts, pa.binary()))


def _token_columns(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, ends array<int>"


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``doc_id``, ``ids array<int>`` and ``ends array<int>``, the byte
    offset in the text's UTF-8 form at which each token ends. One row per input
    row, in place, so repeated rows stay; a null or empty text has empty
    arrays. Other columns are neither read nor returned. ``ranks_path`` is read
    by the workers.
    """
    def run(parts):
        ranks = load_ranks(ranks_path)
        for part in parts:
            yield from _encoded(ranks, part)

    return small_batches(docs).select("doc_id", "text").mapInArrow(run, _token_columns(docs))


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that ids stand for: adds ``decoded binary`` to the rows of
    ``encode``. Empty arrays give empty bytes. Decode a written table of ids;
    ``round_trip`` encodes and decodes in one go."""
    def run(parts):
        ranks = load_ranks(ranks_path)
        for part in parts:
            yield _decoded(ranks, part)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return small_batches(tokens).mapInArrow(run, f"{kinds}, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded binary``, the bytes that their ids
    decode to. One Python worker does both, so ids do not pass between two."""
    def run(parts):
        ranks = load_ranks(ranks_path)
        for part in parts:
            for tokens in _encoded(ranks, part):
                yield _decoded(ranks, tokens)

    return small_batches(docs).select("doc_id", "text").mapInArrow(
        run, f"{_token_columns(docs)}, decoded binary")
