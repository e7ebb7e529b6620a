"""Packing documents into training sequences, related documents together.

Every document becomes token ids and an end id.  Whole windows of a long document are
sequences of their own.  What is left of it, and every shorter document, goes into the
shard that its task is filling.  A full shard gets an inverted index over its tokens;
each document still unused then starts a window, and the index returns the unused
documents most like it by BM25, which fill the window in that order.  The last one is cut
where the window ends, and its rest starts the next window, so no window has padding.

A shard holds a fixed number of documents, so memory and work per document do not grow
with the corpus.  Documents are related within their shard only: cluster or sort the input
by topic first to widen that.  What remains at the end of a task is cut into sequences
whose lengths are powers of two, which batches of equal length take without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokenizer import encode_text, load_encoding
from ledgerloom.operators.sizing import spread

WINDOW = 1024
END_ID = 0

# Documents that one index holds.
SHARD_DOCUMENTS = 4096

# BM25 parameters, and how many of a document's weightiest tokens ask for neighbours.
K1, B = 1.2, 0.75
QUERY_TOKENS = 32

# Ids that a task packs before it passes them on.
SLICE_IDS = 1 << 20

_PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, token_ids binary")


class TokenIndex:
    """Inverted index of a shard: for each token the documents that have it, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        n = len(documents)
        keys = np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        keys, counts = np.unique(keys, return_counts=True)
        token, self.document = np.divmod(keys, n)
        first = np.flatnonzero(np.diff(token, prepend=-1))
        self.ends = np.append(first, len(token))
        holders = np.diff(self.ends)
        rarity = np.log1p((n - holders + 0.5) / (holders + 0.5))
        self.term = np.repeat(np.arange(len(first)), holders)
        damped = counts + K1 * (1 - B + B * sizes[self.document] / sizes.mean())
        self.weight = rarity[self.term] * counts * (K1 + 1) / damped
        by_document = np.argsort(self.document, kind="stable")
        self.postings = np.split(by_document, np.searchsorted(self.document[by_document], np.arange(1, n)))

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the weightiest tokens of one."""
        mine = self.postings[document]
        if len(mine) > QUERY_TOKENS:
            mine = mine[np.argpartition(self.weight[mine], -QUERY_TOKENS)[-QUERY_TOKENS:]]
        terms = self.term[mine]
        starts, counts = self.ends[terms], self.ends[terms + 1] - self.ends[terms]
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.bincount(self.document[at], self.weight[at], minlength=len(self.postings))


class _Sequences:
    """Pieces of one task in the order of their sequences."""

    def __init__(self, task: int):
        self.sequence = task << 40
        self.filled = 0
        self.rows: list[tuple] = []
        self.ids = 0

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.rows.append((doc_id, start, len(ids), doc_tokens, self.sequence, self.filled,
                          ids.tobytes()))
        self.filled += len(ids)
        self.ids += len(ids)

    def close(self) -> None:
        self.sequence += 1
        self.filled = 0

    def batches(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (everything or self.ids >= SLICE_IDS):
            kinds = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in _PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*self.rows), kinds)], names)
            self.rows, self.ids = [], 0


def fill_windows(shard: list[tuple], out: _Sequences, window: int) -> Iterator[tuple | None]:
    """Pack a shard of (doc_id, start, ids, doc_tokens) into ``out``; yields after each window.

    The last value is what the last window, which is not full, would have held.
    """
    index = TokenIndex([ids for _, _, ids, _ in shard])
    unused = np.ones(len(shard), bool)
    held, size = [], 0  # pieces of the window being filled
    seed = 0
    while True:
        while seed < len(shard) and not unused[seed]:
            seed += 1
        if seed == len(shard) and not held:
            return
        if not held:
            held, size, asks = [shard[seed]], len(shard[seed][2]), seed
            unused[seed] = False
        scores = index.scores(asks)
        free = np.flatnonzero(unused)
        for found in free[np.argsort(-scores[free], kind="stable")]:
            if size >= window:
                break
            held.append(shard[found])
            size += len(shard[found][2])
            unused[found] = False
            asks = found
        if size < window:
            yield held
            return
        doc_id, start, ids, doc_tokens = held.pop()
        fits = len(ids) - (size - window)
        for piece in [*held, (doc_id, start, ids[:fits], doc_tokens)]:
            out.add(*piece)
        out.close()
        rest = ids[fits:]
        held, size = ([(doc_id, start + fits, rest, doc_tokens)], len(rest)) if len(rest) else ([], 0)
        yield None


def _cut_to_powers(pieces: list[tuple], out: _Sequences) -> None:
    """Lay pieces end to end and cut them into sequences whose lengths are powers of two."""
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room = 1 << left.bit_length() - 1 if left else 0
    for doc_id, start, ids, doc_tokens in pieces:
        while len(ids):
            part = ids[:room - out.filled]
            out.add(doc_id, start, part, doc_tokens)
            start, ids, left = start + len(part), ids[len(part):], left - len(part)
            if out.filled == room:
                out.close()
                room = 1 << left.bit_length() - 1 if left else 0


def pack_documents(docs: DataFrame, rank_file: str, window: int = WINDOW) -> DataFrame:
    """Cut all documents into pieces and lay them into sequences of at most ``window`` tokens.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, token_ids): a piece holds
    ``length`` ids of its document from ``start``, and lies ``offset`` ids into its sequence.
    ``token_ids`` packs them as little-endian unsigned 32-bit integers.  ``window`` is a power
    of two; every sequence is full or as long as a smaller one.

    ``rank_file`` has the byte-level BPE vocabulary as ranks.  Strings of special tokens are
    ordinary text, and ``END_ID`` follows each document.  A null or empty text has the end id
    alone.  Repeated rows and rows without ``doc_id`` are packed like any other.
    """
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        out = _Sequences(TaskContext.get().partitionId())
        shard: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode_text(encoding, text.as_py() or ""), END_ID).astype("<u4")
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    out.add(doc_id, start, ids[start:start + window], len(ids))
                    out.close()
                    yield from out.batches()
                if whole < len(ids):
                    shard.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                if len(shard) >= SHARD_DOCUMENTS:
                    rest = []
                    for rest in fill_windows(shard, out, window):
                        yield from out.batches()
                    shard = rest or []
        rest = []
        if shard:
            for rest in fill_windows(shard, out, window):
                yield from out.batches()
        _cut_to_powers(rest or [], out)
        yield from out.batches(everything=True)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return spread(texts).mapInArrow(pack, _PIECE)
