"""Removal of passages that an earlier document already has: seed and extend.

Seeds are winnowed anchors: of every seven neighbouring runs of seven words, the one
with the smallest hash.  Two texts that share thirteen words in a row share the anchor
chosen there.  Anchors found in several documents are the seeds; around each, the match
is extended both ways, one thirteen-word window after the other, for as long as an
earlier document has the window too.  The windows of a match together cover exactly its
maximal repeat, and those words are removed.

Hashes travel in packed arrays, dealt by hash.  A task first settles what its own
documents share and passes each hash on once, so a passage that a third of all
documents hold costs no task more than one entry per batch of documents.  The number of
groups and tasks grows with the texts, so none holds more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import text_groups, text_slices
from ledgerloom.llm.words import Words, hash_words, sequence_hashes, within

MATCH_WORDS = 13
ANCHOR_WORDS = 7

# A row without doc_id counts as later than all others.
_NO_ID = np.iinfo(np.int64).max
_PACKED = pa.schema([("part", pa.int32()), ("kind", pa.int32()),
                     ("docs", pa.binary()), ("hashes", pa.binary())])
_ENTRY, _REPEATED, _ANSWER = 0, 1, 2


def _doc_ids(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    ids = rows.column("doc_id").cast(pa.int64()).fill_null(_NO_ID)
    return ids.to_numpy(zero_copy_only=False) if isinstance(ids, pa.Array) else ids.to_numpy()


def window_anchors(words: Words) -> np.ndarray:
    """The anchor of each thirteen-word window, by the position it starts at."""
    grams = sequence_hashes(words.hashes, ANCHOR_WORDS)
    n = max(len(words.hashes) - MATCH_WORDS + 1, 0)
    low = grams[:n].copy()
    for k in range(1, MATCH_WORDS - ANCHOR_WORDS + 1):
        np.minimum(low, grams[k:k + n], out=low)
    return low


def _pairs(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, doc) pairs in order, and the number of the first pair of each hash."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    docs, hashes = docs[new], hashes[new]
    first = np.ones(len(docs), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    return docs, hashes, np.flatnonzero(first)


def _pack(kind: int, part: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> list[dict]:
    order = np.lexsort((docs, part))
    part, docs, hashes = part[order], docs[order], hashes[order]
    ends = np.flatnonzero(np.diff(part, append=-1)) + 1
    return [{"part": int(part[a]), "kind": kind, "docs": docs[a:b].tobytes(),
             "hashes": hashes[a:b].tobytes()} for a, b in zip([0, *ends[:-1]], ends) if b > a]


def _dealt(docs: np.ndarray, hashes: np.ndarray, earlier: bool, parts: int,
           homes: int) -> pa.RecordBatch:
    """Settle what one batch of documents shares; pass each hash on once."""
    docs, hashes, first = _pairs(docs, hashes)
    size = np.diff(first, append=len(docs))
    settled = np.repeat(size > 1, size)
    if earlier:
        settled[first] = False
    to = (hashes[first] % np.uint64(parts)).astype(np.int64)
    rows = _pack(_ANSWER, docs[settled] % homes % parts, docs[settled], hashes[settled])
    for kind, chosen in ((_ENTRY, (size == 1) | earlier), (_REPEATED, (size > 1) & (not earlier))):
        rows += _pack(kind, to[chosen], docs[first[chosen]], hashes[first[chosen]])
    return pa.RecordBatch.from_pylist(rows, _PACKED)


def _answers(packed: DataFrame, earlier: bool, parts: int, homes: int) -> DataFrame:
    """Tell each document which of its hashes others have (``earlier``: smaller ids only)."""

    def answer(table: pa.Table) -> pa.Table:
        read = lambda kind, name, kind_of: np.frombuffer(b"".join(
            value.as_py() for value, k in zip(table.column(name), table.column("kind"))
            if k.as_py() in kind), kind_of)
        docs, hashes, first = _pairs(read((_ENTRY, _REPEATED), "docs", np.int64),
                                     read((_ENTRY, _REPEATED), "hashes", np.uint64))
        size = np.diff(first, append=len(docs))
        shared = size > 1
        if not earlier:
            shared |= np.isin(hashes[first], read((_REPEATED,), "hashes", np.uint64))
        told = np.repeat(shared, size)
        if earlier:
            told[first] = False
        docs = np.concatenate([docs[told], read((_ANSWER,), "docs", np.int64)])
        hashes = np.concatenate([hashes[told], read((_ANSWER,), "hashes", np.uint64)])
        return pa.Table.from_pylist(_pack(_ANSWER, docs % homes, docs, hashes), _PACKED)

    told = packed.repartition(parts, "part").groupBy("part").applyInArrow(answer, packed.schema)
    return told.select(F.col("part").cast("long").alias("home"), "docs", "hashes")


def _marked(docs: np.ndarray, hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which (doc, hash) pairs the answers name."""
    if not answers.num_rows or not len(docs):
        return np.zeros(len(docs), bool)
    named = [np.frombuffer(b"".join(v.as_py() for v in answers.column(name)), kind)
             for name, kind in (("docs", np.int64), ("hashes", np.uint64))]
    key = lambda d, h: h ^ (d.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(key(docs, hashes), key(*named))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    Removed are all words in thirteen-word windows that also start in a document with a
    smaller ``doc_id``.  ``kept_text`` joins the other words by one space.  Null and empty
    texts have no words; rows that share a ``doc_id`` do not count as earlier than each other.
    """
    parts = text_groups(docs)
    homes = 2 * parts + 1
    texts = docs.select("doc_id", "text", F.pmod(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))), F.lit(homes)).alias("home"))
    packed = "part int, kind int, docs binary, hashes binary"

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, data, offsets in text_slices(batch):
                words = hash_words(data, offsets)
                low, inside = window_anchors(words), within(words, MATCH_WORDS)
                inside[1:] &= (low[1:] != low[:-1]) | ~inside[:-1] | (
                    words.owner[1:len(low)] != words.owner[:len(low) - 1])
                found.append((_doc_ids(rows)[words.owner[:len(low)][inside]], low[inside]))
            if found:
                yield _dealt(*map(np.concatenate, zip(*found)), False, parts, homes)

    def windows(texts: pa.Table, seeds: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for batch in texts.combine_chunks().to_batches():
            for rows, data, offsets in text_slices(batch):
                words = hash_words(data, offsets)
                inside = np.flatnonzero(within(words, MATCH_WORDS))
                owner = _doc_ids(rows)[words.owner[inside]]
                seeded = _marked(owner, window_anchors(words)[inside], seeds)
                found.append((owner[seeded], sequence_hashes(words.hashes, MATCH_WORDS)[inside[seeded]]))
        return pa.Table.from_batches([_dealt(*map(np.concatenate, zip(*found)), True, parts, homes)])

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        out = []
        for batch in texts.combine_chunks().to_batches():
            for rows, data, offsets in text_slices(batch):
                words = hash_words(data, offsets)
                inside = np.flatnonzero(within(words, MATCH_WORDS))
                hashes = sequence_hashes(words.hashes, MATCH_WORDS)[inside]
                start = inside[_marked(_doc_ids(rows)[words.owner[inside]], hashes, repeats)]
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + MATCH_WORDS, -1)
                keep = np.cumsum(change[:-1]) == 0
                kept = []
                for text, a, b in zip(rows.column("text"), words.bounds, words.bounds[1:]):
                    split = (text.as_py() or "").encode().split()
                    kept.append(b" ".join(compress(split, keep[a:b].tolist())))
                total = np.concatenate([[0], np.cumsum(~keep)])
                out.append(pa.record_batch([
                    rows.column("doc_id").cast(pa.int64()), pa.array(words.counts, pa.int64()),
                    pa.array(np.diff(total[words.bounds]), pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string())], schema=_CUT))
        return pa.Table.from_batches(out, _CUT)

    by_home = lambda df: df.repartition(parts, "home").groupBy("home")
    seeds = _answers(docs.select("doc_id", "text").mapInArrow(anchors, packed), False, parts, homes)
    extended = by_home(texts).cogroup(by_home(seeds)).applyInArrow(windows, packed)
    repeats = _answers(extended, True, parts, homes)
    return by_home(texts).cogroup(by_home(repeats)).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


_CUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("kept_text", pa.string())])
