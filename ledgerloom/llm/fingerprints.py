"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text is a set of paragraph digests.  Lines are paragraphs; long lines are also cut
after words whose hash is a multiple of eight, so that an edit changes only the pieces
around it.  Each digest is added to three cells of the sketch.  Subtracting the sketches
of two versions leaves their differing digests, and peeling recovers these: a cell with
a single digest gives it away, and taking it out uncovers others.  When a difference is
too large for the cells, both texts are sketched again with twice as many.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import SLICE_BYTES, text_groups, text_slices
from ledgerloom.llm.words import SHINGLE_BITS, hash_words, mix64, word_group_hashes

CELLS = 24

# Documents compared at once.
RUN_ROWS = 1000

_FIRST = np.iinfo(np.int64).min


def paragraph_digests(texts: list[str]) -> list[np.ndarray]:
    """The distinct paragraph digests of each text."""
    found = []
    for rows, data, offsets in text_slices(pa.record_batch([pa.array(texts, pa.large_string())], ["text"])):
        words = hash_words(data, offsets)
        lines = np.cumsum(data == 10)[words.starts] if len(words.starts) else np.empty(0, np.int64)
        owner = words.owner
        cut = np.ones(len(owner), bool)
        cut[1:] = ((owner[1:] != owner[:-1]) | (lines[1:] != lines[:-1])
                   | (words.hashes[:-1] % np.uint64(8) == 0))
        first = np.flatnonzero(cut)
        keys = np.unique((owner[first].astype(np.uint64) << np.uint64(SHINGLE_BITS))
                         | (word_group_hashes(words.hashes, first) >> np.uint64(64 - SHINGLE_BITS)))
        ends = np.searchsorted(keys >> np.uint64(SHINGLE_BITS), np.arange(rows.num_rows + 1))
        digests = keys & np.uint64((1 << SHINGLE_BITS) - 1)
        found += [digests[a:b] for a, b in zip(ends, ends[1:])]
    return found


def _places(owner: np.ndarray, digests: np.ndarray, cells: int) -> np.ndarray:
    third = np.uint64(cells // 3)
    places = [(mix64(digests + np.uint64(k + 1)) % third + np.uint64(k) * third).astype(np.int64)
              for k in range(3)]
    return np.stack(places) + owner * cells


def sketch_digests(sets: list[np.ndarray], cells: int) -> np.ndarray:
    """Sketch each digest set: (count, digest sum, check sum) per cell, modulo 2**64."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    digests = np.concatenate([np.empty(0, np.uint64), *sets])
    table = np.zeros((3, len(sets) * cells), np.uint64)
    for place in _places(owner, digests, cells):
        for row, value in zip(table, (np.uint64(1), digests, mix64(~digests))):
            np.add.at(row, place, value)
    return table


def peel(table: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Recover differing digests from subtracted sketches: their number, and if it is whole."""
    table = table.copy()
    n = table.shape[1] // cells
    recovered = np.zeros(n, np.int64)
    minus = np.uint64((1 << 64) - 1)
    for _ in range(cells * 2):
        at = np.flatnonzero((table[0] == 1) | (table[0] == minus))
        sign = table[0, at]
        digest = table[1, at] * sign
        pure = mix64(~digest) == table[2, at] * sign
        at, sign, digest = at[pure], sign[pure], digest[pure]
        if not len(at):
            break
        _, one = np.unique(np.stack([(at // cells).astype(np.uint64), digest]), axis=1, return_index=True)
        owner, sign, digest = at[one] // cells, sign[one], digest[one]
        recovered += np.bincount(owner, minlength=n)
        for place in _places(owner, digest, cells):
            for row, value in zip(table, (sign, sign * digest, sign * mix64(~digest))):
                np.subtract.at(row, place, value)
    return recovered, ~table.reshape(3, n, cells).any(axis=(0, 2))


def likeness(a: list[np.ndarray], b: list[np.ndarray], cells: int = CELLS) -> np.ndarray:
    """Share of common digests (Jaccard) of each pair of sets, by subtracting sketches."""
    total = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64)
    differing = np.zeros(len(a), np.int64)
    waiting = np.arange(len(a))
    while len(waiting):
        pairs = [[side[i] for i in waiting] for side in (a, b)]
        found, whole = peel(sketch_digests(pairs[0], cells) - sketch_digests(pairs[1], cells), cells)
        differing[waiting[whole]] = found[whole]
        waiting, cells = waiting[~whole], cells * 2
    return np.where(total + differing > 0, (total - differing) / np.maximum(total + differing, 1), 1.0)


def fingerprint_texts(sets: list[np.ndarray], cells: int = CELLS) -> list[str]:
    """Each set's sketch as text; equal texts have equal fingerprints."""
    table = sketch_digests(sets, cells).reshape(3, len(sets), cells).astype("<u8").transpose(1, 0, 2)
    return [base64.b64encode(np.concatenate([t[0].astype("<u4").view(np.uint8), t[1].view(np.uint8),
                                             t[2].astype("<u4").view(np.uint8)]).tobytes()).decode()
            for t in table]


def edited_text(text: str, following: str) -> str:
    """Replace the second half of a text by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Compare every document with an edited version of itself and with the next document.

    Returns (doc_id, n_chars, edited_text_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next).  The next document is the one with the next larger ``doc_id``;
    the last is followed by the first.  Null texts are empty; rows without ``doc_id`` come
    first, and repeated ids follow each other in order of their texts.

    Texts move once: documents are dealt into ranges of ``doc_id``, and the first of each
    range is also sent to the range before.  Tasks read their ranges in order and hold a
    few documents at a time, however many there are or share an id.
    """
    groups = text_groups(docs)
    ranges = 2 * groups
    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_FIRST))).alias("at"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = known.select(F.percentile_approx("at", shares, 10 * ranges)).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def range_of(at: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, at.to_numpy(), "right").astype(np.int32))

    firsts = sorted(known.groupBy(range_of("at").alias("r")).agg(F.min("at")).collect())
    numbers = np.array([r for r, _ in firsts], np.int32)
    starts = np.array([at for _, at in firsts], np.int64)

    @F.arrow_udf("array<int>")
    def ranges_of(at: pa.Array) -> pa.Array:
        ids = at.to_numpy()
        own = np.searchsorted(starts, ids, "right") - 1
        opens = starts[own] == ids
        return pa.array([[int(numbers[k])] + [-1 - int(numbers[k - 1])] * bool(o)
                         for k, o in zip(own, opens)], pa.list_(pa.int32()))

    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_FIRST)))
    dealt = docs.select("doc_id", "text", at.alias("at")).select(
        "doc_id", "text", "at", F.explode(ranges_of("at")).alias("r")).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "at", (F.col("r") < 0).alias("guest"),
        F.when(F.col("r") < 0, -1 - F.col("r")).otherwise(F.col("r")).alias("r"))

    def compared(run: list[tuple]) -> pa.RecordBatch:
        """Compare each document of a run with the one after it; the last only follows."""
        own = [text for _, text in run]
        edited = [edited_text(t, f) for t, f in zip(own, own[1:])]
        sets, changed = paragraph_digests(own), paragraph_digests(edited)
        return pa.record_batch([
            pa.array([doc_id for doc_id, _ in run[:-1]], pa.int64()),
            pa.array([len(t) for t in own[:-1]], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(fingerprint_texts(sets[:-1])), pa.array(fingerprint_texts(changed)),
            pa.array(likeness(sets[:-1], changed)), pa.array(likeness(sets[:-1], sets[1:])),
        ], schema=_COMPARED)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size, current, closed = [], 0, None, False
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("r", "guest", "doc_id", "text"))):
                r, guest, doc_id, text = (value.as_py() for value in row)
                if r != current:
                    run, size, current, closed = [], 0, r, False
                if closed:
                    continue
                run.append((doc_id, text))
                size += len(text)
                closed = guest  # The first guest follows the range's last document.
                if len(run) > 1 and (closed or len(run) > RUN_ROWS or size > SLICE_BYTES):
                    yield compared(run)
                    run, size = run[-1:], len(text)

    ordered = dealt.repartition(groups, "r").sortWithinPartitions("r", "guest", "at", "text")
    return ordered.select("r", "guest", "doc_id", "text").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64())])
