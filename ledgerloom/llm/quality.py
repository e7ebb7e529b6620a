"""Document quality learned from overlapping heuristics, without labelled documents.

Several labellers each call a text good or poor, or abstain.  Expectation-maximisation
over the votes of all documents estimates how often each labeller is right and how likely
every pattern of votes is to mean a good text.  These posteriors then train a linear scorer
on hashed features of the words, which also judges texts on which the labellers are split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import bounded_sample, text_slices
from ledgerloom.llm.words import hash_words, mix64, sequence_hashes, within

# Documents, at most, whose posteriors train the scorer; all documents vote and are scored.
TRAINING_ROWS = 8000
FEATURES = 1024
KEEP_FROM = 0.5

POOR, GOOD, ABSTAIN = 0, 1, 2

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_PLAIN = _LETTER.copy()
_PLAIN[[*b"0123456789 \t\n\x0b\x0c\r.,;:!?'\"()-"]] = True
# Character kinds for word shapes: letters, digits, sentence marks, other marks.
_KIND = np.full(256, 5, np.uint64)
_KIND[97:123] = 1
_KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[*b".,;:!?'\"()-"]] = 4

# A text is poor at or above the first share and good at or below the second.
LIMITS = {
    "odd characters": (0.06, 0.02),
    "capital letters": (0.40, 0.15),
    "word repeats the one before": (0.20, 0.03),
    "words without letters": (0.10, 0.04),
    "repeated runs of five words": (0.40, 0.10),
    "words ending in an odd character": (0.25, 0.05),
}
LABELLERS = len(LIMITS) + 1


def _shares(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the share behind each labeller and the word count; per word: its feature numbers."""
    words = hash_words(data, offsets, lower=True)
    n, owner, count = len(offsets) - 1, words.owner, np.maximum(words.counts, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    tally = lambda flags: np.bincount(owner[:len(flags)][flags], minlength=n)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    white = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    following = np.concatenate([words.starts[1:], [len(data)]]).astype(np.int64)
    visible = np.concatenate([[0], np.cumsum(~white)])
    length = visible[following] - visible[words.starts]
    last = data[np.minimum(words.starts + length - 1, len(data) - 1)] if len(data) else data
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    runs = sequence_hashes(words.hashes, 5) ^ mix64(owner[:max(len(owner) - 4, 0)].astype(np.uint64))
    inside = np.flatnonzero(within(words, 5))
    _, first = np.unique(runs[inside], return_index=True)
    again = np.ones(len(inside), bool)
    again[first] = False
    repeated = np.zeros(len(runs), bool)
    repeated[inside[again]] = True
    shares = np.stack([
        per_text(~_PLAIN[data]) / np.maximum(per_text(~white), 1),
        per_text(_UPPER[data]) / np.maximum(per_text(_LETTER[data]), 1),
        tally(same) / count,
        tally(letters[following] == letters[words.starts]) / count,
        tally(repeated) / np.maximum(words.counts - 4, 1),
        tally(~_PLAIN[last]) / count,
    ], axis=1)
    shape = (_KIND[data[words.starts]] * np.uint64(8) + _KIND[last]) * np.uint64(16) + np.minimum(
        length, 15).astype(np.uint64)
    lone = mix64(shape + np.uint64(1000) * same.astype(np.uint64))
    pair = np.concatenate([np.zeros(min(1, len(lone)), np.uint64), mix64(lone[1:] * np.uint64(3) + lone[:-1])])
    numbers = np.stack([lone, pair, mix64(words.hashes)]) % np.uint64(FEATURES)
    return shares, words.counts, np.stack([numbers[0], numbers[1], numbers[2]]).astype(np.int64)


def cast_votes(shares: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Votes of all labellers for each text; the last one judges the number of words."""
    votes = np.full((len(shares), LABELLERS), ABSTAIN)
    for k, (poor, good) in enumerate(LIMITS.values()):
        votes[shares[:, k] >= poor, k] = POOR
        votes[shares[:, k] <= good, k] = GOOD
    votes[counts < 5, -1] = POOR
    votes[counts >= 50, -1] = GOOD
    return votes


def fit_labellers(votes: np.ndarray, weights: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" for each vote pattern, and each labeller's accuracy.

    ``weights`` counts the documents with each pattern.  The first guess is the majority;
    each round estimates how labellers vote on good and on poor texts, then the posteriors.
    """
    good = ((votes == GOOD).sum(axis=1) + 1) / ((votes != ABSTAIN).sum(axis=1) + 2)
    good = np.where((votes == POOR).sum(axis=1) >= 2, good / 4, good)
    for _ in range(rounds):
        chance = []
        for belief in (1 - good, good):
            mass = belief * weights
            table = np.stack([((votes == v) * mass[:, None]).sum(axis=0) + 1 for v in range(3)])
            chance.append((np.log(mass.sum() + 1), np.log(table / table.sum(axis=0))))
        log = [prior + sum(table[votes[:, k], k] for k in range(votes.shape[1]))
               for prior, table in chance]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    right = np.where(votes == GOOD, good[:, None], 1 - good[:, None]) * (votes != ABSTAIN)
    accuracy = (right * weights[:, None]).sum(axis=0) / np.maximum(
        ((votes != ABSTAIN) * weights[:, None]).sum(axis=0), 1)
    return good, accuracy


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 250) -> np.ndarray:
    """Weights of a logistic model, the last one constant, by gradient steps with momentum.

    Features are shares of a text's words; both classes count alike.
    """
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
    good, balance = good.astype(np.float32), balance.astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    slope, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - good) * balance
        gradient = error @ x / np.float32(len(x)) + np.float32(1e-5) * weights
        slope = 0.9 * slope + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient ** 2
        weights -= np.float32(0.3) * (slope / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + np.float32(1e-8))
    return weights.astype(np.float64)


def _features(numbers: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
    flat = np.zeros(len(counts) * FEATURES, np.float32)
    for row in numbers:
        flat += np.bincount(owner * FEATURES + row, minlength=len(flat)).astype(np.float32)
    return flat.reshape(-1, FEATURES) / np.maximum(counts, 1)[:, None]


def fit_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn the scorer's weights from ``docs``: all of them vote, a fixed number trains."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                shares, counts, _ = _shares(data, offsets)
                codes, n = np.unique(cast_votes(shares, counts) @ 3 ** np.arange(LABELLERS),
                                     return_counts=True)
                yield pa.record_batch([pa.array(codes, pa.int64()), pa.array(n, pa.int64())], ["votes", "n"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                shares, counts, numbers = _shares(data, offsets)
                features = _features(numbers, np.repeat(np.arange(len(counts)), counts), counts)
                yield pa.record_batch([
                    pa.array(cast_votes(shares, counts) @ 3 ** np.arange(LABELLERS), pa.int64()),
                    pa.array([f.astype(np.float16).tobytes() for f in features], pa.binary())],
                    ["votes", "features"])

    patterns = (docs.select("text").mapInArrow(vote, "votes long, n long")
                .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas())
    if patterns.empty:
        return np.zeros(FEATURES + 1)
    codes = patterns["votes"].to_numpy()
    good, _ = fit_labellers(codes[:, None] // 3 ** np.arange(LABELLERS) % 3,
                            patterns["n"].to_numpy(float))
    sample = bounded_sample(docs.select("doc_id", "text"), ["doc_id", "text"], training_rows).mapInArrow(
        describe, "votes long, features binary").toPandas()
    x = np.stack([np.frombuffer(f, np.float16) for f in sample["features"]]).astype(np.float32)
    belief = good[np.searchsorted(codes, sample["votes"].to_numpy())]
    return fit_scorer(x, belief)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality`` (0 to 1) to the rows of ``docs``; a text without words has 0.

    A column of that name is replaced.
    """
    bounded = weights.copy()

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in text_slices(pa.record_batch([texts], ["text"])):
            _, counts, numbers = _shares(data, offsets)
            value = np.bincount(np.repeat(np.arange(len(counts)), counts),
                                bounded[numbers].sum(axis=0), len(counts))
            value = value / np.maximum(counts, 1) + bounded[-1]
            out.append(np.where(counts > 0, 1 / (1 + np.exp(-np.clip(value, -30, 30))), 0.0))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return docs.withColumn("quality", quality("text"))
