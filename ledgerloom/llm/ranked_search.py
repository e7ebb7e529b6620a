"""Ranked lexical search: the documents that score highest for each of many items.

Only terms that occur in an item can score, so every document is first restricted to the
items' vocabulary: a bag of (term, count), together with the document's length measure
``m``.  Documents with the same bag and the same ``m`` have the same score for every item.
Each such class is scored once, and its members follow each other by ascending
``doc_id``.  No class needs more than its ``k`` smallest members, so a class of any size
is trimmed where its rows are read.

Weights and scores are whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import settled, text_slices
from ledgerloom.llm.terms import split_terms
from ledgerloom.operators.sizing import spread

TOP = 20

# Item terms, repeats included, searched for in one pass over the documents.  The
# vocabulary of a pass travels to the executors; more items take more passes.
TERMS_PER_PASS = 500_000

_POSTING = np.dtype([("term", "<u4"), ("count", "<u4")])


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, repeats) of every item; equal item rows count once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                found = [split_terms(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                ids = np.repeat(np.arange(rows.num_rows), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("item_id").take(pa.array(ids)),
                     pa.array([t for f in found for t in f], pa.binary())], ["item_id", "term"])

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    return (texts.mapInArrow(split, "item_id long, term binary")
            .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("repeats")))


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, bag): every document's length and its counts of vocabulary terms.

    A bag packs (term number, count) pairs by ascending term, so equal bags have equal bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sizes, known = [], []
                for a, b in zip(offsets, offsets[1:]):
                    terms = split_terms(data[a:b].tobytes())
                    sizes.append(len(terms))
                    known.append(np.fromiter(map(number, terms, repeat(-1)), np.int64, len(terms)))
                terms = np.concatenate(known)
                owner = np.repeat(np.arange(len(sizes)), sizes)[terms >= 0]
                keys, counts = np.unique(owner << 32 | terms[terms >= 0], return_counts=True)
                postings = np.empty(len(keys), _POSTING)
                postings["term"], postings["count"] = keys & 0xFFFFFFFF, counts
                ends = np.searchsorted(keys, np.arange(len(sizes) + 1) << 32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array([postings[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "n_terms", "bag"])

    return docs.mapInArrow(restrict, "doc_id long, n_terms long, bag binary")


def _postings(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (term, count) pairs of packed bags, and the row each one belongs to."""
    parts = [np.frombuffer(bag.as_buffer(), _POSTING) for bag in bags]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return np.concatenate(parts) if parts else np.empty(0, _POSTING), owner


def _document_counts(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each vocabulary term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_postings(batch.column("bag"))[0]["term"], minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "df"])

    rows = (bags.select("bag").mapInArrow(count, "term long, df long")
            .groupBy("term").agg(F.sum("df").alias("df")).toPandas())
    counts = np.zeros(n_terms, np.int64)
    counts[rows["term"]] = rows["df"]
    return counts


def _classes(bags: DataFrame, documents: int, terms: int, k: int) -> DataFrame:
    """(m, bag, members): one row per class of equal documents, with its k smallest ids.

    Rows meet by a hash and are compared in full, so a hash that two bags share parts nothing.
    """
    m = F.expr(f"75 + (25L * n_terms * {documents}L) div {max(terms, 1)}L")
    same = ["bag_hash", "m", "bag"]
    keyed = (bags.where("doc_id is not null and length(bag) > 0").withColumn("m", m)
             .select(F.xxhash64("m", "bag").alias("bag_hash"), "m", "bag", "doc_id"))
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    return (keyed.withColumn("place", place).where(F.col("place") <= k).groupBy(*same)
            .agg(F.sort_array(F.collect_list("doc_id")).alias("members")).drop("bag_hash"))


def _score(classes: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """(item_id, doc_id, score): candidates of every batch of classes for every item.

    ``queries`` has (item_id, term numbers, repeats times weight).  Of a batch, the k best
    classes with ties to the smaller first member hold the batch's k best documents.
    """
    shared = classes.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings, owner = _postings(batch.column("bag"))
            members = batch.column("members").to_pylist()
            first = np.array([ids[0] for ids in members], np.int64)
            count = postings["count"].astype(np.int64)
            m = np.asarray(batch.column("m"))[owner]
            value = 1_000_000_000 * count // (1000 * count + 12 * m)
            order = np.argsort(postings["term"], kind="stable")
            terms, owner, value = postings["term"][order], owner[order], value[order]
            found = []
            for item_id, wanted, weight in shared.value:
                starts, ends = (np.searchsorted(terms, wanted, side) for side in ("left", "right"))
                scores = np.zeros(len(members), np.int64)
                for a, b, w in zip(starts.tolist(), ends.tolist(), weight.tolist()):
                    scores[owner[a:b]] += w * value[a:b]
                best = np.flatnonzero(scores > 0)
                if len(best) > k:
                    limit = np.partition(scores[best], len(best) - k)[len(best) - k]
                    best = best[scores[best] >= limit]
                best = best[np.lexsort((first[best], -scores[best]))][:k]
                ranked = sorted((-int(scores[c]), doc) for c in best for doc in members[c])[:k]
                found += [(item_id, doc, -low) for low, doc in ranked]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                ["item_id", "doc_id", "score"])

    return classes.mapInArrow(score, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """Return (item_id, rank, doc_id, score): each item's ``k`` highest-scoring documents.

    ``docs`` holds (doc_id, text), ``items`` (item_id, text); further columns are ignored.
    A null or empty text has no terms.  Only scores above 0 count, equal scores rank by
    ascending ``doc_id``.  Rows of ``docs`` that share a ``doc_id`` are documents of their
    own; one without a ``doc_id`` counts in the statistics but is never returned.  Item rows
    that share an ``item_id`` are one item with the terms of all their different texts.
    """
    docs = spread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    item_terms = settled(_item_terms(items))
    passes = max(math.ceil(item_terms.agg(F.sum("repeats")).first()[0] or 0) // TERMS_PER_PASS + 1, 1)
    results = []
    for number in range(passes):
        rows = item_terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        vocabulary = {term: i for i, term in enumerate(sorted({bytes(t) for t in rows["term"]}))}
        bags = settled(_bags(docs, vocabulary))
        documents, terms = bags.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
        df = _document_counts(bags, len(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                           for n in df.tolist()], np.int64)
        rows["number"] = [vocabulary[bytes(t)] for t in rows["term"]]
        queries = [(None if item != item else int(item), part["number"].to_numpy(np.int64),
                    part["repeats"].to_numpy(np.int64) * weight[part["number"]])
                   for item, part in rows.groupby("item_id", dropna=False)]
        results.append(_score(_classes(bags, documents, terms or 0, k), queries, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
