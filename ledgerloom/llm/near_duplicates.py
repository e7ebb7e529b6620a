"""Near-duplicate documents: similarity sketches, banding and exact verification.

Documents whose shingle sets have a Jaccard similarity of at least 0.8 are linked, and
each connected group gets its smallest ``doc_id`` as component.  Equal sets are
reduced to one representative first.  Representatives that agree in a band of their
sketches share a bucket; a pair at the threshold misses all 32 bands about three times
in a million.

A bucket may hold any number of documents, so pairs within it are not listed.  First,
all members are compared with the bucket's smallest one.  Most buckets then lie in one
component and are done.  In the others, only documents outside the bucket's largest
component are compared with the rest, in blocks of bounded size, so that no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.sketches import band_keys, sketch_sets
from ledgerloom.llm.tables import join_split, settled, text_slices
from ledgerloom.llm.words import hash_words, mix64, shingle_sets
from ledgerloom.operators.sizing import bounded_broadcast

SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 2

# Documents compared with each other at a time.
BLOCK_ROWS = 512

_SKETCHED = "doc_id long, n_shingles long, set_key string, bands array<long>"


def sketch_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every document.

    ``set_key`` is equal for equal shingle sets.  Both are null for a document without words.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                owner, shingles = shingle_sets(hash_words(data, offsets, lower=True), shingle_words)
                n = rows.num_rows
                counts = np.bincount(owner, minlength=n)
                keys = np.zeros((n, 2), np.uint64)
                for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
                    np.add.at(keys[:, k], owner, mix64(shingles ^ np.uint64(salt)))
                bands = band_keys(sketch_sets(owner, shingles, n)).view(np.int64)
                empty = counts == 0
                ends = np.arange(n + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                    pa.array([None if e else f"{a:016x}{b:016x}"
                              for (a, b), e in zip(keys.tolist(), empty)], pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(bands.ravel()), mask=pa.array(empty)),
                ], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, _SKETCHED)


def _exact_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, shingles) with the sorted shingle hashes of the documents in ``ids``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                owner, shingles = shingle_sets(hash_words(data, offsets, lower=True), shingle_words)
                ends = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array([shingles[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["doc_id", "shingles"])

    chosen = docs.select("doc_id", "text").join(bounded_broadcast(ids), "doc_id", "left_semi")
    return chosen.mapInArrow(collect, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def similar(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether intersection sizes reach the threshold, in whole numbers."""
    return 100 * common >= SIMILARITY_PERCENT * (size_a + size_b - common)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose full sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                small, large = (a, b) if len(a) <= len(b) else (b, a)
                if 100 * len(small) < SIMILARITY_PERCENT * len(large):
                    keep.append(False)
                    continue
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = np.count_nonzero(large[at] == small)
                keep.append(bool(similar(common, len(a), len(b))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    named = sets.toDF("b", "set_b")
    with_members = pairs.join(named, "b")
    with_both = join_split(with_members, sets.toDF("a", "set_a"), "a", "b")
    return with_both.select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def _block_links(_key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs between the two sides of one block, one per document and component."""
    left, right = rows[rows["outside"]], rows[~rows["outside"]]
    empty = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64")})
    if left.empty or right.empty:
        return empty
    sides = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (left, right)]
    sizes = [np.array([len(s) for s in side]) for side in sides]
    elements = [np.concatenate(side) for side in sides]
    shared = np.intersect1d(*elements)
    where = []
    for side, values, size in zip(sides, elements, sizes):
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        hit = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        where.append((np.repeat(np.arange(len(side)), size)[hit], at[hit]))
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):
        marks = []
        for side, (row, column) in zip(sides, where):
            part = (column >= start) & (column < start + 4096)
            mark = np.zeros((len(side), 4096), np.float32)
            mark[row[part], column[part] - start] = 1
            marks.append(mark)
        common += marks[0] @ marks[1].T
    ok = similar(common.astype(np.int64), sizes[0][:, None], sizes[1][None, :])
    ok &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
    a, b = np.nonzero(ok)
    if not len(a):
        return empty
    links = pd.DataFrame({"a": left["member"].to_numpy()[a], "b": right["member"].to_numpy()[b],
                          "component": right["component"].to_numpy()[b]})
    return links.drop_duplicates(["a", "component"])[["a", "b"]]


def _links_across(buckets: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs in different components that share a bucket, apart from its pivot."""
    members = join_split(buckets.where("member <> pivot").select("bucket", "member"),
                         components.toDF("member", "component"), "member", "bucket", how="left")
    members = members.withColumn("component", F.coalesce("component", "member"))
    split = (members.groupBy("bucket")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.sum(F.xxhash64("member").cast("decimal(38,0)")).alias("content"))
             .where("low < high")
             .groupBy("content").agg(F.min("bucket").alias("bucket")))
    members = settled(join_split(members, split.select("bucket"), "bucket", "member"))
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        F.ceil(F.sum("n") / BLOCK_ROWS).alias("blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK_ROWS).alias("outside_blocks"))
    placed = join_split(members, main, "bucket", "member")
    spread = F.xxhash64("member")
    one_by_one = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outside = (placed.where("component <> main").withColumn("i", F.pmod(spread, "outside_blocks"))
               .withColumn("j", one_by_one("blocks")).withColumn("outside", F.lit(True)))
    everyone = (placed.withColumn("j", F.pmod(spread, "blocks"))
                .withColumn("i", one_by_one("outside_blocks")).withColumn("outside", F.lit(False)))
    columns = ["bucket", "i", "j", "outside", "member", "component"]
    rows = outside.select(columns).union(everyone.select(columns))
    return (rows.join(sets.toDF("member", "shingles"), "member")
            .groupBy("bucket", "i", "j").applyInPandas(_block_links, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    A document without words or text is linked with nothing.  Repeated rows get equal
    results, and rows that share a ``doc_id`` count as one document.  A row without
    ``doc_id`` stays alone: its component is null and it is kept.
    """
    sketched = settled(sketch_documents(docs, shingle_words))
    known = sketched.where("doc_id is not null and set_key is not null")
    first = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = first.select(F.col("first.doc_id").alias("member"),
                           F.explode("first.bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.min("member").alias("pivot"),
                                            F.max("member").alias("last"))
              .where("pivot < last").drop("last"))
    buckets = settled(join_split(members, shared, "bucket", "member"))
    sets = settled(_exact_sets(docs, buckets.select(F.col("member").alias("doc_id")).distinct(),
                               shingle_words))
    pairs = buckets.where("member <> pivot").select(
        F.col("pivot").alias("a"), F.col("member").alias("b")).distinct()
    links = settled(_confirm(pairs, sets))
    components = connected_components(links)
    more = settled(_links_across(buckets, components, sets))
    if not more.isEmpty():
        components = connected_components(
            more.union(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = first.select("set_key", F.col("first.doc_id").alias("node")).join(
        components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return join_split(sketched.drop("bands"), groups, "set_key", "doc_id", how="left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
