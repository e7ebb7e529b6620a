"""Corpus jobs over the stored tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    fingerprints, mixing, near_duplicates, neighbours, packing, pages, personal_data, quality,
    ranked_search, repeats, source_divergence, tokenizer, warc,
)
from ledgerloom.llm.tables import settled
from ledgerloom.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_RANK_FILE = "byte_bpe_50k.tiktoken"


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents to source weights takes from each document."""
    sized = settled(read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(sized, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def tokenized_documents(spark: SparkSession, sf_dir: str,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = tokenizer.encode_documents(read_table(spark, sf_dir, "documents"), rank_file)
    return tokenizer.decode_documents(tokens, rank_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PACKING_RANK_FILE)
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), rank_file)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents whose words match every benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, sf_dir, "documents"),
                                        read_table(spark, sf_dir, "benchmark"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the words of each source differ from other sources of its language."""
    return source_divergence.compare_sources(read_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document earlier documents already say, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and how near they are to an edited and the next text."""
    return fingerprints.fingerprint_documents(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = pages.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What web archives hold of every page, after writing all pages and reading them back."""
    records = warc.archive_round_trip(read_table(spark, sf_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.fit_quality(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= quality.KEEP_FROM).alias("kept"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, sf_dir, "embeddings"),
                                         F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data: counts, a digest of exact finds, all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_spans(
        F.col("text"), personal_data.fit_personal_data(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")

    exact = F.filter("found", lambda s: s["exact"])
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
