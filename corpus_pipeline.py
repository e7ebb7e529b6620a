"""Prepare a text corpus for training: filter, deduplicate, mask, mix and tokenize documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is stored as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import mixing, near_duplicates, personal_data, quality, tokenizer
from ledgerloom.llm.jobs import RANK_FILE
from ledgerloom.llm.tables import settled
from ledgerloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects.

    Those without words go.  Repeated rows are judged alike, and all columns stay.
    """
    scored = quality.score_quality(docs.select(F.struct("*").alias("document"), "text"),
                                   quality.fit_quality(docs))
    return scored.where(F.col("quality") >= quality.KEEP_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, in stored order.

    Groups share at least 80 percent of their five-word shingles.  Rows are told apart by
    their place, so repeated rows leave one, and different texts that share a ``doc_id``, or
    have none, count separately.  Documents without words stay.
    """
    rows = settled(docs.withColumn("_place", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicate_groups(
        rows.select(F.col("_place").alias("doc_id"), "text"), shingle_words=5)
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_place"))
    return rows.join(dropped, "_place", "left_anti").drop("_place")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind; ``n_chars`` becomes the new length.

    Null texts stay null, and other columns and repeated rows stay as they are.
    """
    field = personal_data.fit_personal_data(docs)
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text"), field))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source gets its target share of words.

    Documents without words drop out.  A null source is a source of its own.
    """
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text"))).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, repeated rows included; no other columns stay."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return tokenizer.encode_documents(docs, rank_file)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
