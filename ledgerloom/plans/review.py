"""Jobs of the review loop over the current staging table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import review
from ledgerloom.operators.review import PAIR, apply_decisions, effective_decisions
from ledgerloom.plans.staging import current_staging, pending_staging, staging_rows
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Buckets of stored staging and decisions.  For large tables pass as many as leave each
# bucket at some hundred megabytes.
REVIEW_BUCKETS = 16


def review_decisions_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current staging table: staging with the decision in force applied."""
    return current_staging(spark, source_dir)


def oldest_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next transaction for review: the oldest pending one of all accounts."""
    return review.oldest_pending(pending_staging(spark, source_dir))


def oldest_pending_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The head of every account's review queue."""
    return review.oldest_pending_per_account(pending_staging(spark, source_dir))


def categories_by_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories a reviewer can pick, most used first."""
    return review.categories_by_frequency(current_staging(spark, source_dir))


def review_queue_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pending transaction with its place in its account's queue."""
    return review.queue_positions(pending_staging(spark, source_dir))


def review_backlog_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of each account's review backlog."""
    return review.backlog_by_account(current_staging(spark, source_dir))


def decisions_effective(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decision in force per transaction."""
    return review.effective_decisions(read_table(spark, source_dir, "review_decisions"))


def decision_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions decided more than once, with first and final category."""
    return review.decision_conflicts(read_table(spark, source_dir, "review_decisions"))


def orphan_decisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decisions naming no loaded transaction of their account."""
    return review.orphan_decisions(read_table(spark, source_dir, "review_decisions"),
                                   read_table(spark, source_dir, "raw_transactions"))


def category_label_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category spelling mapped to its canonical spelling."""
    return review.label_cleanup(read_table(spark, source_dir, "review_decisions"))


def review_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer activity per month: decisions, transactions, revisions, orphans."""
    return review.review_throughput(read_table(spark, source_dir, "review_decisions"),
                                    read_table(spark, source_dir, "raw_transactions"))


def store_bucketed(df: DataFrame, warehouse: Warehouse, name: str, buckets: int = REVIEW_BUCKETS) -> DataFrame:
    """Store rows in buckets by transaction, so that later joins on it need no shuffle."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, *PAIR).write.bucketBy(buckets, *PAIR).sortBy(*PAIR)
     .option("path", warehouse.path(name)).saveAsTable(table))
    return df.sparkSession.table(table)


def bucketed_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current staging table from bucketed staging and decisions.

    Both are shuffled once, when they are stored.  Every later review joins bucket to bucket.
    """
    warehouse = Warehouse.fresh(spark, "bucketed-review")
    staging = store_bucketed(staging_rows(spark, source_dir), warehouse, "staging_by_transaction")
    decisions = store_bucketed(read_table(spark, source_dir, "review_decisions"), warehouse,
                               "decisions_by_transaction")
    return apply_decisions(staging, effective_decisions(decisions))
