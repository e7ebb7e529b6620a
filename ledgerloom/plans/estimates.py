"""Estimates, audit samples and category suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import estimates, suggest
from ledgerloom.operators.sizing import spread
from ledgerloom.operators.reports import decided_category
from ledgerloom.operators.review import canonical_decisions, pending
from ledgerloom.plans.reports import ledger_rows
from ledgerloom.plans.staging import current_staging
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# Transactions drawn per category for a second review.
AUDIT_PER_CATEGORY = 20
# Suggestions are checked on decisions at or after 2024-07-01 00:00 UTC,
# learned from those before.
HOLDOUT_FROM = 1719792000


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and large payment sizes per reviewed category."""
    ledger = ledger_rows(spark, source_dir)
    cats = decided_category(current_staging(spark, source_dir)).withColumnRenamed("trn_id", "id")
    spend = ledger.where(F.col("amount") < 0).join(cats, ["account_id", "id"], "left").select(
        "category", (-F.col("amount").cast("decimal(19,0)") / F.lit(100)).cast("decimal(19,2)")
        .alias("value"))
    return estimates.spend_quantiles(spend)


def approx_distinct_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many different merchants each account pays, estimated."""
    # Merchant keys are regular-expression work over long texts: spread the scan.
    return estimates.distinct_merchants(spread(read_table(spark, source_dir, "raw_transactions")))


def approx_top_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merchants with most payments across all accounts, from a sketch."""
    return estimates.top_merchants_overall(ledger_rows(spark, source_dir))


def decided_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective decisions naming a loaded transaction, under their canonical category."""
    decisions = read_table(spark, source_dir, "review_decisions")
    raw_pairs = read_table(spark, source_dir, "raw_transactions") \
        .select("account_id", F.col("id").alias("trn_id"))
    return canonical_decisions(decisions).join(raw_pairs, ["account_id", "trn_id"], "left_semi")


def review_audit_sample(spark: SparkSession, source_dir: str, k: int = AUDIT_PER_CATEGORY,
                        seed: int | None = None) -> DataFrame:
    """Up to ``k`` random decided transactions per canonical category."""
    population = decided_population(spark, source_dir).select(
        F.col("canonical").alias("category"), "account_id", "trn_id", "comment")
    return estimates.audit_sample(population, k, seed)


def labelled_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger transactions with a decision in force, labelled by canonical category."""
    decided = decided_population(spark, source_dir).select(
        "account_id", F.col("trn_id").alias("id"), F.col("canonical").alias("label"))
    ledger = ledger_rows(spark, source_dir).select("account_id", "id", "time", "originalMcc")
    return suggest.features(ledger.join(decided, ["account_id", "id"]))


def suggestion_quality(labelled: DataFrame, holdout_from: int) -> DataFrame:
    """Held-out accuracy of the model next to that of the most common label per code."""
    train = labelled.where(F.col("time") < holdout_from)
    test = labelled.where(F.col("time") >= holdout_from)
    per_code = train.groupBy("originalMcc").agg(F.mode("label", True).alias("_of_code"))
    overall = train.agg(F.mode("label", True).alias("_of_all"))
    baseline = test.join(per_code, "originalMcc", "left").join(F.broadcast(overall), how="inner") \
        .withColumn("suggestion", F.coalesce("_of_code", "_of_all"))
    got = suggest.accuracy(suggest.predict(test, suggest.fit(train))) \
        .select(F.col("accuracy").alias("model_accuracy"), "rows")
    base = suggest.accuracy(baseline).select(F.col("accuracy").alias("baseline_accuracy"))
    return got.join(base, how="inner").withColumn("holdout_from", F.lit(holdout_from))


def category_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """A suggested category, with confidence, for every transaction waiting for review.

    The model is fitted on every labelled transaction and stored with its
    training cut-off; its held-out accuracy and the baseline's are stored
    beside it.
    """
    warehouse = Warehouse.fresh(spark, "category-suggestion")
    labelled = labelled_transactions(spark, source_dir)
    cutoff = labelled.agg(F.max("time").alias("trained_through"))
    model = suggest.fit(labelled)
    warehouse.write(model.join(cutoff, how="inner"), "suggestion_model")
    warehouse.write(suggestion_quality(labelled, HOLDOUT_FROM), "suggestion_quality")
    waiting = pending(current_staging(spark, source_dir)).groupBy("account_id", "trn_id").agg(
        F.min("mcc").alias("originalMcc"))
    predicted = suggest.predict(suggest.features(waiting), warehouse.read("suggestion_model"))
    return predicted.select("account_id", "trn_id", "suggestion", "confidence")
