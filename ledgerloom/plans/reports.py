"""Ledger, spending and dictionary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import dictionary_checks, ledger, reports
from ledgerloom.operators.sizing import spread
from ledgerloom.plans.staging import current_staging
from ledgerloom.sources.dictionary import dictionary_for, valid_rules
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

# The moment of the last statement fetch: 2025-01-01 00:00 UTC.
REPORT_AS_OF = 1735689600
# A hold older than a week is stale.
STALE_HOLD_AGE = 7 * 86_400
# Transactions of 10000.00 or more are large.
LARGE_AMOUNT = 1_000_000


LEDGER_TABLE = "ledger"


def ledger_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger: the raw table with each account's transaction once.

    Reports always compact the raw table itself, so they never miss a later load.
    """
    return ledger.compact_ledger(read_table(spark, source_dir, "raw_transactions"))


def raw_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite raw with each transaction once (settled version first) to a new location."""
    warehouse = Warehouse.fresh(spark, "raw-compaction")
    raw = read_table(spark, source_dir, "raw_transactions")
    warehouse.write(ledger.compact_ledger(raw), f"{LEDGER_TABLE}.parquet")
    return warehouse.read(f"{LEDGER_TABLE}.parquet")


def duplicate_transactions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions stored more than once and whether their copies differ."""
    return ledger.duplicate_report(read_table(spark, source_dir, "raw_transactions"))


def balance_gap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaks in each account's balance chain, showing missing transactions."""
    return ledger.balance_gaps(ledger_rows(spark, source_dir))


def stale_holds(spark: SparkSession, source_dir: str, as_of: int = REPORT_AS_OF,
                age: int = STALE_HOLD_AGE) -> DataFrame:
    """Transactions still held, never settled, long after they happened."""
    return ledger.stale_holds(read_table(spark, source_dir, "raw_transactions"), as_of, age)


def monthly_spend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending and income per account, month and reviewed category."""
    return reports.monthly_spend_by_category(ledger_rows(spark, source_dir),
                                             current_staging(spark, source_dir))


def account_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statement summary per account."""
    return reports.account_monthly_summary(ledger_rows(spark, source_dir))


def top_merchants_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five merchants each account spends most at."""
    return reports.top_merchants(ledger_rows(spark, source_dir))


def merchant_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants written in several spellings."""
    # Merchant keys are regular-expression work over long texts: spread the scan.
    return reports.merchant_variants(spread(read_table(spark, source_dir, "raw_transactions")))


def rolling_30d_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending of the 30 days ending on every spending day of an account."""
    return reports.rolling_spend(ledger_rows(spark, source_dir))


def currency_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card use per operation currency and month with the effective rate."""
    return reports.currency_breakdown(ledger_rows(spark, source_dir))


def large_transactions(spark: SparkSession, source_dir: str,
                       threshold: int = LARGE_AMOUNT) -> DataFrame:
    """Transactions at or above the size threshold."""
    return reports.large_transactions(read_table(spark, source_dir, "raw_transactions"), threshold)


def recurring_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions: same merchant and amount charged roughly monthly."""
    return reports.recurring_payments(ledger_rows(spark, source_dir))


def account_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One overview row per account."""
    return reports.account_activity(
        read_table(spark, source_dir, "raw_transactions"), current_staging(spark, source_dir),
        read_table(spark, source_dir, "review_decisions"), ledger_rows(spark, source_dir))


def spend_by_group_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending of all accounts per month and merchant group."""
    codes = read_table(spark, source_dir, "mcc_codes")
    return reports.spend_by_group_month(ledger_rows(spark, source_dir), dictionary_for(codes, "en"))


def bilingual_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """English and Ukrainian entries of each code side by side."""
    return dictionary_checks.bilingual(read_table(spark, source_dir, "mcc_codes"))


def dictionary_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary entries that will not join as intended."""
    return dictionary_checks.dictionary_problems(read_table(spark, source_dir, "mcc_codes"))


def unmatched_mcc_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction codes lacking a dictionary entry or a rule, by use."""
    codes = read_table(spark, source_dir, "mcc_codes")
    return dictionary_checks.unmatched_codes(
        read_table(spark, source_dir, "raw_transactions"), dictionary_for(codes, "en"),
        valid_rules(read_table(spark, source_dir, "mcc_rules")))
