"""Building and extending the categorised staging table."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.expressions import format_month, utc_timestamp_ntz
from ledgerloom.operators.enrich import (
    dimensions_checked, enrich_transactions, rule_change_impact, with_delivery,
)
from ledgerloom.operators.incremental import newer_than_staged, staged_until, staging_high_water
from ledgerloom.operators.review import apply_decisions, awaiting_review, effective_decisions
from ledgerloom.plans.dimensions import refresh_dimensions, stored_dictionary, stored_rules
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.schemas import STAGING
from ledgerloom.sources.dictionary import dictionary_for, valid_rules
from ledgerloom.sources.tables import read_table

STAGING_TABLE = "stg_transactions"


def staging_rows(spark: SparkSession, source_dir: str, lang: str = "en",
                 raw: DataFrame | None = None) -> DataFrame:
    """Staging rows over the stored raw table (or ``raw``), built in one map-only pass."""
    if raw is None:
        raw = read_table(spark, source_dir, "raw_transactions")
    codes = read_table(spark, source_dir, "mcc_codes")
    rules = valid_rules(read_table(spark, source_dir, "mcc_rules"))
    return enrich_transactions(raw, dictionary_for(codes, lang), rules)


def current_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table with the reviewers' decisions in force applied."""
    decisions = read_table(spark, source_dir, "review_decisions")
    return apply_decisions(staging_rows(spark, source_dir), effective_decisions(decisions))


def pending_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the current staging table that still wait for review."""
    return awaiting_review(staging_rows(spark, source_dir),
                           read_table(spark, source_dir, "review_decisions"))


def create_staging(raw: DataFrame, warehouse: Warehouse, lang: str = "en") -> int:
    """Write staging from all raw rows when the table does not exist yet.

    The dimensions are read as the last refresh stored them.  Returns the
    rows written, or 0 when staging already exists and was left alone.  What a
    crashed first write left behind is replaced.
    """
    if warehouse.complete(STAGING_TABLE):
        return 0
    staged = enrich_transactions(raw, stored_dictionary(warehouse, lang), stored_rules(warehouse))
    return warehouse.write(staged, STAGING_TABLE)


def append_staging(raw: DataFrame, warehouse: Warehouse, lang: str = "en") -> int:
    """Append staging rows for raw rows above each account's high-water mark.

    Creates staging from all rows when it is missing.  Earlier staging rows,
    and any edits to them, are never rewritten.
    """
    if not warehouse.complete(STAGING_TABLE):
        return create_staging(raw, warehouse, lang)
    marks = staging_high_water(warehouse.read(STAGING_TABLE))
    fresh = newer_than_staged(raw, marks)
    staged = enrich_transactions(fresh, stored_dictionary(warehouse, lang), stored_rules(warehouse))
    return warehouse.write(staged, STAGING_TABLE, mode="append")


def refreshed_warehouse(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, job)
    refresh_dimensions(read_table(spark, source_dir, "mcc_codes"),
                       read_table(spark, source_dir, "mcc_rules"), warehouse)
    return warehouse


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: categorise every raw transaction into a new staging table.

    Refreshes the dimensions, writes staging from all raw rows against them
    and returns the table as stored.
    """
    warehouse = refreshed_warehouse(spark, source_dir, "staging-build")
    create_staging(read_table(spark, source_dir, "raw_transactions"), warehouse)
    return warehouse.read(STAGING_TABLE)


def staging_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far staging reaches and how many rows it holds, without reading any of them."""
    warehouse = refreshed_warehouse(spark, source_dir, "staging-progress")
    create_staging(read_table(spark, source_dir, "raw_transactions"), warehouse)
    return staged_until(spark, warehouse.path(STAGING_TABLE))


def staging_build_uk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging with the Ukrainian code descriptions, for Ukrainian-speaking reviewers."""
    return staging_rows(spark, source_dir, lang="uk")


# Cut-off of the first load in the incremental example: 2024-07-01 00:00 UTC.
INCREMENTAL_SPLIT = 1719792000


def staging_incremental(spark: SparkSession, source_dir: str,
                        split: int = INCREMENTAL_SPLIT) -> DataFrame:
    """Stage rows before ``split``, then append only rows above each account's mark.

    Returns the appended rows.  With unchanged dimensions the two loads
    together equal one full build.
    """
    warehouse = refreshed_warehouse(spark, source_dir, "staging-incremental")
    raw = read_table(spark, source_dir, "raw_transactions")
    create_staging(raw.where(F.col("time") < split), warehouse)
    before = warehouse.read(STAGING_TABLE)
    marks = staging_high_water(before)
    fresh = newer_than_staged(raw, marks)
    staged = enrich_transactions(fresh, stored_dictionary(warehouse), stored_rules(warehouse))
    warehouse.write(staged, "appended")
    warehouse.write(warehouse.read("appended"), STAGING_TABLE, mode="append")
    return warehouse.read("appended")


def _month_bounds(month: str) -> tuple[int, int]:
    """Epoch seconds of the first instant of a 'yyyy-MM' UTC month and of the next."""
    year, mon = (int(x) for x in month.split("-"))
    start = datetime(year, mon, 1, tzinfo=timezone.utc)
    end = datetime(year + mon // 12, mon % 12 + 1, 1, tzinfo=timezone.utc)
    return int(start.timestamp()), int(end.timestamp())


def staging_backfill(raw: DataFrame, warehouse: Warehouse, lang: str = "en") -> list[tuple[str, int]]:
    """Stage raw month by month (UTC calendar month of ``time``), oldest first.

    Each month is one incremental load against the high-water marks left by
    the months before it.  The marks live in a small per-account table that
    each load extends, so no load re-reads the growing staging table.  The
    month list comes from one aggregate and holds one entry per calendar
    month.  Returns (month, rows appended) per month.
    """
    month = format_month(utc_timestamp_ntz("time"))
    months = [r.month for r in raw.select(month.alias("month")).distinct()
              .orderBy("month").collect() if r.month is not None]
    dictionary = stored_dictionary(warehouse, lang)
    rules = stored_rules(warehouse)
    checked = dimensions_checked(dictionary, rules)
    report = []
    marks = None
    for i, m in enumerate(months):
        start, end = _month_bounds(m)
        # A range on the stored column reaches the scan as a pushed filter.
        batch = raw.where((F.col("time") >= start) & (F.col("time") < end))
        fresh = batch if marks is None else newer_than_staged(batch, marks)
        appended = warehouse.write(enrich_transactions(fresh, dictionary, rules, checked),
                                   f"{STAGING_TABLE}/month={m}")
        report.append((m, appended))
        batch_marks = staging_high_water(warehouse.read(f"{STAGING_TABLE}/month={m}"))
        merged = batch_marks if marks is None else marks.unionByName(batch_marks)
        warehouse.write(merged.groupBy("account_id").agg(F.max("high_water").alias("high_water")),
                        f"marks/step={i:05d}")
        marks = warehouse.read(f"marks/step={i:05d}")
    return report


def staging_backfill_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build staging from empty with one incremental load per month of raw data."""
    warehouse = refreshed_warehouse(spark, source_dir, "staging-backfill")
    report = staging_backfill(read_table(spark, source_dir, "raw_transactions"), warehouse)
    return spark.createDataFrame(report, "month string, appended bigint")


def restore_staging(raw: DataFrame, deliveries: list[tuple[int, DataFrame]], warehouse: Warehouse) -> int:
    """Write staging as it was built over time: each row under the rules of its own time.

    ``deliveries`` has (moment, rule cells); each delivery holds from its moment until the
    next one's and replaces earlier ones whole.  The earliest also covers all time before it.
    """
    ordered = sorted(deliveries, key=lambda d: d[0])
    rules = reduce(DataFrame.unionByName, [valid_rules(cells).withColumn("delivery", F.lit(number))
                                           for number, (_, cells) in enumerate(ordered)])
    warehouse.write(rules, "rule_deliveries")
    dated = with_delivery(raw, [moment for moment, _ in ordered[1:]])
    return warehouse.write(enrich_transactions(dated, stored_dictionary(warehouse),
                                               warehouse.read("rule_deliveries")), STAGING_TABLE)


def staging_as_of_rules(spark: SparkSession, source_dir: str,
                        next_rules_from: int = INCREMENTAL_SPLIT) -> DataFrame:
    """Rebuild lost staging with the rules in force at each transaction's own time."""
    warehouse = refreshed_warehouse(spark, source_dir, "staging-as-of-rules")
    restore_staging(read_table(spark, source_dir, "raw_transactions"),
                    [(0, read_table(spark, source_dir, "mcc_rules")),
                     (next_rules_from, read_table(spark, source_dir, "mcc_rules_next"))], warehouse)
    return warehouse.read(STAGING_TABLE)


EXPORT_SCHEMA_MONTH = "month"


def export_by_month(current: DataFrame, warehouse: Warehouse, name: str) -> None:
    """Write staging to ``name`` in the job's warehouse, one folder partition per month.

    A rerun replaces the export's content; the folder belongs to the warehouse
    the job writes to, never to a caller-supplied path.
    """
    warehouse.write(current.withColumn(EXPORT_SCHEMA_MONTH, format_month("ts")), name,
                    partition_by=[EXPORT_SCHEMA_MONTH])


def staging_export_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the current staging table by month and read the folder back."""
    warehouse = Warehouse.fresh(spark, "staging-export")
    export_by_month(current_staging(spark, source_dir), warehouse, "staging_by_month")
    schema = T.StructType(STAGING.fields + [T.StructField(EXPORT_SCHEMA_MONTH, T.StringType())])
    return spark.read.schema(schema).parquet(warehouse.path("staging_by_month"))


def regrouped_rules(category, marker, mcc):
    """The rule rewrite previewed by :func:`rules_change_impact`.

    'Groceries' becomes 'Food', and codes below 1000 that skipped review
    become reviewed.
    """
    new_category = F.when(category == "Groceries", F.lit("Food")).otherwise(category)
    new_marker = F.when((marker == F.lit(False)) & (mcc < 1000), F.lit(True)).otherwise(marker)
    return new_category, new_marker


def rules_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: staged transactions a rewritten rule set would recategorise."""
    codes = read_table(spark, source_dir, "mcc_codes")
    rules = valid_rules(read_table(spark, source_dir, "mcc_rules"))
    return rule_change_impact(read_table(spark, source_dir, "raw_transactions"),
                              dictionary_for(codes, "en"), rules, regrouped_rules)
