"""Applying generic edit requests to staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.updates import apply_requests, matched_counts, request_report
from ledgerloom.operators.sizing import spread
from ledgerloom.plans.staging import staging_rows
from ledgerloom.sources.file_table import FileTable
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


def run_update_requests(spark: SparkSession, source_dir: str, warehouse: Warehouse):
    """Edit staging by every request; write the edited table, the report and rejects."""
    requests = read_table(spark, source_dir, "update_requests")
    warehouse.write(apply_requests(staging_rows(spark, source_dir), requests), "applied")
    applied = warehouse.read("applied")
    warehouse.write(applied.drop("_hits"), "stg_transactions_edited")
    report = request_report(requests, matched_counts(applied))
    warehouse.write(report, "update_request_report")
    warehouse.write(warehouse.read("update_request_report").where(~F.col("accepted"))
                    .select("request_id", "reason"), "update_request_rejected")
    return warehouse.read("stg_transactions_edited"), warehouse.read("update_request_report")


def update_requests_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging after all valid edit requests, written to a new location."""
    edited, _ = run_update_requests(spark, source_dir, Warehouse.fresh(spark, "update-requests"))
    return edited


def update_request_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per edit request: applied or rejected (and why), and rows changed.

    Counts the rows each request matched while applying all of them, without
    storing the edited table.
    """
    requests = read_table(spark, source_dir, "update_requests")
    applied = apply_requests(staging_rows(spark, source_dir), requests)
    return request_report(requests, matched_counts(applied))


def edit_files(table: FileTable, requests: DataFrame) -> int:
    """Apply edit requests by rewriting only the files that hold matching rows.

    A first pass finds those files without writing anything; only they are then read whole,
    edited and replaced.  Returns how many there were.
    """
    located = table.read().select("*", F.col("_metadata.file_path").alias("file"))
    hit = apply_requests(located, requests, keep=["file"]).where(F.size("_hits") > 0)
    files = [r.file for r in hit.select("file").distinct().collect()]
    if files:
        table.replace(files, apply_requests(table.read(files), requests).drop("_hits"))
    return len(files)


def update_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging after all valid edit requests, with files that no request touches left as they are."""
    table = FileTable(Warehouse.fresh(spark, "update-files"), "stg_transactions")
    # Staged where it is read; only a table stored as a few large pieces is dealt into more files.
    table.create(staging_rows(spark, source_dir, raw=spread(read_table(spark, source_dir, "raw_transactions"))))
    edit_files(table, read_table(spark, source_dir, "update_requests"))
    return table.read()
