"""Polling the bank: fetch what the cursors have not passed, load it, advance the cursors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.cursors import advance_cursors, current_cursors, request_ranges
from ledgerloom.plans.ingest import combined_transactions
from ledgerloom.sources.raw_table import BatchedTable
from ledgerloom.sources.statement_fetch import Fetch, FetchPolicy, fetch_statements
from ledgerloom.sources.statements import extra_item_fields
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.common import pace, run_until_caught_up

POLLS = "polls"


def poll_bank(number: int, moment: int, fetch: Fetch, raw: BatchedTable, log: BatchedTable,
              warehouse: Warehouse, policy: FetchPolicy = FetchPolicy()) -> None:
    """One poll at ``moment`` (epoch seconds) for every account in the cursor log.

    Pages land first, then their transactions are appended to raw, then the cursors move.
    The poll's report is stored last: a poll that was interrupted is repeated whole and
    replaces what it had written, one that has its report is left alone.
    """
    report = f"{POLLS}/batch-{number:08d}"
    if warehouse.complete(report):
        return
    old = current_cursors(log.read(exclude_batch=number)).select("account_id", "cursor")
    pages = fetch_statements(request_ranges(old, moment), fetch, warehouse, number, policy)
    raw.append(combined_transactions(pages, extra_item_fields(pages)), number)
    appended = warehouse.spark.read.parquet(raw.batch_path(number))
    moved = advance_cursors(old, appended).where("changed")
    log.append(moved.select("account_id", "cursor", F.timestamp_seconds(F.lit(moment)).alias("set_at")), number)
    asked = pages.groupBy("account_id").agg(F.count_distinct("range_from", "range_to").alias("requests"))
    loaded = appended.groupBy("account_id").agg(F.count(F.lit(1)).alias("loaded"))
    cursors = current_cursors(log.read()).select("account_id", "cursor")
    warehouse.write(
        cursors.join(asked, "account_id", "left").join(loaded, "account_id", "left").select(
            F.lit(moment).cast("bigint").alias("poll"), "account_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "loaded")], "cursor"),
        report)


def run_poll_stream(polls: DataFrame, fetch_at: Callable[[int], Fetch], raw: BatchedTable, log: BatchedTable,
                    warehouse: Warehouse, checkpoint: str, policy: FetchPolicy = FetchPolicy(),
                    every: str | None = None) -> DataFrame:
    """Poll the bank for every (number, moment) that the stream ``polls`` brings.

    ``fetch_at`` gives the function that answers requests at a moment.  Returns the reports
    of all polls so far.  A micro-batch holds the few polls due since the last one.
    """

    def poll(batch: DataFrame, batch_id: int) -> None:
        for due in batch.orderBy("number").collect():
            poll_bank(due["number"], due["moment"], fetch_at(due["moment"]), raw, log, warehouse, policy)

    run_until_caught_up(polls.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
                        .trigger(**pace(every)).start())
    return warehouse.spark.read.parquet(*warehouse.folders(POLLS))
