"""Loading landed statement pages into the raw table.

A load parses page bodies with a declared schema (keeping unknown fields as
text), quarantines pages that are not JSON arrays, keeps each account's
transaction once, drops rows older than the account's stored cursor and rows
already in raw, appends the rest as a new raw batch and then stores the
advanced cursors.  Replaying the same pages appends nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.cursors import (
    advance_cursors, current_cursors, cursor_lag, cursors_of_accounts, initial_cursors,
    request_ranges,
)
from ledgerloom.operators.pages import (
    combine_items, late_rows, match_pair, on_time_rows, page_chains,
)
from ledgerloom.operators.sizing import bounded_broadcast, spread
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.schemas import ITEM_FIELDS
from ledgerloom.sources.raw_table import BatchedTable
from ledgerloom.sources.statements import (
    extra_item_fields, field_profile, item_schema, quarantined_pages, refetch_list, statement_items,
)
from ledgerloom.sources.tables import read_table, table_path

# The moment of the last statement fetch: 2025-01-01 00:00 UTC.
FETCH_AS_OF = 1735689600

PAIR = ["account_id", "id"]


@dataclass
class IngestResult:
    """What one load did: the appended rows, the stored cursors and row counts."""

    appended: DataFrame | None
    cursors: DataFrame | None
    written: dict[str, int] = field(default_factory=dict)


def combined_transactions(pages: DataFrame, extra: list[str] = (),
                          seen: str | None = None) -> DataFrame:
    """Items of all valid pages, each account's transaction once.

    ``seen`` names a further column that orders versions of a transaction by preference.
    """
    pages = spread(pages)
    schema = item_schema(list(extra))
    items = statement_items(pages, schema, keep=("page_id", "account_id", "fetched_at"))
    return combine_items(items, ["account_id"] + [f.name for f in schema.fields], seen)


def not_loaded(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """The rows whose (account_id, id) raw does not hold yet.

    The load's keys are usually few next to raw: when their count is within
    the broadcast bound they are shipped to the raw scan, which then streams
    without a shuffle; otherwise both sides shuffle on the pair.  Items without
    an id count as one transaction per account, so a replay adds none of them.
    """
    keys = bounded_broadcast(rows.select(*PAIR).dropDuplicates())
    loaded = match_pair(raw.select(*PAIR), keys, "left_semi").dropDuplicates()
    return match_pair(rows, loaded, "left_anti")


def new_transactions(combined: DataFrame, raw: DataFrame, stored: DataFrame,
                     as_of: int) -> DataFrame:
    """On-time transactions that raw does not hold yet."""
    return not_loaded(on_time_rows(combined, stored, as_of), raw)


def ingest_pages(pages: DataFrame, raw: BatchedTable, cursor_log: BatchedTable,
                 warehouse: Warehouse, batch_id: int, as_of: int = FETCH_AS_OF,
                 pick: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Load one batch of landed pages.

    ``pick`` chooses the rows to append from the batch's transactions, which then have a
    column ``seen`` that orders versions by preference.  Without it, on-time transactions
    that raw lacks are appended, late being what lies before the cursors in ``cursor_log``.
    Cursors are written only after the raw append has committed, so a failed load leaves
    them untouched and can be replayed.
    """
    written: dict[str, int] = {}
    pages = spread(pages).persist()
    written["page_quarantine"] = warehouse.write(
        quarantined_pages(pages), f"page_quarantine/batch-{batch_id:08d}")
    extra = extra_item_fields(pages)
    # Parsed once and stored, then used by the load-size check and the new-row filter.
    parsed = f"parsed_transactions/batch-{batch_id:08d}"
    warehouse.write(combined_transactions(pages, extra, seen="seen" if pick else None), parsed)
    combined = warehouse.read(parsed)
    if pick:
        fresh = pick(combined).persist()
    else:
        stored = current_cursors(cursor_log.read(exclude_batch=batch_id)).select("account_id", "cursor")
        fresh = new_transactions(combined, raw.read(exclude_batch=batch_id), stored, as_of).persist()
    try:
        if fresh.isEmpty():
            return IngestResult(None, None, written | {"raw_transactions": 0, "ingest_cursors": 0})
        written["raw_transactions"] = raw.append(fresh, batch_id)
    finally:
        fresh.unpersist()
        pages.unpersist()
    appended = raw.spark.read.parquet(raw.batch_path(batch_id))
    old = current_cursors(cursor_log.read(exclude_batch=batch_id)).select("account_id", "cursor")
    moved = advance_cursors(old, appended).where("changed").select(
        "account_id", "cursor", F.current_timestamp().alias("set_at"))
    written["ingest_cursors"] = cursor_log.append(moved, batch_id)
    return IngestResult(appended, raw.spark.read.parquet(cursor_log.batch_path(batch_id)), written)


def raw_and_cursors(spark: SparkSession, source_dir: str, warehouse: Warehouse):
    """The stored raw table and cursor log, extended by batches in ``warehouse``."""
    raw = BatchedTable(spark, [table_path(source_dir, "raw_transactions")], warehouse,
                       "raw_transactions")
    log = BatchedTable(spark, [table_path(source_dir, "ingest_cursors")], warehouse,
                       "ingest_cursors")
    return raw, log


def _ingest_once(spark: SparkSession, source_dir: str, job: str):
    warehouse = Warehouse.fresh(spark, job)
    raw, log = raw_and_cursors(spark, source_dir, warehouse)
    result = ingest_pages(read_table(spark, source_dir, "statement_pages"), raw, log, warehouse, 0)
    return warehouse, raw, log, result


def with_item_columns(df: DataFrame | None, spark: SparkSession) -> DataFrame:
    columns = ["account_id"] + ITEM_FIELDS
    if df is None:
        schema = T.StructType([T.StructField("account_id", T.StringType()),
                               *item_schema().fields])
        return spark.createDataFrame([], schema)
    extra = [c for c in df.columns if c not in columns]
    return df.select(*columns, *extra)


def statement_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all landed pages into a copy-free extension of raw; return the appended rows."""
    _, _, _, result = _ingest_once(spark, source_dir, "statement-ingest")
    return with_item_columns(result.appended, spark)


def schema_evolving_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw table after a load that brought a field raw lacked (read back whole)."""
    _, raw, _, _ = _ingest_once(spark, source_dir, "schema-evolving-append")
    return raw.read()


def next_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's cursor after loading the landed pages; never moves backwards."""
    _, _, _, result = _ingest_once(spark, source_dir, "next-cursor")
    old = current_cursors(read_table(spark, source_dir, "ingest_cursors")) \
        .select("account_id", "cursor")
    appended = result.appended
    if appended is None:
        appended = spark.createDataFrame([], "account_id string, time bigint")
    return advance_cursors(old, appended)


def statement_json_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per object of every valid page body, every declared field typed."""
    items = statement_items(spread(read_table(spark, source_dir, "statement_pages")))
    return items.drop("item_pos")


def statement_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields of the landed items, with their types, first appearance and whether raw has them."""
    return field_profile(spread(read_table(spark, source_dir, "statement_pages")),
                         read_table(spark, source_dir, "raw_transactions").columns)


def page_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages that cannot be loaded, with the reason and whether a retry succeeded."""
    return quarantined_pages(read_table(spark, source_dir, "statement_pages"))


def refetch_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement requests to issue again: failed pages that no later page answered."""
    return refetch_list(read_table(spark, source_dir, "statement_pages"))


def combine_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All valid pages' transactions, each account's transaction once."""
    return combined_transactions(read_table(spark, source_dir, "statement_pages"))


def drop_late_rows(spark: SparkSession, source_dir: str, as_of: int = FETCH_AS_OF) -> DataFrame:
    """Page transactions a load drops as older than the stored cursor."""
    combined = combined_transactions(read_table(spark, source_dir, "statement_pages"))
    stored = current_cursors(read_table(spark, source_dir, "ingest_cursors")) \
        .select("account_id", "cursor")
    return late_rows(combined, stored, as_of)


def current_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cursor in force per account."""
    return current_cursors(read_table(spark, source_dir, "ingest_cursors"))


def initial_cursor(spark: SparkSession, source_dir: str, as_of: int = FETCH_AS_OF) -> DataFrame:
    """Cursors with never-set ones replaced by midnight UTC on day 1 of the fetch month."""
    return initial_cursors(current_cursors(read_table(spark, source_dir, "ingest_cursors")), as_of)


def statement_windows(spark: SparkSession, source_dir: str, as_of: int = FETCH_AS_OF) -> DataFrame:
    """30-day request ranges from each account's cursor to the fetch moment."""
    cursors = cursors_of_accounts(read_table(spark, source_dir, "ingest_cursors"),
                                  read_table(spark, source_dir, "raw_transactions"))
    return request_ranges(cursors, as_of)


def cursor_lag_report(spark: SparkSession, source_dir: str, as_of: int = FETCH_AS_OF) -> DataFrame:
    """Per account: stored cursor, last loaded time and whether the cursor lags."""
    return cursor_lag(read_table(spark, source_dir, "ingest_cursors"),
                      read_table(spark, source_dir, "raw_transactions"), as_of)


def page_chain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every request range was read page by page to its end."""
    return page_chains(read_table(spark, source_dir, "statement_pages"))
