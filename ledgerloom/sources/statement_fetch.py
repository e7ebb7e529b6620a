"""Fetching statements from the bank as a Spark data source.

Each request range is read page by page.  A page with ``page_size`` or more items is
full: the next request repeats the range with its upper bound moved to the
time of the full page's last (oldest) item, so that boundary item arrives
twice and is de-duplicated later.  Every page is kept.  A request that fails
is tried again after ``delay`` seconds, up to ``tries`` attempts, and then
the fetch fails.  A full page whose last item does not move the bound ends its range,
since reading on would never end, and is marked as stalled.

Ranges are stored as files first, an account's ranges together in one file.  Each file is
one partition of the source, so an account's requests run one after another
(banks limit requests per account) while accounts run in parallel, and pages are passed on
one by one.  The function that talks to the bank is an argument; the library opens no
connection itself.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerloom.sources.warehouse import Warehouse

# Items per full page, and the retry policy of one request.
PAGE_SIZE = 500
TRIES = 2
RETRY_DELAY_SECONDS = 61.0

FORMAT = "bank_statement"
PAGE_SCHEMA = ("page_id bigint, fetch_id bigint, account_id string, range_from bigint, range_to bigint, "
               "page_no int, fetched_at timestamp, body string, stalled boolean")

Fetch = Callable[[str, int, int], list]


class FetchFailed(RuntimeError):
    """A request kept failing."""


@dataclass
class FetchPolicy:
    """How pages are asked for."""

    page_size: int = PAGE_SIZE
    tries: int = TRIES
    delay: float = RETRY_DELAY_SECONDS
    sleep: Callable[[float], None] = time.sleep


def _request(fetch: Fetch, account: str, lo: int, hi: int, policy: FetchPolicy) -> list:
    last_error: Exception | None = None
    for attempt in range(policy.tries):
        try:
            items = fetch(account, lo, hi)
            if isinstance(items, list):
                return items
            last_error = FetchFailed(f"response is not a list: {items!r:.200}")
        except Exception as error:
            last_error = error
        if attempt + 1 < policy.tries:
            policy.sleep(policy.delay)
    raise FetchFailed(f"{account} [{lo}, {hi}] failed after {policy.tries} tries") from last_error


def read_range(fetch: Fetch, account: str, lo: int, hi: int,
               policy: FetchPolicy = FetchPolicy()) -> Iterator[tuple]:
    """Yield (range_to, page_no, body, stalled) for every page of one range."""
    upper, page_no = hi, 0
    while True:
        items = _request(fetch, account, lo, upper, policy)
        full = len(items) >= policy.page_size
        last = items[-1].get("time") if full else None
        stalled = full and (last is None or last >= upper)
        yield upper, page_no, json.dumps(items, ensure_ascii=False), stalled
        if not full or stalled:
            return
        upper, page_no = last, page_no + 1


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if "://" in path:
        return pyarrow.fs.FileSystem.from_uri(path)
    return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")


class _RangeFile(InputPartition):
    def __init__(self, path: str, number: int):
        super().__init__(path)
        self.path, self.number = path, number


class _StatementReader(DataSourceReader):
    def __init__(self, fetch: Fetch, policy: FetchPolicy, options: dict):
        self.fetch, self.policy = fetch, policy
        self.path, self.first_page = options["path"], int(options.get("firstpage", "0"))

    def partitions(self) -> list[InputPartition]:
        fs, folder = _file_system(self.path)
        files = sorted(f.path for f in fs.get_file_info(pyarrow.fs.FileSelector(folder))
                       if f.path.endswith(".parquet"))
        return [_RangeFile(path, i) for i, path in enumerate(files)]

    def read(self, partition: _RangeFile) -> Iterator[tuple]:
        from datetime import datetime, timezone

        page_id = self.first_page + (partition.number << 24)
        account, fetch_id = None, page_id
        fs, _ = _file_system(self.path)
        for batch in pq.ParquetFile(fs.open_input_file(partition.path)).iter_batches():
            for row in batch.to_pylist():
                if row["account_id"] != account:
                    account, fetch_id = row["account_id"], page_id
                for upper, page_no, body, stalled in read_range(
                        self.fetch, account, row["range_from"], row["range_to"], self.policy):
                    yield (page_id, fetch_id, account, row["range_from"], upper, page_no,
                           datetime.now(timezone.utc), body, stalled)
                    page_id += 1


def statement_source(fetch: Fetch, policy: FetchPolicy = FetchPolicy()) -> type[DataSource]:
    """A data source of statement pages, answered by ``fetch``.

    Register it with ``spark.dataSource.register`` and load the folder of stored request
    ranges; option ``firstPage`` is the first ``page_id`` to give out.
    """

    class StatementSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return PAGE_SCHEMA

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return _StatementReader(fetch, policy, {k.lower(): v for k, v in self.options.items()})

    return StatementSource


def fetch_statements(ranges: DataFrame, fetch: Fetch, warehouse: Warehouse, run: int = 0,
                     policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Fetch every (account_id, range_from, range_to) range and land its pages.

    The pages of a run are stored as ``statement_pages/batch-<run>`` and returned from
    there.  Page ids differ between runs below 2^19.
    """
    spark = ranges.sparkSession
    name = f"request_ranges/batch-{run:08d}"
    parts = 2 * spark.sparkContext.defaultParallelism
    # Neighbouring accounts are asked for one after another, so that a bank that stores them
    # together reads them once.
    warehouse.write(ranges.select("account_id", "range_from", "range_to").repartitionByRange(parts, "account_id")
                    .sortWithinPartitions("account_id", "range_from"), name)
    spark.dataSource.register(statement_source(fetch, policy))
    pages = spark.read.format(FORMAT).option("firstPage", str(run << 44)).load(warehouse.path(name))
    landed = f"statement_pages/batch-{run:08d}"
    warehouse.write(pages, landed)
    return warehouse.read(landed)


def request_report(pages: DataFrame) -> DataFrame:
    """One row per request: its bounds, how many items came, the oldest one's time, and stalls."""
    times = F.from_json("body", T.ArrayType(T.StructType([T.StructField("time", T.LongType())])))
    return pages.select(
        "account_id", "range_from", "page_no", "range_to",
        F.json_array_length("body").cast("bigint").alias("items"),
        F.try_element_at(times, F.lit(-1)).getField("time").alias("oldest"), "stalled")
