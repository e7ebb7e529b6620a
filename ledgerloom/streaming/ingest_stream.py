"""Loading statement pages continuously as they land.

Each micro-batch of landed pages runs the batch load (parse, quarantine,
append, advance cursors).  Raw is append-only.  A transaction is appended when it is
first seen, and again when a page that the batch load would prefer brings other values,
for example once it has settled.  The newest appended row of a transaction is therefore
the one that a single load of all pages would have chosen.

What decided a transaction is kept in a table of versions: the page it came from, whether
it was on time, and a digest of its values.  Batch outputs are written to folders named by
batch id, and a replayed batch is compared with all others, so a restart after any
failure rewrites the same rows.  Cursors move only after the raw append of their batch
has committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.cursors import current_cursors
from ledgerloom.operators.pages import match_pair, on_time_rows
from ledgerloom.operators.sizing import bounded_broadcast
from ledgerloom.plans.ingest import (
    FETCH_AS_OF, PAIR, ingest_pages, not_loaded, raw_and_cursors, with_item_columns,
)
from ledgerloom.sources.raw_table import BatchedTable
from ledgerloom.sources.tables import table_path
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.common import pace, run_until_caught_up, schema_of, table_stream

START_CURSORS = "start_cursors"
VERSIONS = "transaction_versions"


def start_cursors(log: BatchedTable, warehouse: Warehouse) -> DataFrame:
    """The cursors in force when the stream first started, kept across restarts."""
    if not warehouse.complete(START_CURSORS):
        warehouse.write(current_cursors(log.read()).select("account_id", "cursor"), START_CURSORS)
    return warehouse.read(START_CURSORS)


def versions_in_force(versions: DataFrame) -> DataFrame:
    """The preferred version of every transaction seen."""
    return versions.groupBy(*PAIR).agg(F.max_by(
        F.struct("seen", "on_time", "digest"), "seen").alias("v")).select(*PAIR, "v.*")


def preferred_changes(combined: DataFrame, start_raw: DataFrame, cursors: DataFrame,
                      versions: BatchedTable, batch_id: int, as_of: int) -> DataFrame:
    """Transactions to append: new ones, and those that a preferred page gives other values.

    Stores the version of every transaction that takes over, late ones included: a
    transaction that its preferred page dates before the cursor counts as not loaded.
    """
    values = [c for c in combined.columns if c not in (*PAIR, "seen")]
    rows = not_loaded(combined, start_raw).withColumn("digest", F.sha2(F.to_json(F.struct(*values)), 256))
    on_time = on_time_rows(rows, cursors, as_of).select(*PAIR).withColumn("_on_time", F.lit(True))
    rows = match_pair(rows, on_time, "left") \
        .withColumn("on_time", F.coalesce("_on_time", F.lit(False))).drop("_on_time")
    if versions.paths(batch_id):
        keys = bounded_broadcast(rows.select(*PAIR))
        known = versions_in_force(match_pair(versions.read(batch_id), keys, "left_semi")).select(
            *PAIR, F.struct("seen", "on_time", "digest").alias("_old"))
        rows = match_pair(rows, known, "left") \
            .where(F.col("_old").isNull() | (F.col("seen") > F.col("_old.seen")))
    else:
        rows = rows.withColumn("_old", F.lit(None).cast("struct<on_time:boolean,digest:string>"))
    changes = f"{VERSIONS}_found/batch-{batch_id:08d}"
    versions.warehouse.write(rows, changes)
    rows = versions.warehouse.read(changes)
    versions.append(rows.select(*PAIR, "seen", "on_time", "digest"), batch_id)
    stands = F.coalesce(F.col("_old.on_time") & (F.col("_old.digest") == F.col("digest")), F.lit(False))
    return rows.where(F.col("on_time") & ~stands).select(*PAIR, *values)


def run_ingest_stream(pages: DataFrame, raw: BatchedTable, log: BatchedTable,
                      warehouse: Warehouse, checkpoint: str, as_of: int = FETCH_AS_OF,
                      every: str | None = None) -> None:
    """Consume all landed pages available now, one load per micro-batch."""
    spark = pages.sparkSession
    cursors = start_cursors(log, warehouse)
    start_raw = spark.read.parquet(*raw.base_paths)
    versions = BatchedTable(spark, [], warehouse, VERSIONS)

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        ingest_pages(batch, raw, log, warehouse, int(batch_id), as_of, pick=lambda combined: preferred_changes(
            combined, start_raw, cursors, versions, int(batch_id), as_of))

    query = (pages.writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint)
             .trigger(**pace(every)).start())
    run_until_caught_up(query)


def appended_rows(spark: SparkSession, raw: BatchedTable) -> DataFrame:
    """Every transaction that the loads appended to raw, in its version in force."""
    if not raw.warehouse.folders(raw.name):
        return with_item_columns(None, spark)
    rows = raw.read_appended()
    columns = [c for c in rows.columns if c != "load"]
    newest = rows.groupBy(*PAIR).agg(
        F.max_by(F.struct(*[c for c in columns if c not in PAIR]), "load").alias("row")).select(*PAIR, "row.*")
    dropped = versions_in_force(BatchedTable(spark, [], raw.warehouse, VERSIONS).read()).where(~F.col("on_time"))
    return with_item_columns(match_pair(newest, dropped.select(*PAIR), "left_anti"), spark)


def statement_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed statement pages into raw; return every appended transaction."""
    warehouse = Warehouse.fresh(spark, "statement-ingest-stream")
    raw, log = raw_and_cursors(spark, source_dir, warehouse)
    pages_path = table_path(source_dir, "statement_pages")
    pages = table_stream(spark, source_dir, schema_of(spark, pages_path),
                         file_glob="statement_pages.parquet")
    run_ingest_stream(pages, raw, log, warehouse, warehouse.path("_checkpoints/ingest"))
    return appended_rows(spark, raw)
