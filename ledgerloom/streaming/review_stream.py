"""The review queue as an output stream.

Staging rows arrive as a stream; rows still waiting for review and without
any decision leave as notices through an append-only, checkpointed sink.
The decisions are a static table joined to each micro-batch (a stream-static
anti join), so no stream state grows with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.review import queue_notices
from ledgerloom.plans.staging import STAGING_TABLE, create_staging, refreshed_warehouse
from ledgerloom.schemas import STAGING
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.common import pace, run_until_caught_up, table_stream


def run_review_stream(staging_rows: DataFrame, decisions: DataFrame, sink: str,
                      checkpoint: str,
                      every: str | None = None) -> None:
    """Append the notices of every pending, undecided staging row available now."""
    notices = queue_notices(staging_rows, decisions)
    query = (notices.writeStream.format("parquet").outputMode("append")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(**pace(every)).start())
    run_until_caught_up(query)


def review_queue_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build staging, stream it through the review queue and read the notices back."""
    warehouse = refreshed_warehouse(spark, source_dir, "review-queue-stream")
    create_staging(read_table(spark, source_dir, "raw_transactions"), warehouse)
    rows = table_stream(spark, warehouse.path(STAGING_TABLE), STAGING)
    sink = warehouse.path("review_queue")
    run_review_stream(rows, read_table(spark, source_dir, "review_decisions"), sink,
                      warehouse.path("_checkpoints/review_queue"))
    return spark.read.parquet(sink)
