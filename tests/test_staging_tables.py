"""Creating and extending the stored staging table."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from ledgerloom.plans.dimensions import refresh_dimensions
from ledgerloom.plans.staging import STAGING_TABLE, append_staging, create_staging, staging_rows
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse


def test_create_then_append_equals_one_build(spark, sf001):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="staging-"))
    refresh_dimensions(read_table(spark, sf001, "mcc_codes"), read_table(spark, sf001, "mcc_rules"),
                       warehouse)
    raw = read_table(spark, sf001, "raw_transactions")
    first = create_staging(raw.where(F.col("time") < 1700000000), warehouse)
    assert create_staging(raw, warehouse) == 0
    second = append_staging(raw, warehouse)
    stored = Counter(map(tuple, warehouse.read(STAGING_TABLE).collect()))
    full = Counter(map(tuple, staging_rows(spark, sf001).collect()))
    assert stored == full
    assert first + second == sum(full.values())
    assert append_staging(raw, warehouse) == 0
