"""Builders for small tables used by the tests."""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerloom.schemas import RULE_CELLS

RAW = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("description", T.StringType()),
    T.StructField("mcc", T.LongType()), T.StructField("originalMcc", T.LongType()),
    T.StructField("hold", T.BooleanType()), T.StructField("amount", T.LongType()),
    T.StructField("operationAmount", T.LongType()), T.StructField("currencyCode", T.IntegerType()),
    T.StructField("commissionRate", T.LongType()), T.StructField("cashbackAmount", T.LongType()),
    T.StructField("balance", T.LongType()), T.StructField("comment", T.StringType()),
    T.StructField("receiptId", T.StringType()), T.StructField("counterName", T.StringType()),
])

DICT = T.StructType([T.StructField(c, T.StringType()) for c in
                     ["mcc", "group_type", "group_description", "short_description", "full_description"]])

DECISIONS = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("trn_id", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("comment", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("decided_at", T.TimestampType()),
])


def raw_rows(spark, rows):
    """Rows given as dicts; missing fields are NULL."""
    names = RAW.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW)


def rule_cells(spark, rows):
    return spark.createDataFrame(rows, RULE_CELLS)


def dictionary(spark, rows):
    return spark.createDataFrame(rows, DICT)
