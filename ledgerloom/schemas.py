"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields a statement item carries, in the order the raw table stores them.
# Items may omit any of them; a load keeps further, unknown fields as text.
STATEMENT_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("mcc", T.LongType()),
    T.StructField("originalMcc", T.LongType()),
    T.StructField("hold", T.BooleanType()),
    T.StructField("amount", T.LongType()),
    T.StructField("operationAmount", T.LongType()),
    T.StructField("currencyCode", T.IntegerType()),
    T.StructField("commissionRate", T.LongType()),
    T.StructField("cashbackAmount", T.LongType()),
    T.StructField("balance", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("receiptId", T.StringType()),
    T.StructField("counterName", T.StringType()),
    T.StructField("counterIban", T.StringType()),
])

ITEM_FIELDS = [f.name for f in STATEMENT_ITEM.fields]

# Raw columns as stored before counterIban appeared in the feed.
RAW_COLUMNS = ["account_id"] + ITEM_FIELDS[:-1]

STAGING = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("trn_id", T.StringType()),
    T.StructField("trn_unix", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("bank_description", T.StringType()),
    T.StructField("mcc", T.LongType()),
    T.StructField("mcc_group_description", T.StringType()),
    T.StructField("mcc_short_description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("handle_marker", T.BooleanType()),
    T.StructField("amount", T.DecimalType(19, 2)),
    T.StructField("cashback_amount", T.DecimalType(19, 2)),
    T.StructField("rest_balance", T.DecimalType(19, 2)),
])

STAGING_COLUMNS = [f.name for f in STAGING.fields]

# The five flat columns of a code dictionary.
DICTIONARY_COLUMNS = ["mcc", "group_type", "group_description",
                      "short_description", "full_description"]

# The nested dictionary file: a JSON array of these objects.
DICTIONARY_ITEM = T.StructType([
    T.StructField("mcc", T.StringType()),
    T.StructField("group", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
    ])),
    T.StructField("shortDescription", T.StringType()),
    T.StructField("fullDescription", T.StringType()),
])

# The rule file: semicolon-separated cells, all read as text.
RULE_CELLS = T.StructType([
    T.StructField("mcc", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("handle_marker", T.StringType()),
])

RULES = T.StructType([
    T.StructField("mcc", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("handle_marker", T.BooleanType()),
])
