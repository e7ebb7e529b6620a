"""Refreshing the code dictionaries and the category rules.

The dictionaries and the rules are replaced whole, each with its own schema,
and the job reports the rows written to each table.  Rule rows whose code or
review marker does not parse are set aside in a quarantine table instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import DICTIONARY_COLUMNS
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.sources.dictionary import (
    DICTIONARY_TABLES, dictionary_for, flatten_dictionary, parse_rule_cells,
    read_dictionary_json, read_rules_csv, rejected_rules, valid_rules,
)
from ledgerloom.sources.tables import read_table

RULES_TABLE = "mcc_handling"
RULES_QUARANTINE = "mcc_handling_rejected"


def refresh_dimensions(codes: DataFrame, rule_cells: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Replace the two dictionaries and the rules; return rows written per table."""
    written = {}
    for lang, table in DICTIONARY_TABLES.items():
        written[table] = warehouse.write(dictionary_for(codes, lang), table)
    written[RULES_TABLE] = refresh_rules(rule_cells, warehouse)
    return written


def refresh_rules(rule_cells: DataFrame, warehouse: Warehouse) -> int:
    """Replace the stored rules, setting aside rows that do not parse; return rules written."""
    warehouse.write(rejected_rules(rule_cells), RULES_QUARANTINE)
    return warehouse.write(valid_rules(rule_cells), RULES_TABLE)


def load_dictionary_files(spark: SparkSession, dictionaries: dict[str, str], rules: str,
                          warehouse: Warehouse) -> dict[str, int]:
    """Refresh the dictionaries and rules from files as delivered; return rows written per table.

    ``dictionaries`` maps a language to its JSON file, ``rules`` is the semicolon-separated file.
    """
    codes = reduce(DataFrame.unionByName, [read_dictionary_json(spark, path, lang)
                                           for lang, path in dictionaries.items()])
    return refresh_dimensions(codes, read_rules_csv(spark, rules), warehouse)


def stored_dimensions(warehouse: Warehouse) -> DataFrame:
    """All rows of the stored dictionaries and rules, with the table each one is in."""
    tables = [warehouse.read(t).withColumn("table_name", F.lit(t)) for t in DICTIONARY_TABLES.values()]
    rules = stored_rules(warehouse).withColumn("mcc", F.col("mcc").cast("string"))
    tables.append(rules.withColumn("table_name", F.lit(RULES_TABLE)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return rows.select("table_name", *DICTIONARY_COLUMNS, "category", "comment", "handle_marker")


def stored_dictionary(warehouse: Warehouse, lang: str = "en") -> DataFrame:
    return warehouse.read(DICTIONARY_TABLES[lang])


def stored_rules(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RULES_TABLE)


def dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload both dictionaries and the rules into a fresh warehouse; report counts."""
    warehouse = Warehouse.fresh(spark, "dimension-refresh")
    written = refresh_dimensions(read_table(spark, source_dir, "mcc_codes"),
                                 read_table(spark, source_dir, "mcc_rules"), warehouse)
    return spark.createDataFrame(sorted(written.items()), "table_name string, rows bigint")


def mcc_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the nested two-language dictionary to its five flat columns per row."""
    return flatten_dictionary(read_table(spark, source_dir, "mcc_codes"))


def rules_csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type every rule row and mark the rows that do not parse."""
    return parse_rule_cells(read_table(spark, source_dir, "mcc_rules"))
