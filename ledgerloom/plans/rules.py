"""Jobs that maintain the category rules and bring staging in line with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import enrich_transactions
from ledgerloom.operators.review import apply_decisions, effective_decisions
from ledgerloom.operators.rule_changes import changed_codes, propose_rules, rows_of_codes
from ledgerloom.plans.dimensions import refresh_rules, stored_dictionary, stored_rules
from ledgerloom.plans.staging import pending_staging, refreshed_warehouse
from ledgerloom.schemas import STAGING
from ledgerloom.sources.dictionary import valid_rules, write_rules_csv
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.warehouse import Warehouse

PROPOSALS = "rule_proposals"
PROPOSALS_FILE = "rule_proposals_csv"
STAGING_BY_CODE = "stg_transactions_by_code"
RESTAGED = "restaged"


def store_proposals(proposals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store proposed rules as a table and as a rules file ready for the next refresh.

    The proposed rules skip review; their empty comment leaves staging's default.
    """
    warehouse.write(proposals, PROPOSALS)
    stored = warehouse.read(PROPOSALS)
    cells = stored.select(F.col("originalMcc").cast("string").alias("mcc"), "category",
                          F.lit("").alias("comment"), F.lit("False").alias("handle_marker"))
    write_rules_csv(cells, warehouse.path(PROPOSALS_FILE))
    return stored


def rule_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose one category rule per code from the reviewers' decisions.

    With a proposed rule in force, later transactions of its code need no review.
    """
    proposals = propose_rules(
        read_table(spark, source_dir, "raw_transactions"),
        read_table(spark, source_dir, "review_decisions"),
        valid_rules(read_table(spark, source_dir, "mcc_rules")),
        pending_staging(spark, source_dir))
    return store_proposals(proposals, Warehouse.fresh(spark, "rule-proposals"))


def write_by_code(staged: DataFrame, warehouse: Warehouse) -> None:
    """Write staging rows into one folder per code, replacing only the codes present.

    ``rebalance`` gives small codes one file each and splits large ones over tasks.
    """
    (staged.hint("rebalance", "mcc").write.mode("overwrite").partitionBy("mcc")
     .option("partitionOverwriteMode", "dynamic").parquet(warehouse.path(STAGING_BY_CODE)))


def staging_by_code(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(STAGING).parquet(warehouse.path(STAGING_BY_CODE)) \
        .select(*STAGING.fieldNames())


def restage_changed_rules(raw: DataFrame, decisions: DataFrame, rule_cells: DataFrame,
                          warehouse: Warehouse) -> DataFrame:
    """Take over a new rule delivery and re-stage only the codes whose rules changed.

    Returns the replacing rows.  The new rules are stored last, so a run that crashed
    finds the same changes again and repeats its work whole.
    """
    new_rules = valid_rules(rule_cells)
    affected = rows_of_codes(raw, changed_codes(stored_rules(warehouse), new_rules))
    staged = enrich_transactions(affected, stored_dictionary(warehouse), new_rules)
    current = apply_decisions(staged, effective_decisions(decisions))
    if warehouse.write(current, RESTAGED):
        write_by_code(warehouse.read(RESTAGED), warehouse)
    refresh_rules(rule_cells, warehouse)
    return warehouse.read(RESTAGED)


def staging_rebuild_after_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build reviewed staging under the old rules, then re-stage what the next rules change."""
    warehouse = refreshed_warehouse(spark, source_dir, "staging-rebuild")
    raw = read_table(spark, source_dir, "raw_transactions")
    decisions = read_table(spark, source_dir, "review_decisions")
    staged = enrich_transactions(raw, stored_dictionary(warehouse), stored_rules(warehouse))
    write_by_code(apply_decisions(staged, effective_decisions(decisions)), warehouse)
    return restage_changed_rules(raw, decisions, read_table(spark, source_dir, "mcc_rules_next"),
                                 warehouse)
