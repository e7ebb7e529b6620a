"""Merchant category code dictionaries and category rules.

The dictionaries arrive as nested JSON objects in two languages; the rules as
the cells of a semicolon-separated file.  Both are small, fixed-size tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.schemas import DICTIONARY_ITEM, RULE_CELLS

# Language tags of the two dictionaries and the table each one is stored as.
DICTIONARY_TABLES = {"en": "mcc_en", "uk": "mcc_ua"}


def read_dictionary_json(spark: SparkSession, path: str, lang: str) -> DataFrame:
    """Read a dictionary file (a JSON array of nested objects) for one language."""
    return (spark.read.schema(DICTIONARY_ITEM).option("multiLine", "true").json(path)
            .withColumn("lang", F.lit(lang)))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the rule file as text cells; an empty cell reads as an empty string."""
    return (spark.read.schema(RULE_CELLS)
            .option("sep", ";").option("header", "true").option("escape", '"')
            .option("nullValue", None).option("emptyValue", "").option("multiLine", "true")
            .csv(path))


def write_rules_csv(cells: DataFrame, path: str) -> None:
    """Write rule cells as one file that :func:`read_rules_csv` reads back unchanged.

    A rules file holds a few rows per four-digit code, so one task writes it.
    """
    (cells.select(*RULE_CELLS.fieldNames()).coalesce(1).write.mode("overwrite")
     .option("sep", ";").option("header", "true").option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def flatten_dictionary(codes: DataFrame) -> DataFrame:
    """Nested dictionary rows to the flat columns; text is not altered."""
    return codes.select(
        "lang",
        "mcc",
        F.col("group.type").alias("group_type"),
        F.col("group.description").alias("group_description"),
        F.col("shortDescription").alias("short_description"),
        F.col("fullDescription").alias("full_description"),
    )


def dictionary_for(codes: DataFrame, lang: str) -> DataFrame:
    """The flat dictionary of one language ('en' or 'uk'), repeated codes kept."""
    return flatten_dictionary(codes.where(F.col("lang") == lang)).drop("lang")


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_rule_cells(cells: DataFrame) -> DataFrame:
    """Type the rule cells and mark the rows that do not parse.

    ``mcc`` is the trimmed text read as an integer when it is all digits;
    ``category`` and ``comment`` are NULL when empty and otherwise kept
    exactly; ``handle_marker`` accepts 'true', 'false' (any case, trimmed) or
    empty.  ``valid`` is false when the code or the marker did not parse.
    """
    mcc_text = _trimmed(F.col("mcc"))
    mcc = F.when(mcc_text.rlike("^[0-9]+$"), mcc_text.try_cast("bigint"))
    marker = F.lower(_trimmed(F.coalesce(F.col("handle_marker"), F.lit(""))))
    marker_ok = marker.isin("true", "false", "")
    return cells.select(
        F.col("mcc").alias("raw_mcc"),
        mcc.alias("mcc"),
        F.when(F.col("category") != "", F.col("category")).alias("category"),
        F.when(F.col("comment") != "", F.col("comment")).alias("comment"),
        F.when(marker == "true", F.lit(True)).when(marker == "false", F.lit(False))
        .alias("handle_marker"),
        (mcc.isNotNull() & marker_ok).alias("valid"),
    )


def valid_rules(cells: DataFrame) -> DataFrame:
    """The rules that parse, as (mcc, category, comment, handle_marker)."""
    return (parse_rule_cells(cells).where("valid")
            .select("mcc", "category", "comment", "handle_marker"))


def rejected_rules(cells: DataFrame) -> DataFrame:
    """Rule rows set aside because their code or marker does not parse."""
    parsed = parse_rule_cells(cells).where(~F.col("valid"))
    return parsed.select(
        "raw_mcc",
        F.when(F.col("mcc").isNull(), F.lit("bad code")).otherwise(F.lit("bad marker"))
        .alias("reason"))
