"""Landed statement pages: one row per request page, with the response text.

A valid body is a JSON array of transaction objects.  Error objects and text
cut off mid-way cannot be loaded and are quarantined so they can be fetched
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import ITEM_FIELDS, STATEMENT_ITEM

PAGE_KEYS = ["page_id", "account_id", "fetched_at"]
PAGE_COLUMNS = [*PAGE_KEYS, "fetch_id", "range_from", "range_to", "page_no", "body", "item_pos", "batch"]


def is_valid_body(body) -> F.Column:
    """True when the text parses as a JSON array ('[]' included)."""
    return F.json_array_length(body).isNotNull()


def item_schema(extra_fields: list[str] = ()) -> T.StructType:
    """The declared item fields, plus further fields kept as text.

    A further field whose name is taken, ignoring case, by a declared field or by a
    column of the pages is stored as ``item_<name>``; its metadata keep the name it has
    in the items.
    """
    fields = list(STATEMENT_ITEM.fields)
    taken = {name.lower() for name in [*ITEM_FIELDS, *PAGE_COLUMNS]}
    for name in sorted(set(extra_fields) - set(ITEM_FIELDS)):
        column = name
        while column.lower() in taken:
            column = f"item_{column}"
        taken.add(column.lower())
        fields.append(T.StructField(column, T.StringType(), metadata={"item_field": name}))
    return T.StructType(fields)


def _objects(body) -> F.Column:
    """The JSON text of each array element; elements that are no objects are NULL."""
    return F.transform(F.from_json(body, "array<string>"),
                       lambda item: F.when(F.ltrim(item).startswith("{"), item))


def extra_item_fields(pages: DataFrame) -> list[str]:
    """Field names that items carry beyond the declared ones, sorted.

    Only the distinct names reach the driver, a set bounded by the width of
    the feed, never by the number of items.
    """
    valid = pages.where(is_valid_body(F.col("body")))
    keys = valid.select(F.explode(_objects("body")).alias("o")) \
        .select(F.explode(F.json_object_keys("o")).alias("k")).distinct()
    known = set(ITEM_FIELDS)
    return sorted(r.k for r in keys.collect() if r.k not in known)


def statement_items(pages: DataFrame, schema: T.StructType = STATEMENT_ITEM,
                    keep: tuple[str, ...] = ("page_id", "account_id")) -> DataFrame:
    """One row per object of every valid page, with its position in the body.

    Absent fields and JSON nulls are NULL; text is kept exactly.  Nothing is
    de-duplicated here.  Array elements that are no objects are left out, and each
    object is parsed by itself, so one odd element costs no other.
    """
    valid = pages.where(is_valid_body(F.col("body")))
    declared = T.StructType([f for f in schema.fields if not f.metadata])
    further = [f for f in schema.fields if f.metadata]
    objects = valid.select(*keep, F.posexplode(_objects("body")).alias("item_pos", "_text")) \
        .where(F.col("_text").isNotNull())
    parsed = objects.withColumn("_item", F.from_json("_text", declared))
    if further:
        parsed = parsed.withColumn("_further", F.from_json("_text", "map<string,string>"))
    return parsed.select(
        *keep, "item_pos", *[F.col("_item")[f.name].alias(f.name) for f in declared.fields],
        *[F.col("_further")[f.metadata["item_field"]].alias(f.name) for f in further])


def field_profile(pages: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Every field that items carry at their top level, one row per type of its value.

    Items are read as VARIANT values, which keep any field and its type, so no list of
    fields is needed.  ``in_raw`` tells whether ``raw_columns`` has exactly that name.
    An item that repeats a field name cannot be read that way and is left out.
    """
    spark = pages.sparkSession
    items = pages.where(is_valid_body(F.col("body"))).select(
        "account_id", "fetched_at", F.explode(_objects("body")).alias("_text"))
    items = items.select("account_id", "fetched_at", F.try_parse_json("_text").alias("_item"))
    fields = items.lateralJoin(spark.tvf.variant_explode(F.col("_item").outer()))
    shape = F.lower(F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0))
    named = F.when(shape == "void", "null").when(
        shape.isin("string", "boolean", "array", "object"), shape).otherwise("number")
    return fields.groupBy(F.col("key").alias("field"), named.alias("type")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("account_id").alias("accounts"),
        F.min("fetched_at").alias("first_fetched_at")).withColumn("in_raw", F.col("field").isin(raw_columns))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array, with the reason and any retry.

    ``reason`` is 'error' for a JSON object carrying errorDescription, else
    'unparseable'.  ``retried`` tells whether a later page of the same fetch,
    range and page number holds a valid body.
    """
    bad = pages.where(~is_valid_body(F.col("body")))
    keys = F.json_object_keys(F.col("body"))
    is_error = F.coalesce(F.array_contains(keys, "errorDescription"), F.lit(False))
    flagged = bad.select(
        "page_id", "account_id", "fetch_id", "range_from", "page_no", "fetched_at",
        F.when(is_error, F.lit("error")).otherwise(F.lit("unparseable")).alias("reason"),
        F.when(is_error, F.get_json_object("body", "$.errorDescription")).alias("message"))
    good = pages.where(is_valid_body(F.col("body"))).groupBy("fetch_id", "range_from", "page_no") \
        .agg(F.max("fetched_at").alias("_latest_good"))
    joined = flagged.join(good, ["fetch_id", "range_from", "page_no"], "left")
    return joined.select(
        "page_id", "account_id", "fetch_id", "range_from", "page_no", "reason", "message",
        F.coalesce(F.col("_latest_good") > F.col("fetched_at"), F.lit(False)).alias("retried"))


def refetch_list(pages: DataFrame) -> DataFrame:
    """Requests to issue again: quarantined requests that no later valid page answered.

    One row per (fetch_id, range_from, page_no) whose quarantined pages were
    never followed by a valid one, with the request's bounds, how many
    answers failed and the reason of the latest failure.
    """
    bad = quarantined_pages(pages).where(~F.col("retried"))
    bounds = pages.select("page_id", "range_to", "fetched_at")
    rows = bad.join(bounds, "page_id")
    return rows.groupBy("fetch_id", "range_from", "page_no").agg(
        F.min("account_id").alias("account_id"),
        F.max_by("range_to", F.struct("fetched_at", "page_id")).alias("range_to"),
        F.count(F.lit(1)).alias("failures"),
        F.max_by("reason", F.struct("fetched_at", "page_id")).alias("last_reason"),
    ).select("account_id", "fetch_id", "range_from", "range_to", "page_no", "failures", "last_reason")
