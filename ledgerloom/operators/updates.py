"""Generic edit requests against the staging table.

A request sets columns to values on every row where all of its column tests
hold.  Requests apply in (received_at, request_id) order, each against the
table as earlier requests left it.

Requests become one typed struct each, with a "test" and a "set" slot per
staging column.  Requests that test ``trn_id`` are routed to their rows with
an equi-join on it; requests without such a test reach every row through a
one-row broadcast holding a checked, bounded number of them, and beyond that
bound the requests run in consecutive order slices.  Each row then folds its
own requests in order with Spark's ``aggregate`` higher-order function, so
the edit is one map-side pass per slice, never one pass per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.sizing import proven_small
from ledgerloom.schemas import STAGING

# Spark type name per staging column, for converting request values.
COLUMN_TYPES = {f.name: f.dataType.simpleString() for f in STAGING.fields}

# Text accepted for boolean values (trimmed, any case).
TRUE_TEXT = ["true", "t", "yes", "y", "1"]
FALSE_TEXT = ["false", "f", "no", "n", "0"]

# Requests without a trn_id test that one pass attaches to every row.
MAX_UNROUTED_PER_PASS = 10_000

ROUTE_COLUMN = "trn_id"

# Named transactions whose hashes, eight bytes each, are shipped to every executor.
MAX_NAMED = 2_000_000


def _convert(value: Column, type_name: str) -> Column:
    """Request text to a value of ``type_name``; NULL when it does not convert."""
    trimmed = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    if type_name == "string":
        return value
    if type_name == "boolean":
        low = F.lower(trimmed)
        return F.when(low.isin(TRUE_TEXT), F.lit(True)).when(low.isin(FALSE_TEXT), F.lit(False))
    if type_name == "bigint":
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
    if type_name.startswith("decimal"):
        return F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), trimmed.try_cast(type_name))
    return trimmed.try_cast(type_name)


def _converts(name: Column, value: Column) -> Column:
    """Whether ``value`` converts to the type of column ``name`` (NULL converts)."""
    ok = F.lit(False)
    for c, t in COLUMN_TYPES.items():
        ok = F.when(name == c, _convert(value, t).isNotNull()).otherwise(ok)
    return value.isNull() | ok


def _verdicts(requests: DataFrame) -> DataFrame:
    """Requests with their rejection ``reason`` (NULL when accepted)."""
    entries = F.concat(F.coalesce("set_values", F.array()), F.coalesce("where_values", F.array()))
    known = list(COLUMN_TYPES)
    unknown = F.exists(entries, lambda e: ~e["name"].isin(known) | e["name"].isNull())
    bad = F.exists(entries, lambda e: ~_converts(e["name"], e["value"]))
    reason = (F.when(F.coalesce(F.size("set_values"), F.lit(0)) <= 0, F.lit("empty set"))
              .when(unknown, F.lit("unknown column"))
              .when(bad, F.lit("bad value")))
    return requests.withColumn("reason", reason)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: the rejection reason (NULL when accepted), tested in a fixed order."""
    return _verdicts(requests).select("request_id", "received_at", "reason")


def _named(column: str):
    return lambda e: e["name"] == column


def _converter(type_name: str):
    return lambda e: _convert(e["value"], type_name)


def typed_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests as one row each, with ``ord`` their application order.

    Per staging column ``c``: ``s_c`` (set it), ``v_c`` (the value, last
    entry wins), ``w_c`` (test it) and ``t_c`` (the value to test).  ``never``
    marks requests whose tests cannot hold (a NULL test value, or one column
    tested against two different values).  Everything is read from the
    request's own arrays, so this is a projection with no shuffle.
    """
    accepted = _verdicts(requests).where(F.col("reason").isNull())
    cols = [F.col("request_id"), F.col("received_at"),
            F.struct("received_at", "request_id").alias("ord")]
    never = F.lit(False)
    for c, t in COLUMN_TYPES.items():
        sets = F.filter("set_values", _named(c))
        tests = F.filter("where_values", _named(c))
        converted = F.transform(tests, _converter(t))
        cols += [
            (F.size(sets) > 0).alias(f"s_{c}"),
            _convert(F.try_element_at(sets, F.lit(-1))["value"], t).alias(f"v_{c}"),
            (F.size(tests) > 0).alias(f"w_{c}"),
            F.try_element_at(converted, F.lit(1)).alias(f"t_{c}"),
        ]
        never = never | F.exists(tests, lambda e: e["value"].isNull()) \
            | (F.size(F.array_distinct(converted)) > 1)
    return accepted.select(*cols, never.alias("never"))


def _request_struct() -> Column:
    fields = ["ord", "request_id"]
    for c in COLUMN_TYPES:
        fields += [f"s_{c}", f"v_{c}", f"w_{c}", f"t_{c}"]
    return F.struct(*[F.col(f) for f in fields])


def _fold(rows: DataFrame, cands: Column, keep: list[str]) -> DataFrame:
    """Apply each row's candidate requests in order; record which ones matched."""
    columns = list(COLUMN_TYPES)
    # The accumulator is typed with nullable fields: a request may set NULL
    # into a column that no staging row holds NULL in.
    acc_type = T.StructType([T.StructField(f.name, f.dataType, True) for f in STAGING.fields]
                            + [T.StructField("_hits", T.ArrayType(T.LongType()), True)])
    init = F.struct(*[F.col(c).alias(c) for c in columns],
                    F.array().cast(T.ArrayType(T.LongType())).alias("_hits")).cast(acc_type)

    def step(acc, r):
        holds = F.lit(True)
        for c in columns:
            holds = holds & (~r[f"w_{c}"] | F.coalesce(acc[c] == r[f"t_{c}"], F.lit(False)))
        return F.struct(
            *[F.when(holds & r[f"s_{c}"], r[f"v_{c}"]).otherwise(acc[c]).alias(c) for c in columns],
            F.when(holds, F.concat(acc["_hits"], F.array(r["request_id"])))
            .otherwise(acc["_hits"]).alias("_hits"))

    sorted_cands = F.array_sort(F.coalesce(cands, F.array()))
    folded = rows.withColumn("_r", F.aggregate(sorted_cands, init, step))
    carried = [F.col(c) for c in ("_prev_hits", *keep) if c in rows.columns]
    return folded.select(*[F.col(f"_r.{c}").alias(c) for c in columns], *carried,
                         F.col("_r._hits").alias("_hits"))


def _with_routed(rows: DataFrame, per_trn: DataFrame) -> DataFrame:
    """Rows with the requests that name their transaction.

    Requests name few of a table's transactions.  Hashes of those are shipped to the rows,
    so that only rows with such a hash are shuffled to meet their requests.
    """
    def matched(some: DataFrame) -> DataFrame:
        return some.join(per_trn, some[ROUTE_COLUMN] == per_trn["_route"], "left").drop("_route")

    named = per_trn.select(F.xxhash64("_route").alias("_hash")).distinct()
    if not proven_small(named, MAX_NAMED):
        return matched(rows)
    hashed = F.xxhash64(rows[ROUTE_COLUMN]) == F.col("_hash")
    others = rows.join(F.broadcast(named), hashed, "left_anti")
    return matched(rows.join(F.broadcast(named), hashed, "left_semi")).unionByName(
        others.withColumn("_routed", F.lit(None).cast(per_trn.schema["_routed"].dataType)))


def apply_requests(staging: DataFrame, requests: DataFrame,
                   max_unrouted: int = MAX_UNROUTED_PER_PASS, keep: list[str] = ()) -> DataFrame:
    """Apply the edit requests to staging, keeping each row's multiplicity.

    Returns the edited staging columns, further columns named in ``keep`` as they are, and
    ``_hits``, the ids of the
    requests whose tests all held on that row when they were applied.  The
    typed requests are a projection of the request table, one small row per
    request, cheap enough to recompute for routing, counting and each slice.
    """
    typed = typed_requests(requests).where(~F.col("never"))
    route_ok = F.col(f"w_{ROUTE_COLUMN}")
    sets_route = typed.where(F.col(f"s_{ROUTE_COLUMN}")).limit(1).count() > 0
    if sets_route:
        routed = typed.limit(0)
        unrouted = typed
    else:
        routed = typed.where(route_ok)
        unrouted = typed.where(~route_ok)
    n_unrouted = unrouted.count()
    slices = max(1, -(-n_unrouted // max_unrouted))
    cuts = []
    if slices > 1:
        # Slice edges: every max_unrouted-th unrouted request in order.  Only
        # the edges reach the driver, one per slice.
        numbered = unrouted.select("ord", F.row_number().over(Window.orderBy("ord")).alias("_i"))
        firsts = numbered.where(((F.col("_i") - 1) % max_unrouted == 0) & (F.col("_i") > 1))
        cuts = sorted((r["ord"]["received_at"], r["ord"]["request_id"])
                      for r in firsts.select("ord").collect())
    edges = [None, *cuts, None]

    rows = staging.select(*COLUMN_TYPES, *keep)
    hits = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        def in_slice(df, lo=lo, hi=hi):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("ord") >= _order_key(*lo))
            if hi is not None:
                cond = cond & (F.col("ord") < _order_key(*hi))
            return df.where(cond)
        per_trn = in_slice(routed).groupBy(F.col(f"t_{ROUTE_COLUMN}").alias("_route")) \
            .agg(F.collect_list(_request_struct()).alias("_routed"))
        everywhere = in_slice(unrouted).agg(F.collect_list(_request_struct()).alias("_all")) \
            .withColumn("_one", F.lit(1))
        joined = _with_routed(rows, per_trn).withColumn("_one", F.lit(1)).join(F.broadcast(everywhere), "_one", "left")
        cands = F.concat(F.coalesce("_routed", F.array()), F.coalesce("_all", F.array()))
        folded = _fold(joined, cands, list(keep))
        if hits is not None:
            folded = folded.withColumn("_hits", F.concat(F.col("_prev_hits"), F.col("_hits"))) \
                .drop("_prev_hits")
        if slices > 1:
            folded = folded.checkpoint()
        hits = True
        rows = folded.withColumnRenamed("_hits", "_prev_hits")
    return rows.withColumnRenamed("_prev_hits", "_hits")


def _order_key(received_at, request_id) -> Column:
    return F.struct(F.lit(received_at).cast("timestamp").alias("received_at"),
                    F.lit(request_id).cast("bigint").alias("request_id"))


def matched_counts(applied: DataFrame) -> DataFrame:
    """Rows matched per request, from :func:`apply_requests`' ``_hits``."""
    return applied.select(F.explode("_hits").alias("request_id")) \
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("matched"))


def request_report(requests: DataFrame, matched: DataFrame) -> DataFrame:
    """Per request: accepted or why not, and how many rows it matched."""
    verdict = validate_requests(requests)
    rows = verdict.join(matched, "request_id", "left")
    return rows.select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                       F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))
