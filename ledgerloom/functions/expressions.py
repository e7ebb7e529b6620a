"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement times are shown on a fixed wall clock two hours ahead of UTC,
# with no daylight saving.
LOCAL_OFFSET_SECONDS = 7200

# Defaults for transactions that no rule covers: category, comment and the
# review flag (true means a person must look at the transaction).
DEFAULT_CATEGORY = "Other"
DEFAULT_COMMENT = "Other"
DEFAULT_HANDLE_MARKER = True

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(seconds) -> Column:
    """Epoch seconds to the +2 hour wall clock as a zone-free timestamp."""
    return F.timestamp_add("SECOND", _col(seconds) + F.lit(LOCAL_OFFSET_SECONDS),
                           F.expr(_EPOCH_NTZ))


def utc_timestamp_ntz(seconds) -> Column:
    """Epoch seconds to a zone-free timestamp in UTC."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def epoch_seconds(ts_ntz) -> Column:
    """A zone-free timestamp back to epoch seconds."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts_ntz))


def minor_to_major(minor) -> Column:
    """Hundredths of a currency unit to exact units with two decimals."""
    return (_col(minor).cast("decimal(19,0)") / F.lit(100)).cast("decimal(19,2)")


def mcc_as_text(code) -> Column:
    """A numeric code as decimal text without zero padding (742, not 0742)."""
    return _col(code).cast("string")


def format_minute(ts_ntz) -> Column:
    """'yyyy-MM-dd HH:mm' on a 24-hour clock; independent of the session zone."""
    return F.substring(_col(ts_ntz).cast("string"), 1, 16)


def format_month(ts_ntz) -> Column:
    """'yyyy-MM' of a zone-free timestamp."""
    return F.substring(_col(ts_ntz).cast("string"), 1, 7)


def local_month(seconds) -> Column:
    """'yyyy-MM' of the +2 hour wall clock."""
    return format_month(local_timestamp(seconds))


def local_day(seconds) -> Column:
    """Calendar date of the +2 hour wall clock."""
    return local_timestamp(seconds).cast("date")


def month_start(as_of_seconds) -> Column:
    """Epoch second of midnight UTC on day 1 of the month holding ``as_of - 1``."""
    first = F.date_trunc("MONTH", utc_timestamp_ntz(_col(as_of_seconds) - F.lit(1)))
    return epoch_seconds(first.cast("timestamp_ntz"))


def merchant_key(description) -> Column:
    """Merchant name for grouping spelling variants.

    White space at both ends is removed, inner runs of white space become one
    space and the text is lower-cased; the result is NULL when nothing is left.
    """
    squeezed = F.regexp_replace(_col(description), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    key = F.lower(trimmed)
    return F.when(key != "", key)


def label_key(label) -> Column:
    """Key under which category spellings that differ in case or outer white space meet."""
    return F.lower(F.regexp_replace(_col(label), r"(?U)^\s+|\s+$", ""))


def trimmed_label(label) -> Column:
    """A category spelling without outer white space."""
    return F.regexp_replace(_col(label), r"(?U)^\s+|\s+$", "")


def nulls_last_key(c) -> list[Column]:
    """Sort key parts that put NULL after every value in an ascending order."""
    c = _col(c)
    return [c.isNull(), c]


def review_notice(dt, amount, description, group, short) -> Column:
    """The one-line notice a reviewer sees; NULL text prints as None."""
    def shown(x):
        return F.coalesce(_col(x).cast("string"), F.lit("None"))
    return F.concat(
        shown(dt), F.lit(" "),
        F.coalesce(_col(amount).cast("decimal(19,2)").cast("string"), F.lit("None")),
        F.lit(" "), shown(description), F.lit(", "), shown(group),
        F.lit(" ("), shown(short), F.lit(")"))
