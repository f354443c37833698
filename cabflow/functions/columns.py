"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code generation on the
executors; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schemas import DEC_SQL

#: Text standing in for a NULL part of a surrogate key.
NULL_KEY_TOKEN = "<null>"

#: Payment codes and their descriptions; any other code, NULL included, reads EMPTY.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

#: Text of an unsigned integer, with optional surrounding white space.
_INTEGER_TEXT = r"^\s*[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_int(c: Column | str) -> Column:
    """Strict integer conversion: text that is not an integer fails the job (ANSI cast)."""
    return _col(c).cast("bigint")


def safe_cast_int(c: Column | str, source_type: T.DataType) -> Column:
    """Lenient integer conversion; anything that does not convert becomes NULL.

    Floating input is rounded half away from zero first (1.5 -> 2, -1.5 -> -2).
    Text converts only when it is digits with optional surrounding white space, so
    ``' 1 '`` gives 1 while ``''``, ``'1.0'``, ``'UNK'`` and ``'NV'`` give NULL.
    """
    c = _col(c)
    if isinstance(source_type, T.StringType):
        return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.round(c, 0).try_cast("bigint")
    return c.try_cast("bigint")


def cast_decimal(c: Column | str) -> Column:
    """Strict conversion of money and distance to ``decimal(38,9)``."""
    return _col(c).cast(DEC_SQL)


def cast_timestamp(c: Column | str) -> Column:
    """Strict conversion of a trip time to a zone-less timestamp."""
    return _col(c).cast("timestamp_ntz")


def coalesce_default(c: Column | str, default: int = 0) -> Column:
    """A missing code becomes ``default``."""
    return F.coalesce(_col(c), F.lit(default).cast("bigint"))


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of the exact, case-sensitive text ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def year_quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """``2020/Q2`` from year 2020 and quarter 2."""
    return F.concat(_col(year).cast("string"), F.lit("/Q"), _col(quarter).cast("string"))


def pickup_year(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("bigint")


def pickup_quarter(ts: Column | str) -> Column:
    return F.quarter(_col(ts)).cast("bigint")


def pickup_month(ts: Column | str) -> Column:
    return F.month(_col(ts)).cast("bigint")


def extract_date_parts(ts: Column | str, parts: Sequence[str] = ("year", "quarter", "month")) -> dict[str, Column]:
    """Named integer parts of an instant, e.g. ``{"year": ..., "month": ...}``, each a bigint."""
    extract = {"year": F.year, "quarter": F.quarter, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return {part: extract[part](_col(ts)).cast("bigint") for part in parts}


def _instant(year: int, month: int = 1) -> Column:
    """The zone-less instant at the start of ``year``-``month``, folded to a literal by the optimizer."""
    year, month = year + (month - 1) // 12, (month - 1) % 12 + 1
    return F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")


def pickup_in_years(ts: Column | str, years: Sequence[int]) -> Column:
    """Instants in any of ``years``.

    Besides the year test it states the enclosing instant range as plain comparisons,
    which a typed Parquet feed evaluates against row-group statistics, so row groups
    (and files) outside the range are never read.
    """
    ts, years = _col(ts), sorted(set(years))
    return (ts >= _instant(years[0])) & (ts < _instant(years[-1] + 1)) & pickup_year(ts).isin(years)


def pickup_in_month(ts: Column | str, year: int, month: int) -> Column:
    """Instants in one calendar month, as a range the Parquet reader can skip row groups by."""
    ts = _col(ts)
    return (ts >= _instant(year, month)) & (ts < _instant(year, month + 1))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole elapsed seconds from ``start`` to ``end``, a fraction truncated toward zero."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """``ts`` (without time zone) cut to the hour, whatever zone the session is in."""
    ts = _col(ts)
    zero = F.lit(0)
    return ts - F.make_dt_interval(zero, zero, F.minute(ts), F.extract(F.lit("SECOND"), ts))


def local_to_instant(ts: Column | str) -> Column:
    """The instant at which a clock set to UTC shows ``ts``; watermarks need instants."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds((_col(ts) - epoch).cast("interval second").cast("decimal(20,6)"))


def instant_to_local(ts: Column | str) -> Column:
    """What a clock set to UTC shows at ``ts``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    zero = F.lit(0)
    return epoch + F.make_dt_interval(zero, zero, zero, F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000))


def round_half_up(c: Column | str, scale: int = 1) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c).cast(DEC_SQL), scale).cast("double")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) * 100 / previous`` as a double; NULL when previous is 0 or NULL.

    The difference is taken exactly on the decimals before the one floating division.
    """
    cur, prev = _col(current), _col(previous)
    return F.when(
        (prev != 0) & cur.isNotNull(),
        ((cur - prev) * F.lit(100)).cast("double") / prev.cast("double"),
    )


def timestamp_text(ts: Column | str) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` (fractions of a second dropped)."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def surrogate_key(parts: Sequence[Column | str], null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; a NULL part reads ``null_token``."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(null_token)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def payment_type_description(code: Column | str) -> Column:
    """Decode a payment code; any other code, NULL included, reads ``EMPTY``."""
    code = _col(code)
    expr = None
    for value, text in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(code == value, text) if expr is None else expr.when(code == value, text)
    return expr.otherwise(PAYMENT_OTHER)
