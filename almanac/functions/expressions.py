"""Column expressions used across the analyses.

Everything here is a plain ``Column`` built from Spark's own functions, so it stays inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def year_month(ts: str | Column) -> Column:
    """Calendar month label ``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_index(ts: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def _month_offset_key(ts: Column) -> Column:
    # Seconds into the month, from fields read off the value itself: a session time zone with
    # clock changes doesn't move them.
    minutes = (F.dayofmonth(ts) * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60 + F.date_part(F.lit("SECOND"), ts)


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole months from ``start`` to ``end``.

    Calendar months between the two, minus one when ``end`` lies less far into its month than
    ``start`` does: Jan 31 to Feb 28 is 0 months, Jan 15 to Feb 15 is 1.
    """
    s, e = _col(start), _col(end)
    calendar = month_index(e) - month_index(s)
    short = _month_offset_key(e) < _month_offset_key(s)
    return (calendar - F.when(short, 1).otherwise(0)).cast("long")


def shift_months(ts: str | Column, months: int) -> Column:
    """Shift a timestamp by whole months, keeping the time of day and clamping the day."""
    return _col(ts) + F.make_ym_interval(F.lit(0), F.lit(int(months)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when the divisor is null or zero."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def half_up_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero, computed exactly.

    Both arguments must be whole numbers (for example amounts in cents or scores in tenths).
    The quotient is formed with integer division on decimal(38, 0) values, so no binary
    floating-point error can move a value across a rounding boundary. Null for a zero divisor.
    """
    n = _col(num).cast(T.DecimalType(38, 0))
    d = _col(den).cast(T.DecimalType(38, 0))
    unit = 10**scale
    an, ad = F.abs(n), F.abs(d)
    top = an * F.lit(2 * unit) + ad
    bottom = ad * F.lit(2)
    # floor(top / bottom) for non-negative whole numbers, without any rounded division
    whole = ((top - top % bottom) / bottom).cast(T.DecimalType(38, 0))
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (sign * whole).cast("double") / F.lit(float(unit)))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case only the ASCII letters A-Z, leaving every other character unchanged."""
    return F.translate(_col(c), _UPPER, _LOWER)


def undo_double_decoding(c: str | Column) -> Column:
    """Text whose UTF-8 bytes were once read as single characters, as it was before (``MÃ¶rk``: ``Mörk``).

    Only a text with characters above U+007F, none above U+00FF, whose characters taken as bytes are
    valid UTF-8, was damaged that way. Any other text stays as it is.
    """
    text = _col(c)
    bytes_only = text.rlike("[^\\x00-\\x7F]") & ~text.rlike("[^\\x00-\\xFF]")
    repaired = F.when(bytes_only, F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string")))
    return F.coalesce(repaired, text)


def value_text(c: str | Column, data_type: T.DataType) -> Column:
    """Text form of a value for column profiles.

    Integers and decimals in plain digits (decimals keep their scale), doubles in the
    shortest text that reads back to the same value, timestamps as ``yyyy-MM-dd HH:mm:ss``,
    dates as ``yyyy-MM-dd``, booleans as ``true``/``false``; null for nested types.
    """
    col = _col(c)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return F.lit(None).cast("string")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp without time zone."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return seconds * 1_000_000 + F.date_format(c, "SSSSSS").cast("long")


def month_label(index: str | Column) -> Column:
    """``yyyy-MM`` label of a month index as produced by ``month_index``."""
    i = _col(index)
    return F.date_format(F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
