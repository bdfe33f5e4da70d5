"""Published number and label formats.

* Results are rounded to two decimals half-to-even on the exact binary value of
  the double, as Python's ``round(x, 2)`` does. Spark's ``round``/``bround``
  round the shortest decimal form instead and disagree on many midpoints, so
  rounding goes through ``format_number`` with a ``0.00`` pattern, whose
  ``DecimalFormat`` rounds the binary value half-even.
* Window labels are zero-padded 24-hour ``HH:mm`` of the window start.
* Report lines align names and numbers without ever cutting them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, MINUTE_MS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, digits: int = 2) -> Column:
    """Round a DOUBLE to ``digits`` decimals, half-even on its exact binary value.

    NaN and infinities pass through unchanged (they have no decimal pattern form).
    """
    x = _col(x)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    formatted = F.call_function("format_number", x, F.lit(pattern)).cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(finite, formatted).otherwise(x)


def minute_label(ms, zone: str | None = None) -> Column:
    """``HH:mm`` (24 h, zero-padded) of an epoch-ms instant, in UTC or in ``zone``.

    ``zone`` may be a fixed offset such as ``+03:00`` or a region name; the wall
    clock comes from ``from_utc_timestamp``, which does not read the session zone.
    """
    ms = _col(ms)
    if zone is not None and zone.upper() not in ("UTC", "Z", "+00:00", "UTC+00:00"):
        ms = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))
    minute_of_day = (F.pmod(ms, F.lit(DAY_MS)) / F.lit(MINUTE_MS)).cast("int")
    return F.format_string("%02d:%02d", (minute_of_day / 60).cast("int"), minute_of_day % 60)


def shortest_decimal(x) -> Column:
    """Plain decimal text of a DOUBLE with at least one fractional digit (20.0, 48.25).

    Spark renders doubles as Java does, switching to ``d.dddE±n`` outside
    [1e-3, 1e7); such forms are rewritten to plain positional notation.
    """
    s = _col(x).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).try_cast("int")
    # Mantissa digits without trailing zeros, keeping at least one digit.
    digits = F.regexp_replace(digits, r"(?<=[0-9])0+$", "")
    n = F.length(digits)
    int_part = F.when(exp + 1 >= n, F.rpad(digits, exp + 1, "0")).otherwise(
        F.substr(digits, F.lit(1), exp + 1)
    )
    frac_part = F.when(exp + 1 >= n, F.lit("0")).otherwise(F.substr(digits, exp + 2))
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    rewritten = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(s.rlike(sci), rewritten).otherwise(s)


def pad_right(s, width: int) -> Column:
    """Left-align in ``width`` characters (code points); longer text is kept whole."""
    s = _col(s)
    return F.when(F.length(s) >= width, s).otherwise(F.rpad(s, width, " "))


def pad_left(s, width: int) -> Column:
    """Right-align in ``width`` characters (code points); longer text is kept whole."""
    s = _col(s)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, " "))


def report_line(window_time, type_name, avg_temperature, median_humidity) -> Column:
    """The console report line of one published result; null if any field is null.

    ``HH:mm | <name, 28 wide> | avg t=<6 wide> | median h=<6 wide>``
    """
    return F.concat(
        _col(window_time),
        F.lit(" | "),
        pad_right(type_name, 28),
        F.lit(" | avg t="),
        pad_left(shortest_decimal(avg_temperature), 6),
        F.lit(" | median h="),
        pad_left(shortest_decimal(median_humidity), 6),
    )
