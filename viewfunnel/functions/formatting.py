"""Text formats of the published report, computed exactly.

Ratios are rounded half up on the exact quotient, so 23 leads of 160 views
give ``14.38%`` (a binary float would give ``14.37%``).  Quotients of two
``decimal(20,0)`` values carry 18 decimals in Spark; a non-tie quotient of
integers with a divisor below 10^13 is further than that from any rounding
tie, so rounding the decimal quotient equals rounding the exact one.
Numbers stay typed until these functions turn them into text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest duration a relational TIME value holds: 838:59:59.
MAX_TIME_SECONDS = 3020399


def _quotient(num: Column, den: Column) -> Column:
    return num.cast("decimal(20,0)") / den.cast("decimal(20,0)")


def _two_decimals(value: Column) -> Column:
    return value.cast("decimal(38,2)").cast("string")


def percent_text(num: Column, den: Column, zero_text: str) -> Column:
    """``100 * num / den`` as ``12.50%``; ``zero_text`` when ``den`` is 0."""
    hundredths = F.round(_quotient(num.cast("long") * 10000, den), 0)
    text = F.concat(_two_decimals(hundredths / 100), F.lit("%"))
    return F.when(den > 0, text).otherwise(F.lit(zero_text))


def money_text(amount: Column) -> Column:
    """A decimal amount written with exactly two decimals (``0.00``)."""
    return _two_decimals(amount)


def average_payment_text(money: Column, payers: Column) -> Column:
    """Money per distinct payer, two decimals half up; ``0`` without payers."""
    avg = F.round(money.cast("decimal(22,2)") / payers.cast("decimal(20,0)"), 2)
    return F.when(payers > 0, _two_decimals(avg)).otherwise(F.lit("0"))


def rounded_ratio(num: Column, den: Column, decimals: int) -> Column:
    """``num / den`` rounded half up to ``decimals`` places, as a decimal."""
    return F.round(_quotient(num, den), decimals).cast(f"decimal(18,{decimals})")


def clock_text(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS`` (hours at least two digits) plus the fraction
    with trailing zeros removed; capped at ``838:59:59``."""
    s = F.least(seconds.cast("decimal(18,4)"), F.lit(MAX_TIME_SECONDS).cast("decimal(18,4)"))
    whole = F.floor(s).cast("long")
    frac = F.regexp_replace(F.substring_index(s.cast("string"), ".", -1), "0+$", "")
    clock = F.format_string("%02d:%02d:%02d", F.floor(whole / 3600).cast("long"), F.floor((whole % 3600) / 60).cast("long"), whole % 60)
    return F.when(frac == "", clock).otherwise(F.concat(clock, F.lit("."), frac))


def engagement_text(seconds: Column) -> Column:
    """A link group's engagement time; ``0s`` when it has none."""
    return F.when(seconds.isNull(), F.lit("0s")).otherwise(clock_text(seconds))


def total_engagement_text(seconds: Column) -> Column:
    """A campaign total's whole seconds as ``HH:MM:SS``; ``00:00:00`` if none."""
    s = F.coalesce(seconds.cast("long"), F.lit(0))
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("long"), F.floor((s % 3600) / 60).cast("long"), s % 60)
