"""Reading numbers out of text, and the report's rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly in this decimal type, then rounded to cents.
MONEY_TYPE = "decimal(38,8)"
DECIMAL_TEXT = r"^\s*[+-]?\d+(\.\d+)?\s*\z"
WHOLE_TEXT = r"^\s*[+-]?\d+\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text: Column | str) -> Column:
    """Exact decimal of text like ``-12.50`` (sign, digits, optional fraction,
    surrounding blanks); null for anything else, ``NaN`` included."""
    t = _col(text)
    return F.when(F.regexp_like(t, F.lit(DECIMAL_TEXT)), F.trim(t).try_cast(MONEY_TYPE))


def is_decimal_text(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(_col(text), F.lit(DECIMAL_TEXT)), F.lit(False))


def decimal_double(text: Column | str) -> Column:
    """A finite decimal number as double, rounded once, else null."""
    number = F.trim(_col(text)).try_cast("double")
    return F.when(is_decimal_text(text) & (F.abs(number) < F.lit(float("inf"))), number)


def whole_number(text: Column | str, cast_to: str = "int") -> Column:
    """Whole-number text (optional sign, digits, blanks around) cast; else null."""
    t = _col(text)
    return F.when(F.regexp_like(t, F.lit(WHOLE_TEXT)), F.trim(t).try_cast(cast_to))


def cents(total: Column | str) -> Column:
    """Round an exact decimal sum to cents and hand it out as double."""
    return F.round(_col(total), 2).cast("double")


def times(money: Column, number: Column) -> Column:
    """An exact decimal times a whole number with all its decimal places; null if the product is too large.

    Decimals of full width lose places in a product, so narrower ones are used where they fit.
    """
    narrow = F.try_multiply(money.try_cast("decimal(24,8)"), number.try_cast("decimal(13,0)"))
    return F.coalesce(narrow, F.try_multiply(money, number).try_cast(MONEY_TYPE))


def money_sum(text: Column | str) -> Column:
    """Exact sum of decimal texts (others ignored), rounded to cents; 0 when empty."""
    return cents(F.coalesce(F.sum(decimal_value(text)), F.lit(0).cast(MONEY_TYPE)))


def percent(n: Column | str, total: Column | str) -> Column:
    """Percentage with one decimal, halves up: floor(1000 n / total + 0.5) / 10; 0.0 for no total."""
    n, total = _col(n), _col(total)
    raw = F.floor(F.try_divide(n.cast("double") * F.lit(1000.0), total.cast("double")) + F.lit(0.5)) / F.lit(10.0)
    return F.when(total > 0, raw.cast("double")).otherwise(F.lit(0.0))


def change_pct(change: Column | str, previous: Column | str) -> Column:
    """100 * change / previous, null when previous is 0."""
    change, previous = _col(change), _col(previous)
    return F.when(previous != 0, F.lit(100.0) * change.cast("double") / previous.cast("double"))
