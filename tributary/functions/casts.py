"""Lenient conversions of text fields.

Input files carry numbers as text, and some of that text is dirty: padded,
written with a fraction, a word, or empty. A strict cast would stop a stream
on the first bad row, so every conversion here turns unusable text into NULL
and leaves the rest of the row alone. All of them are built-in expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number written in digits, optionally followed by a fraction to drop.
_DIGITS_WITH_FRACTION = r"^([0-9]+)(\.[0-9]*)?\z"
# The same with an optional minus sign.
_SIGNED_WITH_FRACTION = r"^(-?[0-9]+)(\.[0-9]*)?\z"
# Decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str, dtype: str = "int", signed: bool = False) -> Column:
    """Trimmed text of digits as an integer; a fraction is dropped ("27.0" is 27).

    Anything else, and values out of the range of ``dtype``, become NULL.
    """
    t = F.trim(_col(text))
    pattern = _SIGNED_WITH_FRACTION if signed else _DIGITS_WITH_FRACTION
    whole = F.regexp_extract(t, pattern, 1)
    return F.when(t.rlike(pattern), whole.try_cast(dtype))


# Decimals that an amount keeps until it is summed up; prices per unit have more than two.
AMOUNT_DECIMALS = 6


def decimal_amount(text: Column | str, precision: int = 38, scale: int = AMOUNT_DECIMALS) -> Column:
    """Trimmed text as an exact decimal ("-5.00" and "12" are valid), else NULL.

    Sums are exact for up to ``scale`` decimals; round them, not the amounts.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def plain_count(text: Column | str) -> Column:
    """True when trimmed text is a plain non-negative whole number in digits."""
    return F.coalesce(F.trim(_col(text)).rlike(r"^[0-9]+\z"), F.lit(False))


def mean_as_double(total: Column, n: Column) -> Column:
    """Mean from an exact sum and a count, as a double; NULL when ``n`` is 0."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def mean_two_decimals(total: Column, n: Column) -> Column:
    """Exact mean of decimal amounts, rounded half away from zero, as text.

    ``total`` is an exact decimal sum with at most six decimals and ``n`` the count of
    summed values. The mean is rounded once, to whole cents, with integer
    arithmetic, so neither partition order nor an intermediate rounding can
    change the result. The text always has two decimals ("1234.50").
    """
    units = (total * 10 ** AMOUNT_DECIMALS).cast("decimal(38,0)")
    cent = 10 ** (AMOUNT_DECIMALS - 2)
    share = n.cast("decimal(38,0)") * cent
    # round(|units| / share) half up == floor((2|units| + share) / 2 share); the numerator
    # is first made an exact multiple of the divisor so the decimal division is exact.
    numerator = F.abs(units) * 2 + share
    denominator = share * 2
    rounded = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    text = (signed / F.lit(100).cast("decimal(3,0)")).cast("decimal(38,2)").cast("string")
    return F.when(n > 0, text)


def two_decimals(x: Column | str) -> Column:
    """A number as text with exactly two decimals, rounded half away from zero.

    NULL stays NULL (never the text "null"), and no thousands separators are
    added.
    """
    return F.round(_col(x).cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")
