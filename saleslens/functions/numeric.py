"""Numeric expressions: price parsing and the two rounding rules the tables use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleslens.functions.text import WHITESPACE_CLASS, strip

# A price is a plain decimal number once the currency decorations are gone.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CURRENCY_MARKS = r"[₹,]"
_CRORE_UNIT = rf"(?iU){WHITESPACE_CLASS}*cr{WHITESPACE_CLASS}*"


def price_number_text(c: Column) -> Column:
    """Typed price text without decorations: strip, delete every rupee sign and comma, delete
    every 'cr' (any case) with the white space around it, strip again."""
    s = F.regexp_replace(strip(c), F.lit(_CURRENCY_MARKS), F.lit(""))
    return strip(F.regexp_replace(s, F.lit(_CRORE_UNIT), F.lit("")))


def plain_number(s: Column) -> Column:
    """The text as a double when it is a plain decimal number with a finite value, else null."""
    value = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_price_crores(c: Column) -> Column:
    """Parse typed price text such as '₹9.82 Cr' or ' 9.82cr ' into crores as a double.

    So '1 cr 2' gives 12, while '9.82 Crore', 'Rs 9', 'inf' and 'POA' give null. For large
    tables prefer :func:`price_number_text` and :func:`plain_number` in two projections, which
    evaluates the text clean-up once per row.
    """
    return plain_number(price_number_text(c))


def nan_to_null(c: Column) -> Column:
    """Spark compares NaN as larger than any number; the tables treat it as missing."""
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals by rounding value x 10^places half to even.

    This is the cleaning rule (prices and scores to 4 places, sizes to 0), applied to doubles.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(c, places).cast("double")


def exact_decimal(c: Column, scale: int = 4) -> Column:
    """A cleaned double (already rounded to ``scale`` places) as an exact decimal.

    Null from 10^20 up: no price or score is that large, and sums of such values would not fit
    an exact decimal.
    """
    return c.try_cast(f"decimal({20 + scale},{scale})")


def ratio_half_up(numerator: Column, denominator: Column, places: int, numerator_scale: int = 0) -> Column:
    """Exactly round numerator / denominator half away from zero to ``places`` decimals.

    ``numerator`` is an exact value with at most ``numerator_scale`` fractional digits (a long
    count or a decimal sum) and ``denominator`` a count. The rounding runs in integer
    arithmetic, so a quotient next to a half never flips the way a rounded intermediate
    quotient can. Null when the denominator is null or 0, or the numerator is null.
    """
    unscaled = (numerator * F.lit(10**numerator_scale)).cast("decimal(38,0)")
    den = (denominator.cast("decimal(38,0)") * F.lit(10**numerator_scale)).cast("decimal(38,0)")
    twice = F.abs(unscaled) * F.lit(2 * 10**places)
    quotient = F.call_function("div", twice + den, den * F.lit(2))
    signed = F.when(unscaled < 0, -quotient).otherwise(quotient)
    return F.when(denominator > 0, signed.cast("double") / F.lit(float(10**places)))


def percent_half_up(part: Column, whole: Column, places: int) -> Column:
    """100 x part / whole for counts, exactly rounded half away from zero; null when whole is 0."""
    return ratio_half_up(part.cast("decimal(38,0)") * F.lit(100), whole, places)
