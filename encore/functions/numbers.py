"""Ratios, lenient number parsing and fraction buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double, 0.0 when the denominator is NULL or not above 0."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def lenient_count(text: Column | str) -> Column:
    """Read loosely written counts such as ``' 20 '``, ``'12.7'`` or ``'n/a'``.

    Surrounding white space is removed and the rest is read as a decimal number,
    truncated toward zero.  NULL, empty text, NaN, infinities and anything that
    is not written as a decimal number give 0, as do numbers beyond a bigint.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    # The digits before the point are exact where a double would round them.
    plain = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)(\.[0-9]*)?\z", 1).try_cast("bigint")
    scaled = F.when(trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\z"), trimmed.try_cast("decimal(38,18)").try_cast("bigint"))
    whole = F.coalesce(plain, scaled)
    return F.coalesce(whole, F.lit(0).cast("bigint"))


def tenth_bucket(numerator: Column | str, denominator: Column | str) -> Column:
    """Bucket 0..9 of the fraction ``numerator / denominator`` in steps of one tenth.

    Judged on the exact fraction with integer arithmetic, so 3/10 lands in
    bucket 3 and not 2; a fraction of exactly 1 falls in bucket 9.  Both sides
    must be non-negative and the denominator above 0.
    """
    scaled = _col(numerator).cast("bigint") * 10
    den = _col(denominator).cast("bigint")
    whole_tenths = ((scaled - F.pmod(scaled, den)) / den).cast("bigint")
    return F.least(whole_tenths, F.lit(9).cast("bigint")).cast("int")
