"""Rounding and exact averages as column expressions.

Three rounding rules are in use, and they differ at ties:

* ``half_even_cents``: multiply by 100, round to the nearest integer with ties
  to even, divide by 100 (``rint`` on the binary value).
* ``half_up_2``: two decimals with halves away from zero, applied to the
  shortest decimal form of the double, so 0.285 gives 0.29.
* truncation: drop the fraction toward zero.

Averages of integer columns are computed from the exact integer sum and count
so that truncation and half-up rounding see the true quotient, not a binary
approximation of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_cents(value: Column) -> Column:
    """Round to cents: ``value * 100`` to the nearest integer, ties to even, then ``/ 100``."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def half_up_2(value: Column) -> Column:
    """Round a double to two decimals, halves away from zero."""
    return F.round(value, 2)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, as SQL ``a div b``; null when ``b`` is 0."""
    return F.when(b != 0, F.call_function("div", a, b))


def exact_mean_truncated(total: Column, count: Column) -> Column:
    """Integer mean ``total / count`` with the fraction dropped toward zero; null when count is 0."""
    return int_div(total, count)


def exact_mean_half_up_2(total: Column, count: Column) -> Column:
    """Exact mean ``total / count`` of integers, rounded to 2 decimals with halves away from zero.

    ``(200 * |total| + count) div (2 * count)`` is the half-up rounding of
    ``100 * |total| / count`` in integer arithmetic, so no binary fraction is
    ever rounded. Null when count is 0.
    """
    cents = int_div(F.abs(total) * F.lit(200) + count, count * F.lit(2))
    signed = F.when(total < 0, -cents).otherwise(cents)
    return signed.cast("double") / F.lit(100.0)
