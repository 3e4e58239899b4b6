"""Rounding and ratio expressions.

Two rounding rules are in use and they differ on ties:

- *halves to even* on doubles, the rule of array libraries: scale by ``10**d``, round to the
  nearest integer with ties to even (``rint``), scale back. ``F.bround`` rounds the decimal
  expansion of the double instead and disagrees on values such as ``x.xx5`` that are not exactly
  representable, so it is not used.
- *halves away from zero* on exact values, the rule of SQL ``ROUND`` on numerics. Ratios of
  counts are rounded with integer arithmetic so no intermediate binary rounding can move a value
  across a tie.

All division goes through ``try_divide`` so a zero divisor yields NULL in ANSI mode instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator, denominator) -> Column:
    """``numerator / denominator``, NULL when the divisor is zero or NULL."""
    return F.try_divide(as_col(numerator), as_col(denominator))


def round_half_even(c, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, ties to even (as NumPy / pandas ``round`` do)."""
    x = as_col(c).cast("double")
    if places == 0:
        return F.rint(x)
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(c, places: int = 0) -> Column:
    """Round to ``places`` decimals with ties away from zero, returned as a double.

    Decimals round exactly; doubles round their shortest decimal representation.
    """
    return F.round(as_col(c), places).cast("double")


def floor_div_exact(a, b) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole numbers of any size, as a long.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal quotient is an exact integer and
    no intermediate rounding of the quotient's fraction can push it over a boundary.
    """
    a = as_col(a).cast(_WHOLE)
    b = as_col(b).cast(_WHOLE)
    return F.when(b > 0, ((a - F.pmod(a, b)) / b).cast("long"))


def ratio_half_up(numerator, denominator, places: int = 0, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` for non-negative integers, halves away from zero.

    Computed as ``floor((2 * scale * n * 10**d + m) / (2 * m)) / 10**d`` exactly. Returns a
    double; NULL when the denominator is zero or NULL.
    """
    n = as_col(numerator).cast(_WHOLE)
    m = as_col(denominator).cast(_WHOLE)
    factor = F.lit(2 * scale * 10**places).cast(_WHOLE)
    q = floor_div_exact(n * factor + m, m * F.lit(2).cast(_WHOLE))
    if places == 0:
        return q.cast("double")
    return q.cast("double") / F.lit(float(10**places))


def pct(part, whole) -> Column:
    """``100 * part / whole`` as an unrounded double, NULL when ``whole`` is zero."""
    return safe_div(as_col(part).cast("double") * F.lit(100.0), as_col(whole).cast("double"))


def floor_div_decimal(a, b, scale: int = 8) -> Column:
    """Exact ``floor(a / b)`` for non-negative decimals with at most ``scale`` fraction digits."""
    factor = F.lit(10**scale).cast(_WHOLE)
    return floor_div_exact(as_col(a) * factor, as_col(b) * factor)
