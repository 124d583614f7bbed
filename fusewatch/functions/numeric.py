"""Rounding rules.

Two rounding modes are in use and both are kept:

* ``round_exact`` rounds the exact binary value of a double, half to even on
  exact ties, as Python's ``round`` does; the stored incident score uses it
  (2.675 is stored as 2.67 because its binary value lies below 2.675).
* ``round_scaled`` multiplies by 10^k, rounds half to even and divides back,
  as NumPy does; the dashboard statistics use it (2.675 gives 2.68).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plus_zero(c: Column) -> Column:
    """Turn a negative zero into zero, leaving every other value as it is."""
    return c + F.lit(0.0)


def round_exact(c: Column, places: int = 2) -> Column:
    """Round the exact binary value to ``places`` decimals (Python semantics)."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return plus_zero(F.call_function("format_number", c, F.lit(pattern)).cast("double"))


def round_scaled(c: Column, places: int) -> Column:
    """Scale by 10^places, round half to even, scale back (NumPy semantics)."""
    scale = float(10 ** places)
    return plus_zero(F.rint(c * F.lit(scale)) / F.lit(scale))
