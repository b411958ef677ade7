"""Exact decimal means.

Spark's ``avg`` on decimals divides with a bounded intermediate scale and
then rounds again to the result type, so a quotient can be rounded twice.
``exact_mean`` rounds once, half up (away from zero), from the exact sum
and count, using integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean(total: Column, count: Column, result_type: DecimalType) -> Column:
    """``total / count`` rounded half up to the scale of ``result_type``.

    ``total`` is an exact decimal sum whose scale is at most that of
    ``result_type`` and ``count`` the number of summed values.  The result
    is null when ``count`` is 0 or null.
    """
    scale = result_type.scale
    n = count.cast("decimal(20,0)")
    units = (total * F.lit(10 ** scale).cast("decimal(20,0)")).cast("decimal(38,0)")
    # Half up on the magnitude: floor((2|u| + n) / 2n), then restore the sign.
    # The remainder is taken off first because integer division is 64-bit.
    doubled, parts = F.abs(units) * 2 + n, n * 2
    q = ((doubled - doubled % parts) / parts).cast("decimal(38,0)")
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(count > 0, from_units(signed, result_type))


def from_units(units: Column, result_type: DecimalType) -> Column:
    """An integer count of ``10**-scale`` units as a decimal of ``result_type``."""
    scale = result_type.scale
    if scale == 0:
        return units.cast(result_type)
    step = F.lit("0." + "0" * (scale - 1) + "1").cast(DecimalType(scale + 1, scale))
    return (units.cast("decimal(28,0)") * step).cast(result_type)
