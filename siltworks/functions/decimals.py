"""Exact arithmetic on ``decimal(38,10)`` amounts.

Spark caps precision at 38 digits by reducing scale, so a plain multiplication keeps only six decimal places.
To avoid this, operands are cast to a lower precision so the result fits. The rare amounts too large for that
cast are computed as *unscaled* integers, in units of 1e-10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.schemas import AMOUNT_TYPE

_STANDARD_DECIMAL_TYPE = "decimal(27,10)"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def _unscaled_to_decimal(unscaled: Column) -> Column:
    """Convert an unscaled integer to an amount, or null on overflow. Casts via string because division loses scale."""
    return F.concat(unscaled.cast("string"), F.lit("E-10")).try_cast(AMOUNT_TYPE)


def times_quantity(amount: Column, quantity: Column) -> Column:
    """Compute ``amount * quantity``, preserving all ten decimal places. Fails if the product overflows."""
    standard_result = (amount.try_cast(_STANDARD_DECIMAL_TYPE) * quantity).cast(
        AMOUNT_TYPE
    )
    unscaled = F.replace(amount.cast("string"), F.lit(".")).cast(_INTEGER_DECIMAL_TYPE)
    fallback_result = _unscaled_to_decimal(F.try_multiply(unscaled, quantity))
    overflow_error = F.raise_error(
        F.lit(f"an amount times its quantity does not fit {AMOUNT_TYPE}")
    )
    return F.when(
        F.isnotnull(amount) & F.isnotnull(quantity),
        F.coalesce(standard_result, fallback_result, overflow_error),
    )


def _round_to_unscaled(integer_part: Column, remainder: Column) -> Column:
    """Add a small remainder to a large integer and return the unscaled sum, rounded half away from zero."""
    integer_sum = F.try_add(integer_part, F.floor(remainder))
    # Both parts must have the same sign as the sum, or ties would round in the wrong direction.
    borrow = (integer_sum < 0).cast("int")
    fraction = (remainder - F.floor(remainder) - borrow).cast("decimal(14,13)")
    return F.try_add(
        F.try_multiply(integer_sum + borrow, F.lit(10**10)),
        F.round(fraction * 10**10).cast(_INTEGER_DECIMAL_TYPE),
    )


def add_percent(amount: Column, base: Column, percent: int) -> Column:
    """Add a percentage of ``base`` to ``amount``, rounding the exact sum half away from zero to ten decimal places.

    Return null if either input is null or the result overflows ``AMOUNT_TYPE``.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    rate = F.lit(f"{percent}E-2").cast("decimal(3,2)")
    standard_result = F.round(
        amount.try_cast(_STANDARD_DECIMAL_TYPE)
        + base.try_cast(_STANDARD_DECIMAL_TYPE) * rate,
        10,
    ).cast(AMOUNT_TYPE)
    truncated_base = (base - base % 100).cast("decimal(28,0)")
    integer_part = (amount - amount % 1).cast(_INTEGER_DECIMAL_TYPE) + (
        truncated_base * rate
    ).cast(_INTEGER_DECIMAL_TYPE)
    return F.coalesce(
        standard_result,
        _unscaled_to_decimal(
            _round_to_unscaled(integer_part, amount % 1 + (base % 100) * rate)
        ),
    )
