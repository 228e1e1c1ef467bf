"""Order-independent sums and squared deviations for monetary amounts.

Floating-point addition rounds at every step, so identical transaction histories could differ in their
low-order bits, and feature scaling can amplify that noise into a spurious signal.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100.0

# At or above this magnitude, a double has too little precision to represent cents safely.
_MAX_AMOUNT_FOR_CENTS = 1e13

# Adding and then subtracting this rounds a small number to a multiple of 2^-34.
_ROUNDING_OFFSET = 1.5 * 2**18


def money_sum(amount: Column, sum_fn: Callable[[Column], Column] = F.sum) -> Column:
    """Sum amounts using three exact partial sums, without rounding or clipping the inputs.

    Each amount is split into whole cents and the high and low bits of the remainder, so 0.1 + 0.2 is
    0.3 regardless of row order or partitioning. Above 10^13, accuracy matches a plain sum.
    """
    return _combine_partial_sums(*map(sum_fn, _parts(amount)))


def money_add(left: Column, right: Column) -> Column:
    """Add two columns row-wise with the same precision as :func:`money_sum`."""
    return _combine_partial_sums(
        *(a + b for a, b in zip(_parts(left), _parts(right), strict=True))
    )


def squared_deviations(amount: Column) -> Column:
    """Return the sum of squared deviations from the mean.

    If all amounts are whole cents, the exact result in squared cents is a multiple of 1 / count,
    so rounding to the nearest multiple removes floating-point error.
    """
    count = F.count(amount)
    deviations = F.var_pop(amount) * count
    scale = count * CENTS_PER_UNIT**2
    return F.when(
        F.bool_and(_to_cents(amount) / CENTS_PER_UNIT == amount),
        F.rint(deviations * scale) / scale,
    ).otherwise(deviations)


def _to_cents(amount: Column) -> Column:
    return F.when(
        F.abs(amount) < _MAX_AMOUNT_FOR_CENTS, F.rint(amount * CENTS_PER_UNIT)
    ).otherwise(0.0)


def _parts(amount: Column) -> tuple[Column, Column, Column]:
    cents = _to_cents(amount)
    remainder = amount - cents / CENTS_PER_UNIT
    high_part = remainder + _ROUNDING_OFFSET - _ROUNDING_OFFSET
    return cents, high_part, remainder - high_part


def _combine_partial_sums(cents: Column, high_part: Column, low_part: Column) -> Column:
    return cents / CENTS_PER_UNIT + (high_part + low_part)
