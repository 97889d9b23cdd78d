"""Numeric aggregates that do not depend on row order.

Floating-point addition is not associative, so a currency total could end in .079999823 in one run and .08 in
the next. Integers add exactly, so values are summed as whole hundredths. Finer fractions and values too large
to scale are summed separately and added back, so nothing is discarded by rounding to hundredths.
"""

from __future__ import annotations


def to_hundredths(value: str) -> str:
    """Convert a value to whole hundredths, or 0 if it is too large for a double to represent them exactly."""
    return f"if(abs({value}) >= 1e13, 0, rint({value} * 100))"


def hundredths_remainder(value: str) -> str:
    """Return the remainder after `to_hundredths`, which is exactly 0 for typical currency amounts."""
    return f"({value} - {to_hundredths(value)} / 100)"


def stable_sum(value: str) -> str:
    """Return the sum of the non-null values, or null if there are none."""
    return f"(sum({to_hundredths(value)}) / 100 + sum({hundredths_remainder(value)}))"


def stable_mean(value: str) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    return f"try_divide({stable_sum(value)}, count({value}))"
