"""Exact arithmetic on monetary amounts and distances.

Both arrive as doubles with two decimal places. Floating-point sums depend on row order, so amounts
are summed as integer hundredths and converted back at the end. This is exact up to 9e13 currency
units. No finite amount is dropped: larger ones are summed at double precision (16 digits).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts below this are summed as 64-bit integers, which fit 9e10 such amounts without overflow.
_LARGE_AMOUNT_THRESHOLD = 1e6


def to_hundredths(name: str) -> Column:
    """Convert a column to whole hundredths, as a double. NaN and infinity become null."""
    return F.expr(f"if(abs({name}) < double('infinity'), rint({name} * 100), NULL)")


def from_hundredths(hundredths: Column) -> Column:
    """Convert whole hundredths back to the nearest double in the original unit."""
    return hundredths / 100


def sum_hundredths(name: str, where: Column | None = None) -> Column:
    """Sum a column in whole hundredths, ignoring nulls. Return null if no values remain.

    Large amounts are summed separately to avoid overflow and precision loss in the sum of the rest.
    """
    amount = (
        to_hundredths(name) if where is None else F.when(where, to_hundredths(name))
    )
    is_small = F.expr(f"abs({name}) < {_LARGE_AMOUNT_THRESHOLD}D")
    small_sum = F.sum(F.when(is_small, amount).cast("bigint"))
    large_sum = F.sum(F.when(~is_small, amount))
    return F.coalesce(small_sum + large_sum, small_sum, large_sum)


def exact_sum(name: str, where: Column | None = None) -> Column:
    """Sum a column with `sum_hundredths` and convert the result back to the original unit."""
    return from_hundredths(sum_hundredths(name, where))


def widen_integer(column: Column) -> Column:
    """Cast an integer column to decimal(38,0) so multiplying by another cannot overflow."""
    return column.cast("decimal(38,0)")


def rounded_ratio(numerator: str, denominator: str, times: int = 1) -> Column:
    """Divide two integers, rounding half away from zero to two decimals; null if undefined.

    Integer division determines the last digit. Dividing first would cause double rounding, which
    misrounds ratios close to a tie. Plain division is used only for values too large for this.
    """
    dividend = f"cast(abs({numerator}) AS decimal(38,0)) * {times}"
    divisor = f"cast(abs({denominator}) AS decimal(38,0))"
    abs_hundredths = f"div({dividend} * 200 + {divisor}, {divisor} * 2)"
    exact_ratio = (
        f"if(({numerator} < 0) = ({denominator} < 0), 1, -1) * {abs_hundredths} / 100"
    )
    approx_ratio = f"try_divide({numerator}, {denominator}) * {times}"
    in_range = f"abs({approx_ratio}) < 1E15 AND greatest(abs({numerator}), abs({denominator})) < 1E30"
    return F.expr(f"if({in_range}, {exact_ratio}, round({approx_ratio}, 2))")


def rounded_percent(part: str, total: str) -> Column:
    """Return the ratio of two integers as a percentage, rounded like `rounded_ratio`."""
    return rounded_ratio(part, total, times=100)
