"""Sums, ratios and rounding that are exact for monetary values and safe from division by zero."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tillwise.schemas import MONEY_SUM

Operand = Column | str
Rounding = Callable[[Column, int], Column]

HALF_EVEN: Rounding = F.bround
HALF_AWAY_FROM_ZERO: Rounding = F.round


def column(operand: Operand) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(operand) if isinstance(operand, str) else operand


def zero_if_null(operand: Operand) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(operand, F.lit(0))


def sum_or_zero(operand: Operand) -> Column:
    """Return the sum of the non-null values in a group, or 0 if there are none."""
    return zero_if_null(F.sum(operand))


def money_sum(operand: Operand) -> Column:
    """Return `sum_or_zero` cast to `MONEY_SUM`, the common type for monetary totals."""
    return sum_or_zero(operand).cast(MONEY_SUM)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: Operand, total: Operand) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return safe_divide(column(part) * 100, total)


def percent_of_total(operand: Operand, *partition_cols: str) -> Column:
    """Return each row's percentage of its window total. Intended for small summary DataFrames."""
    return percent(operand, F.sum(operand).over(Window.partitionBy(*partition_cols)))


def mean(operand: Operand) -> Column:
    """Return the group mean as a double. `avg` would limit monetary means to six decimal places."""
    return safe_divide(F.sum(operand), F.count(operand))


def rounded_ratio(
    numerator: Operand,
    denominator: Operand,
    places: int = 2,
    rounding: Rounding = HALF_EVEN,
) -> Column:
    """Divide an amount or count by a count and round once. Return null if the denominator is 0.

    Spark keeps only six decimal places when dividing high-precision decimals, which can turn a
    near tie into an exact tie. Adding an epsilon with the sign of the remainder prevents this
    double-rounding error.
    """
    amount = column(numerator).cast("decimal(37,2)")
    count = column(denominator).cast("decimal(19,0)")
    quotient = F.try_divide(amount, count).cast("decimal(30,6)")
    epsilon = F.signum(amount - quotient * count).cast("int").cast(
        "decimal(1,0)"
    ) * Decimal("1e-7")
    return rounding(quotient + epsilon, places).cast(f"decimal({20 + places},{places})")


def rounded_mean(
    operand: Operand, places: int = 2, rounding: Rounding = HALF_EVEN
) -> Column:
    """Return the exact group mean of amounts or counts, rounded once."""
    return rounded_ratio(F.sum(operand), F.count(operand), places, rounding)


def rounded_mean_of_ratios(operand: Operand) -> Column:
    """Return the group mean of doubles, rounded half-even to two decimal places.

    Summing as decimals makes the result independent of row order. Rounding to ten places first
    removes floating-point representation error, so exact ties are rounded correctly.
    """
    total = F.sum(column(operand).cast("decimal(38,16)"))
    return F.bround(F.round(F.try_divide(total, F.count(operand)), 10), 2).cast(
        MONEY_SUM
    )
