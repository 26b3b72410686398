"""Business rules for revenue recognition and row-level data quality.

Validation, cleaning and streaming monitors share these predicates so they stay consistent. Nulls
are not violations unless a rule checks for them explicitly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import MONEY

MIN_RATING = 1
MAX_RATING = 5
TOTAL_TOLERANCE = Decimal("0.01")


def is_completed() -> Column:
    """Match completed sales, the only ones that count as revenue."""
    return F.col("order_status") == "completed"


def invalid_price() -> Column:
    """Match products with a zero or negative price."""
    return F.col("price") <= 0


def invalid_email() -> Column:
    """Match customers whose email is null or has no `@`."""
    return F.col("email").isNull() | ~F.col("email").contains("@")


def negative_total() -> Column:
    """Match sales with a negative total. Zero is valid."""
    return F.col("total_amount") < 0


def invalid_quantity() -> Column:
    """Match sales with a zero or negative quantity."""
    return F.col("quantity") <= 0


def invalid_rating() -> Column:
    """Match ratings outside the range `MIN_RATING` to `MAX_RATING`, inclusive."""
    return ~F.col("rating").between(MIN_RATING, MAX_RATING)


def before_launch() -> Column:
    """Match sales dated before the product launch. Requires a join to products."""
    return F.col("order_date") < F.col("launch_date")


def before_registration() -> Column:
    """Match sales dated before the customer registered. Requires a join to customers."""
    return F.col("order_date") < F.col("registration_date")


def expected_total() -> Column:
    """Compute subtotal minus discount plus shipping, using exact decimal arithmetic."""
    subtotal = F.col("unit_price") * F.col("quantity")
    return subtotal - F.col("discount_amount") + F.col("shipping_cost")


def revenue_mismatch(tolerance: Decimal = TOTAL_TOLERANCE) -> Column:
    """Match sales whose total differs from the expected total by more than `tolerance`.

    The tolerance allows for the components having been rounded separately.
    """
    return F.abs(F.col("total_amount") - expected_total()) > tolerance


def corrected_total(tolerance: Decimal = TOTAL_TOLERANCE) -> Column:
    """Return the expected total for mismatched sales, or null if no mismatch or on overflow."""
    return F.when(revenue_mismatch(tolerance), expected_total().try_cast(MONEY))
