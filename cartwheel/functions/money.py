"""Exact monetary arithmetic: prices rounded to cents, and null-safe sales totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from cartwheel.schema import ORDERED, PRICE, REVENUE


def to_cents(price: Column) -> Column:
    """Round a floating-point price half up to cents; return null if non-finite or too large."""
    return price.try_cast(PRICE)


def is_order() -> Column:
    """Check whether a flattened event is an order."""
    return col("event_type") == ORDERED


def order_value() -> Column:
    """Return unit price times quantity."""
    return col("price") * col("quantity")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def total_units() -> Column:
    """Sum the quantity ordered over a group of flattened events."""
    return sum_or_zero(when(is_order(), col("quantity")))


def total_revenue() -> Column:
    """Sum the order value over a group of flattened events."""
    return sum_or_zero(when(is_order(), order_value())).cast(REVENUE)
