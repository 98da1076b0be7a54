"""Money column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(38,2)"


def line_amount(unit_price: Column | str, quantity: Column | str, money_type: str = MONEY) -> Column:
    """Exact price times quantity in the warehouse money type; NULL if either is NULL.

    Decimal multiplication is exact, so the only rounding is none at all: a
    two-decimal price times an integer has two decimals.  Overflow raises
    under ANSI mode instead of silently wrapping.
    """
    price = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return (price * qty.cast("decimal(10,0)")).cast(money_type)


def money_sum(col: Column | str) -> Column:
    """Sum of money values, NULLs ignored, in a type that cannot overflow in practice."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)
