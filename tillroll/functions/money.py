"""Exact money arithmetic.

Prices are doubles with a few decimals.  Sums of doubles depend on the order
of addition, and so on partitioning; revenue is therefore summed as a
decimal with nine places and only the total is turned back into a double.
The result is the same on every cluster layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(27,9)"


def line_amount(quantity="Quantity", price="UnitPrice") -> Column:
    """Exact decimal ``Quantity * UnitPrice``; NULL if either is NULL or the price is NaN.

    A price of 1e18 or more does not fit and ends the job with an error (in ANSI mode, the default)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(10,0)") * F.when(~F.isnan(p), p).cast(MONEY_TYPE)


def exact_sum(amount: Column) -> Column:
    """Sum decimal amounts exactly and return the total as a double (NULL when no input)."""
    return F.sum(amount).cast("double")
