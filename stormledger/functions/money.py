"""Column expressions for dollar amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_cents(amount: str) -> Column:
    """Round the amount to the nearest cent."""
    return expr(f"round({amount}, 2)")


def money_sum(amount: str) -> Column:
    """Return an aggregate expression that sums the amounts, defaulting to 0 if there are none.

    A naive floating-point sum of millions of amounts can be off by cents, depending on row order.
    Whole dollars add up exactly in a double, so they are summed separately from the fractions.
    """
    return expr(f"coalesce(sum(rint({amount})) + sum({amount} - rint({amount})), 0)")
