"""Exact arithmetic on money and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, when

# Revenue totals use two decimal places; cost and margin totals use four.
REVENUE_TYPE = "decimal(38,2)"
COST_TYPE = "decimal(38,4)"


def ratio(
    numerator: Column, denominator: Column, precision: int = 18, scale: int = 4
) -> Column:
    """Divide with exact rounding, half away from zero. Division by zero returns null.

    Spark rounds a high-precision quotient to six places, so double rounding can be off by one in
    the last digit. Integer division truncates to ``scale + 1`` places, so rounding happens once.
    """
    scale_factor = 10 ** (scale + 1)
    truncated = call_function(
        "div", numerator * scale_factor, nullif(denominator, lit(0))
    )
    # Multiplying by the reciprocal is as exact as dividing, and far cheaper for decimals.
    quotient = truncated.cast("decimal(19,0)") * lit(1 / Decimal(scale_factor))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


def cents(price: Column) -> Column:
    """Round a floating-point price to cents. Non-finite or overflowing values become null."""
    return price.try_cast("decimal(10,2)")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))
