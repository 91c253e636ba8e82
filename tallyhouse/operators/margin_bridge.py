"""Month-over-month margin bridge by product category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, explode, expr, lit

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.numbers import COST_TYPE, ratio, sum_where
from tallyhouse.runtime import materialise

# Measures per product and month: units, revenue and cost of costed sales, and orphan-cost revenue.
_MEASURES = ("units", "revenue", "cost", "uncosted")


def build_monthly_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each month-over-month margin change into five effects that sum to it exactly.

    For a product with positive net units in both months, current units are valued at the previous
    month's average price and cost to derive the price, cost and volume effects. For any other
    product, the entire change is the assortment effect. The change in revenue from sales without
    a known cost is the uncosted effect.
    """
    has_cost = ~col("is_orphan_cost")
    monthly = materialise(
        sales.groupBy("sku", month_start("transaction_date")).agg(
            sum_where(has_cost, "quantity").alias("units"),
            sum_where(has_cost, "total_amount").alias("revenue"),
            sum_where(has_cost, expr("quantity * unit_cost")).alias("cost"),
            sum_where(~has_cost, "total_amount").alias("uncosted"),
        )
    )
    min_month, max_month = map(
        date_literal, monthly.agg(F.min("month_start"), F.max("month_start")).first()
    )
    # Emit each row twice: for its own month (age 0) and as the next month's baseline (age 1).
    exploded = monthly.withColumn("age", explode(array(lit(0), lit(1))))
    report_month = add_months("month_start", col("age"))
    month_over_month = (
        exploded.filter((report_month > min_month) & (report_month <= max_month))
        .groupBy("sku", report_month.alias("month_start"))
        .agg(
            *(sum_where(col("age") == 0, name).alias(name) for name in _MEASURES),
            *(
                sum_where(col("age") == 1, name).alias(f"old_{name}")
                for name in _MEASURES
            ),
        )
    )
    units, revenue, cost, uncosted = map(col, _MEASURES)
    old_units, old_revenue, old_cost, old_uncosted = (
        col(f"old_{name}") for name in _MEASURES
    )
    margin = revenue - cost
    old_margin = old_revenue - old_cost
    is_comparable = (units > 0) & (old_units > 0)
    baseline_revenue = _scale_by_units(old_revenue, units, old_units)
    baseline_cost = _scale_by_units(old_cost, units, old_units)
    metrics = {
        "previous_margin": F.sum(old_margin + old_uncosted),
        "price_effect": sum_where(is_comparable, revenue - baseline_revenue),
        "cost_effect": sum_where(is_comparable, baseline_cost - cost),
        "volume_effect": sum_where(
            is_comparable, baseline_revenue - baseline_cost - old_margin
        ),
        "assortment_effect": sum_where(~is_comparable, margin - old_margin),
        "uncosted_effect": F.sum(uncosted - old_uncosted),
        "gross_margin": F.sum(margin + uncosted),
    }
    return (
        month_over_month.join(products.select("sku", "category"), "sku")
        .groupBy("month_start", "category")
        .agg(*(metric.cast(COST_TYPE).alias(name) for name, metric in metrics.items()))
    )


def _scale_by_units(amount: Column, units: Column, old_units: Column) -> Column:
    """Return ``amount * units / old_units`` for positive units, rounded exactly to four decimals."""
    numerator = (amount * units).cast(COST_TYPE)
    # Divide the remainder separately to avoid losing decimal precision on large values.
    remainder = numerator % old_units
    return ((numerator - remainder) / old_units).cast(COST_TYPE) + ratio(
        remainder, old_units
    )
