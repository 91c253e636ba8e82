"""Sales fact queries that need no cost data: inactive products and distinct customer counts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.margin import get_store_labels

# A sketch has 2 ** 14 buckets: at most 16 kB, with a standard error below 1%.
SKETCH_PRECISION = 14


def get_last_sales(sales: DataFrame) -> DataFrame:
    """Return each SKU's latest sale date, and its latest transaction date including returns."""
    return sales.groupBy("sku").agg(
        expr("max(transaction_date) FILTER (WHERE NOT is_return)").alias(
            "last_sale_date"
        ),
        F.max("transaction_date").alias("last_transaction_date"),
    )


def find_inactive_products(
    products: DataFrame,
    last_sales: DataFrame,
    as_of: date | None,
    min_idle_days: int = 90,
) -> DataFrame:
    """Find products that have never sold, or have not sold for at least ``min_idle_days``.

    ``last_sales`` is the output of :func:`get_last_sales`.
    """
    days_idle = date_diff(date_literal(as_of), "last_sale_date")
    return (
        products.join(last_sales, "sku", "left")
        .select(
            "sku",
            "category",
            "is_active",
            "last_sale_date",
            days_idle.alias("days_idle"),
        )
        .filter(f"days_idle IS NULL OR days_idle >= {min_idle_days}")
    )


def build_customer_sketches(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of non-null customer IDs per day and region, excluding returns.

    Daily distinct counts are not additive, but sketches can be merged over any longer period.
    """
    return (
        sales.filter("NOT is_return AND customer_id IS NOT NULL")
        .join(get_store_labels(stores), "store_id")
        .groupBy(col("transaction_date").alias("summary_date"), "region")
        .agg(
            count("*").alias("sales_count"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_customers(
    sketches: DataFrame, *group_key: Column | str
) -> DataFrame:
    """Estimate distinct customers per group by merging the daily sketches."""
    return sketches.groupBy(*group_key).agg(
        F.sum("sales_count").alias("sales_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
    )
