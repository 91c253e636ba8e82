"""Valuation of stock and stock variances at point-in-time cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last_day,
    lit,
    sort_array,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import COST_TYPE, ratio, sum_where
from tallyhouse.operators.costs import with_cost
from tallyhouse.operators.stock import cumulative_pair_window
from tallyhouse.schema.tables import PAIR_KEY


def compute_month_end_value(
    roll_forward: DataFrame, costs: DataFrame, products: DataFrame
) -> DataFrame:
    """Value the closing stock of a monthly roll-forward per warehouse and category."""
    positions = roll_forward.select(
        *PAIR_KEY, last_day("month_start").alias("valuation_date"), "closing_qty"
    )
    has_cost = isnotnull("unit_cost")
    return (
        with_cost(positions, costs, "valuation_date")
        .join(products.select("sku", "category"), "sku")
        .groupBy("valuation_date", "warehouse_id", "category")
        .agg(
            count("*").alias("positions"),
            F.sum("closing_qty").alias("units"),
            sum_where(has_cost, expr("closing_qty * unit_cost"))
            .cast(COST_TYPE)
            .alias("stock_value"),
            sum_where(~has_cost, "closing_qty").alias("uncosted_units"),
        )
    )


def compute_turnover(month_end_values: DataFrame, daily_margin: DataFrame) -> DataFrame:
    """Compute monthly inventory turnover and gross margin return on inventory per category.

    ``turns`` is the cost of goods sold and ``margin_return`` is the gross margin, each divided by
    the average of the month's opening and closing stock value. Both are null unless that average
    is positive.

    Args:
        month_end_values: Output of :func:`compute_month_end_value`.
        daily_margin: The daily margin mart.
    """
    join_keys = ["month_start", "category"]
    category_window = Window.partitionBy("category").orderBy("month_start")
    opening_value = lag("closing", default=0).over(category_window)
    monthly_stock = (
        month_end_values.groupBy(month_start("valuation_date"), "category")
        .agg(F.sum("stock_value").alias("closing"))
        .withColumn(
            "average_stock_value",
            ((opening_value + col("closing")) / 2).cast(COST_TYPE),
        )
    )
    monthly_sales = daily_margin.groupBy(month_start("summary_date"), "category").agg(
        expr("sum(total_cost + return_cost)").alias("cost_of_sales"),
        F.sum("gross_margin").alias("gross_margin"),
    )
    positive_stock_value = expr(
        "if(average_stock_value > 0, average_stock_value, NULL)"
    )
    return (
        monthly_stock.join(monthly_sales, join_keys, "full")
        .select(*join_keys, "average_stock_value", "cost_of_sales", "gross_margin")
        .fillna(0)
        .withColumns(
            {
                "turns": ratio(col("cost_of_sales"), positive_stock_value),
                "margin_return": ratio(col("gross_margin"), positive_stock_value),
            }
        )
    )


def compute_variance_value(reconciliation: DataFrame, costs: DataFrame) -> DataFrame:
    """Value each day's flagged shortages and surpluses per warehouse."""
    is_shortage = expr("reported_qty < derived_qty")
    variance_value = expr("abs_variance * unit_cost")
    return (
        with_cost(reconciliation.filter("alert_flag"), costs, "reconciliation_date")
        .groupBy("reconciliation_date", "warehouse_id")
        .agg(
            count("*").alias("alert_positions"),
            count_if(isnull("unit_cost")).alias("uncosted_positions"),
            sum_where(is_shortage, "abs_variance").alias("short_units"),
            sum_where(~is_shortage, "abs_variance").alias("surplus_units"),
            sum_where(is_shortage, variance_value).cast(COST_TYPE).alias("short_value"),
            sum_where(~is_shortage, variance_value)
            .cast(COST_TYPE)
            .alias("surplus_value"),
        )
    )


def compute_moving_average_cost(flows: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each pair's moving average cost, weighted by the stock on hand before each receipt.

    Negative stock has zero weight, and receipts with no known cost leave the average unchanged.
    The aggregation uses daily totals, so the collected array has at most one entry per day.
    """
    opening_qty = greatest(
        F.sum("daily_qty").over(cumulative_pair_window("movement_date"))
        - col("daily_qty"),
        lit(0),
    )
    costed_flows = with_cost(flows, costs, "movement_date").withColumn(
        "held", opening_qty
    )
    receipt = when(
        expr("receipt_qty > 0 AND unit_cost IS NOT NULL"),
        expr(
            "struct(movement_date, held, receipt_qty, CAST(unit_cost AS double) AS cost)"
        ),
    )
    pairs = costed_flows.groupBy(*PAIR_KEY).agg(
        F.sum("daily_qty").alias("on_hand"),
        aggregate(
            sort_array(collect_list(receipt)),
            lit(None).cast("double"),
            _update_average_cost,
        ).alias("average_cost"),
    )
    return pairs.withColumn("stock_value", expr("on_hand * average_cost"))


def _update_average_cost(average: Column, day: Column) -> Column:
    opening_qty = day["held"]
    receipt_qty = day["receipt_qty"]
    cost = day["cost"]
    return coalesce(
        (opening_qty * average + receipt_qty * cost) / (opening_qty + receipt_qty), cost
    )
