"""Model queries that return predictions alongside held-out actual values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, right

from tallyhouse.models import alert_risk, cost_estimate, demand
from tallyhouse.plans.star import Star

# SKUs with these suffixes are excluded from cost model training: a deterministic ~20% holdout.
HOLDOUT_SUFFIXES = ("0", "5")


def missing_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unit costs from price, category and brand, for uncosted and held-out products."""
    star = Star(spark, folder)
    is_holdout = right("sku", lit(1)).isin(*HOLDOUT_SUFFIXES)
    return cost_estimate.estimate_costs(star.products, star.costs, is_holdout)


def demand_forecast(
    spark: SparkSession, folder: str, horizon_days: int = 14
) -> DataFrame:
    """Backtest each product's daily unit forecast on the last ``horizon_days`` of data."""
    return demand.backtest(Star(spark, folder).uncosted_sales, horizon_days)


def stock_alert_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each SKU-warehouse pair's stock alert probability on the last week of data."""
    star = Star(spark, folder)
    return alert_risk.backtest(star.reconciliation, star.stock_extent.last_day)
