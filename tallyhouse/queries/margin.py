"""Daily margin mart refreshes, and sales and margin reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import date_literal, month_start, is_in_dates
from tallyhouse.operators import facts, margin, sales
from tallyhouse.operators.margin_bridge import build_monthly_bridge
from tallyhouse.operators.rows import get_latest_date
from tallyhouse.plans import backfill, marts
from tallyhouse.plans.star import Star
from tallyhouse.runtime import run_in_parallel, materialise
from tallyhouse.schema import tables
from tallyhouse.storage import Warehouse


def daily_margin_refresh(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the margin mart by day, region, store type and category from the sales fact table."""
    with backfill.open_with_facts(
        spark, folder, warehouse, facts.SALES
    ).transaction() as tx:
        marts.rebuild_margin(tx)
    return tx.read(tables.DAILY_MARGIN).drop(*tables.AUDIT_COLUMNS)


def margin_incremental_refresh(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the margin mart for the dates affected by the latest sales drop.

    ``was_refreshed`` marks those dates, showing how far back the drop's late-arriving sales go.
    """
    star = Star(spark, folder)
    if warehouse or star.stored:
        warehouse = warehouse or Warehouse(spark, folder)
        dates = backfill.load_latest_drop(
            warehouse, folder, marts.update_margin, facts.SALES
        )
    else:
        warehouse = Warehouse.scratch(spark)
        dates = _simulate_incremental_refresh(warehouse, star)
    was_refreshed = lit(True) if dates is None else is_in_dates("summary_date", dates)
    mart_df = warehouse.read(tables.DAILY_MARGIN).drop(*tables.AUDIT_COLUMNS)
    return mart_df.withColumn("was_refreshed", was_refreshed)


def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each category's monthly margin change by price, cost, volume and assortment."""
    star = Star(spark, folder)
    return build_monthly_bridge(star.sales, star.products)


def margin_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily margin by region and store type."""
    return margin.summarise_by_region(Star(spark, folder).daily_margin)


def category_margin_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product categories by gross margin."""
    return margin.rank_categories(Star(spark, folder).daily_margin)


def orphan_cost_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report where revenue was booked without a known cost."""
    return margin.summarise_orphan_exposure(Star(spark, folder).daily_margin)


def margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up margin by month, region and category, with subtotals and a grand total."""
    return margin.build_margin_rollup(Star(spark, folder).daily_margin)


def margin_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue and margin on holidays, weekends and weekdays, per store type."""
    star = Star(spark, folder)
    return margin.summarise_by_day_type(star.daily_margin, star.days)


def supplier_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue and margin by each product's supplier as of the sale date."""
    star = Star(spark, folder)
    return margin.summarise_by_supplier(star.sales, star.costs)


def top_products_by_margin(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Report the top products by margin for each store and month."""
    return margin.find_top_products(Star(spark, folder).sales, limit)


def below_cost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report below-cost sales by product and month."""
    return margin.summarise_below_cost_sales(Star(spark, folder).sales)


def cost_change_margin_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the margin impact of each cost change on subsequent sales."""
    star = Star(spark, folder)
    return margin.compute_cost_change_impact(star.sales, star.costs)


def sales_cost_pinning(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales whose cost at load time differs from their cost in the final cost history."""
    star = Star(spark, folder)
    return margin.find_point_in_time_cost_mismatches(star.uncosted_sales, star.costs)


def inactive_products(
    spark: SparkSession, folder: str, idle_days: int = 90
) -> DataFrame:
    """Report products that never sold, or had no sales in the last ``idle_days`` of data."""
    star = Star(spark, folder)
    last_sales_df = materialise(sales.get_last_sales(star.uncosted_sales))
    as_of = get_latest_date(last_sales_df, "last_transaction_date")
    return sales.find_inactive_products(star.products, last_sales_df, as_of, idle_days)


def approx_distinct_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily customer sketches per region and merge them into monthly distinct estimates."""
    star = Star(spark, folder)
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        daily_sketches_df = sales.build_customer_sketches(
            star.uncosted_sales, star.stores
        )
        stored_df = tx.replace(tables.CUSTOMER_SKETCHES, daily_sketches_df)
    return sales.estimate_distinct_customers(
        stored_df, month_start("summary_date"), "region"
    )


def _simulate_incremental_refresh(
    warehouse: Warehouse, star: Star
) -> list[date] | None:
    """Build the mart without the latest drop that adds sales, then load that drop incrementally."""
    with warehouse.transaction() as tx:
        sales_df, _, _ = run_in_parallel(
            tx.spark,
            lambda: materialise(star.sales),
            partial(tx.replace, tables.DIM_PRODUCT, star.products),
            partial(tx.replace, tables.DIM_STORE, star.stores),
        )
        in_latest_drop = col("drop_date") == date_literal(
            get_latest_date(sales_df, "drop_date")
        )
        tx.append(tables.FACT_SALES, sales_df.filter(~in_latest_drop))
        marts.rebuild_margin(tx)
    with warehouse.transaction() as tx:
        tx.append(tables.FACT_SALES, sales_df.filter(in_latest_drop))
        return marts.update_margin(tx)
