"""Stock reports: balances, movement matching and valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, matching, scope, stock, valuation
from tallyhouse.operators.rows import get_latest_date
from tallyhouse.plans.star import Star
from tallyhouse.policy import Period
from tallyhouse.runtime import materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.columns import create_empty_df
from tallyhouse.sources.landed import LandedFeeds


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Report current stock on hand by product and warehouse."""
    return stock.on_hand(Star(spark, folder).movements)


def running_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report net movement and running balance by product, warehouse and movement date."""
    return stock.running_balance(
        stock.aggregate_daily_flows(Star(spark, folder).movements)
    )


def dense_stock_balance(
    spark: SparkSession,
    folder: str,
    start: date = date(2026, 3, 1),
    end: date = date(2026, 4, 15),
    pair_scope: DataFrame | None = None,
) -> DataFrame:
    """Report end-of-day stock for every day from ``start`` to ``end``.

    Covers the active SKU-warehouse pairs in ``pair_scope``, which defaults to the stored
    reconciliation scope. If no pairs are active, falls back to every pair with a movement.
    """
    period = Period(start, end)
    star = Star(spark, folder)
    if pair_scope is None:
        empty_scope_df = create_empty_df(spark, tables.RECONCILIATION_SCOPE.columns)
        pair_scope = star.scope if star.stored else empty_scope_df
    flows_df = materialise(stock.aggregate_daily_flows(star.movements))
    return stock.compute_dense_balance(
        flows_df, scope.get_pairs_to_reconcile(pair_scope, flows_df), period
    )


def stock_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Report each month's change in stock, from opening to closing balance, by movement type."""
    return stock.compute_roll_forward(*_get_flows_and_latest_date(Star(spark, folder)))


def stock_out_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report contiguous stock-out periods by product and warehouse."""
    return stock.find_stock_out_periods(
        *_get_flows_and_latest_date(Star(spark, folder))
    )


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Report stock on hand by inbound date, assuming FIFO."""
    return stock.compute_fifo_ageing(*_get_flows_and_latest_date(Star(spark, folder)))


def stock_cover(spark: SparkSession, folder: str, window_days: int = 28) -> DataFrame:
    """Report days of stock cover by product and warehouse, based on the recent sales rate."""
    return stock.days_of_cover(
        *_get_flows_and_latest_date(Star(spark, folder)), window_days
    )


def inventory_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Report month-end stock value by warehouse and category."""
    return _compute_month_end_value(Star(spark, folder))


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Report inventory turnover and margin by month and category."""
    star = Star(spark, folder)
    return valuation.compute_turnover(_compute_month_end_value(star), star.daily_margin)


def moving_average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Report moving average cost and stock value by product and warehouse."""
    star = Star(spark, folder)
    return valuation.compute_moving_average_cost(
        stock.aggregate_daily_flows(star.movements), star.costs
    )


def movements_from_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each raw sale's expected stock movement at the store's home warehouse."""
    cleaned_df = cleaning.clean_transactions(
        LandedFeeds(spark, folder).read(feeds.TRANSACTIONS)
    )
    return matching.derive_movements_from_sales(cleaned_df, Star(spark, folder).stores)


def sale_movement_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales with missing, duplicate or mismatched movements, and orphan sale movements."""
    star = Star(spark, folder)
    return matching.find_mismatched_sales(star.uncosted_sales, star.movements)


def transfer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the outbound and inbound movements of each warehouse transfer match."""
    return matching.match_transfers(Star(spark, folder).movements)


def _compute_month_end_value(star: Star) -> DataFrame:
    roll_forward_df = stock.compute_roll_forward(*_get_flows_and_latest_date(star))
    return valuation.compute_month_end_value(roll_forward_df, star.costs, star.products)


def _get_flows_and_latest_date(star: Star) -> tuple[DataFrame, date | None]:
    """Return the daily stock flows and the latest movement date."""
    flows_df = materialise(stock.aggregate_daily_flows(star.movements))
    return flows_df, get_latest_date(flows_df, "movement_date")
