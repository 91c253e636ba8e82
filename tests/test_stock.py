"""Stock tests for one SKU's first three months at one warehouse, with hand-calculated results."""

from decimal import Decimal

import pytest

from tallyhouse.operators import matching, stock, valuation
from tallyhouse.schema import tables
from tests.builders import day, make_df, rows

LAST_DAY = day(70)
SAMPLE_MOVEMENTS = [
    (1, "receipt", 10),
    (5, "sale_out", -12),
    (8, "receipt", 6),
    (20, "receipt", 4),
    (70, "sale_out", -2),
]


@pytest.fixture(scope="module")
def flows(spark):
    stock_key = {"sku": "A", "warehouse_id": "W1"}
    movements = (
        {
            **stock_key,
            "movement_date": day(day_number),
            "movement_type": movement_type,
            "quantity": quantity,
        }
        for day_number, movement_type, quantity in SAMPLE_MOVEMENTS
    )
    return stock.aggregate_daily_flows(make_df(spark, tables.FACT_MOVEMENTS, movements))


@pytest.fixture(scope="module")
def costs(spark):
    """Return the SKU's cost history: 1 from day 1, 2 from day 8, 5 from day 20, none from day 65."""
    versions = (
        {
            "cost_key": start,
            "sku": "A",
            "unit_cost": unit_cost,
            "effective_from": day(start),
            "effective_to": day(end),
        }
        for start, end, unit_cost in [(1, 8, 1), (8, 20, 2), (20, 65, 5)]
    )
    return make_df(spark, tables.DIM_PRODUCT_COST, versions)


def test_month_without_movements_carries_balance_forward(flows):
    roll_forward_df = stock.compute_roll_forward(flows, LAST_DAY)
    assert rows(
        roll_forward_df, "month_start", "opening_qty", "sale_out_qty", "closing_qty"
    ) == [
        (day(1), 0, -12, 8),
        (day(32), 8, 0, 8),
        (day(60), 8, -2, 6),
    ]


def test_stock_out_ends_day_before_next_receipt(flows):
    stock_outs_df = stock.find_stock_out_periods(flows, LAST_DAY)
    assert rows(stock_outs_df) == [("A", "W1", day(5), day(7), 3, -2, False)]


def test_fifo_ageing_allocates_remaining_stock_to_latest_receipts(flows):
    layers_df = stock.compute_fifo_ageing(flows, LAST_DAY)
    assert rows(layers_df, "age_days", "units_left") == [(50, 4), (62, 2)]


def test_days_of_cover_counts_only_recent_sales(flows):
    assert rows(stock.days_of_cover(flows, LAST_DAY)) == [
        ("A", "W1", 6, 2, Decimal("84.0"))
    ]


def test_moving_average_cost_resets_after_negative_stock(flows, costs):
    assert rows(valuation.compute_moving_average_cost(flows, costs)) == [
        ("A", "W1", 6, 3.5, 21.0)
    ]


def test_uncosted_stock_is_counted_but_not_valued(spark, flows, costs):
    products_df = make_df(
        spark, tables.DIM_PRODUCT, [{"sku": "A", "category": "Tools"}]
    )
    valuation_df = valuation.compute_month_end_value(
        stock.compute_roll_forward(flows, LAST_DAY), costs, products_df
    )
    assert rows(valuation_df, "valuation_date", "stock_value", "uncosted_units") == [
        (day(31), 40, 0),
        (day(59), 40, 0),
        (day(90), 0, 6),
    ]


def test_detects_each_sale_movement_mismatch_type(spark):
    sales = ({"transaction_id": f"TXN{i}", "sku": "A", "quantity": 1} for i in range(5))
    movement_data = [
        (0, "A", -1),
        (2, "A", -1),
        (2, "A", -1),
        (3, "B", -9),
        (4, "A", -2),
        (5, "A", -1),
    ]
    movements = (
        {
            "reference_id": f"TXN{i}",
            "sku": sku,
            "quantity": quantity,
            "movement_type": "sale_out",
        }
        for i, sku, quantity in movement_data
    )

    mismatches_df = matching.find_mismatched_sales(
        make_df(spark, tables.FACT_SALES, sales),
        make_df(spark, tables.FACT_MOVEMENTS, movements),
    )

    assert rows(mismatches_df, "transaction_id", "problem") == [
        ("TXN1", "no_movement"),
        ("TXN2", "several_movements"),
        ("TXN3", "wrong_sku"),
        ("TXN4", "wrong_quantity"),
        ("TXN5", "no_sale"),
    ]
