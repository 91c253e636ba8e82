"""Tests for models and approximate queries: held-out accuracy, data leakage and error bounds."""

import random
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.dates import month_start
from tallyhouse.models import alert_risk, cost_estimate, demand
from tallyhouse.operators import reconciliation, sales
from tallyhouse.queries import models, sql
from tallyhouse.queries.margin import approx_distinct_customers
from tallyhouse.queries.reconciliation import approx_variance_quantiles
from tallyhouse.schema import tables
from tests.builders import day, make_df, write_feeds, rows
from tests.cross_check import run_sql


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def test_cost_estimates_outperform_global_ratio_baseline(spark, sample):
    estimates = models.missing_cost_estimate(spark, sample).collect()
    held_out = [row for row in estimates if row.actual_cost]

    def compute_mape(column):
        return fmean(abs(row[column] / float(row.actual_cost) - 1) for row in held_out)

    assert len(held_out) >= 20 and all(row.sku[-1] in "05" for row in held_out)
    assert compute_mape("estimated_cost") <= 0.8 * compute_mape("baseline_cost")
    assert all(row.estimated_cost > 0 for row in estimates)


def test_cost_estimates_ignore_held_out_costs_and_handle_unseen_groups(spark):
    catalog = [
        ("T1", "Tools", 10),
        ("T2", "Tools", 20),
        ("H", "Tools", 30),
        ("NEW", "", 8),
    ]
    products_df = make_df(
        spark,
        tables.DIM_PRODUCT,
        (
            {
                "sku": sku,
                "category": category,
                "brand": category,
                "list_price": Decimal(price),
            }
            for sku, category, price in [*catalog, ("FREE", "Tools", 0)]
        ),
    )

    def get_estimates(**known_costs):
        costs = (
            {"sku": sku, "unit_cost": cost, "is_current": True}
            for sku, cost in known_costs.items()
        )
        costs = make_df(spark, tables.DIM_PRODUCT_COST, costs)
        result_df = cost_estimate.estimate_costs(products_df, costs, col("sku") == "H")
        return dict(rows(result_df, "sku", "estimated_cost"))

    assert get_estimates(T1=5, T2=10, H=1) == get_estimates(T1=5, T2=10, H=999)
    assert get_estimates(T1=5, T2=10) == pytest.approx({"H": 15, "NEW": 4})
    assert get_estimates(H=1) == {}


def test_forecast_outperforms_daily_mean_baseline(spark, sample):
    forecast = models.demand_forecast(spark, sample).collect()

    def sum_absolute_errors(column):
        return sum(abs(row[column] - row.actual_units) for row in forecast)

    assert len(forecast) == 14 * len({row.sku for row in forecast}) >= 1400
    assert sum_absolute_errors("forecast_units") <= 0.97 * sum_absolute_errors(
        "baseline_units"
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    def run_backtest(last_day, horizon_factor, *extra_sales):
        days = range(1, last_day + 1)
        daily_sales = [
            ("A", n, (1 + n % 7) * (horizon_factor if n > 28 else 1)) for n in days
        ]
        records = (
            {
                "sku": sku,
                "transaction_date": day(sale_day),
                "quantity": units,
                "is_return": units < 0,
            }
            for sku, sale_day, units in [
                *daily_sales,
                *extra_sales,
                ("A", 99, -5),
                ("TOO NEW", last_day, 1),
            ]
        )
        result_df = demand.backtest(make_df(spark, tables.FACT_SALES, records))
        return rows(
            result_df,
            "forecast_date",
            "actual_units",
            "baseline_units",
            "forecast_units",
        )

    original = run_backtest(42, 1)
    doubled = run_backtest(42, 2)

    assert original == [
        (day(n), 1 + n % 7, 4, pytest.approx(1 + n % 7)) for n in range(29, 43)
    ]
    assert doubled == [
        (date, 2 * actual, *estimates) for date, actual, *estimates in original
    ]
    assert run_backtest(14, 1) == []
    with_outlier = run_backtest(42, 1, ("A", 20, 5000))
    assert [row[3] for row in with_outlier] == pytest.approx(
        [row[3] for row in original], 0.1
    )


def test_risk_ranks_alerting_pairs_above_non_alerting_pairs(spark, sample):
    scores = models.stock_alert_risk(spark, sample).collect()
    positives = [row.risk for row in scores if row.had_alert]
    negatives = [row.risk for row in scores if not row.had_alert]

    assert min(len(positives), len(negatives)) >= 25
    assert all(0 <= row.risk <= 1 for row in scores)
    assert (
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        >= 0.6
    )


def test_risk_has_no_leakage_from_prediction_week(spark):
    def run_backtest(n_days, last_week_alert_sku):
        records = (
            {
                "sku": sku,
                "warehouse_id": "W1",
                "reconciliation_date": day(n),
                "reported_qty": None if sku == "UNREPORTED" else 1,
                "alert_flag": sku
                == (last_week_alert_sku if n > n_days - 7 else "DRIFTING"),
            }
            for sku in ("DRIFTING", "QUIET", "UNREPORTED")
            for n in range(1, n_days + 1)
        )
        mart_df = make_df(spark, tables.STOCK_RECONCILIATION, records)
        return {
            row.sku: row for row in alert_risk.backtest(mart_df, day(n_days)).collect()
        }

    original = run_backtest(30, "DRIFTING")
    swapped = run_backtest(30, "QUIET")

    assert all(original[sku].risk == swapped[sku].risk for sku in original)
    assert original["DRIFTING"].risk > original["QUIET"].risk
    assert (swapped["DRIFTING"].earlier_alerts, swapped["DRIFTING"].had_alert) == (
        23,
        False,
    )
    assert {row.risk for row in run_backtest(5, "QUIET").values()} == {
        alert_risk.DEFAULT_RISK
    }


def test_daily_sketches_count_returning_customers_once(spark):
    visits = [(1, "C1"), (2, "C1"), (2, "c1"), (3, ""), (3, None), (40, "C1")]
    records = (
        {
            "transaction_date": day(n),
            "customer_id": customer,
            "store_id": "S1",
            "is_return": False,
        }
        for n, customer in visits
    )
    stores_df = make_df(spark, tables.DIM_STORE, [{"store_id": "S1"}])
    sketches_df = sales.build_customer_sketches(
        make_df(spark, tables.FACT_SALES, records), stores_df
    )

    monthly_df = sales.estimate_distinct_customers(
        sketches_df, month_start("summary_date"), "region"
    )
    assert rows(monthly_df) == [(day(1), "Unknown", 4, 3), (day(32), "Unknown", 1, 1)]
    assert rows(sales.estimate_distinct_customers(sketches_df)) == [(5, 3)]


def assert_quantiles(actual, positions):
    groups = defaultdict(list)
    for position in positions:
        if position["abs_variance"]:
            month = position["reconciliation_date"].replace(day=1)
            groups[position["warehouse_id"], month].append(position["abs_variance"])
    assert [row[:3] for row in actual] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for warehouse_id, month, size, *estimates in actual:
        values = groups[warehouse_id, month]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert sum(value < estimate for value in values) / size <= quantile + 0.005
            assert sum(value <= estimate for value in values) / size >= quantile - 0.005


def test_variance_quantiles_are_within_tolerance_for_small_and_large_groups(spark):
    rng = random.Random(5)
    positions = [
        {
            "warehouse_id": f"W{size}",
            "reconciliation_date": day(1),
            "abs_variance": (
                rng.choice((0, 1, rng.randrange(2**40))) if size > 9 else n + 1
            ),
        }
        for size in (1, 2, 3, 10, 101, 60_000)
        for n in range(size)
    ]
    mart_df = make_df(spark, tables.STOCK_RECONCILIATION, positions)
    assert_quantiles(
        rows(reconciliation.estimate_variance_quantiles(mart_df)), positions
    )


@pytest.mark.parametrize(
    "query",
    [models.missing_cost_estimate, models.demand_forecast, models.stock_alert_risk],
)
def test_models_return_no_rows_for_empty_input(spark, tmp_path, query):
    assert query(spark, write_feeds(spark, tmp_path).folder).isEmpty()
