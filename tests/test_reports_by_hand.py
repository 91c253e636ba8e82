"""Report tests on a small synthetic dataset with hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse import Warehouse, backfill, queries
from tests.builders import (
    cost,
    day,
    write_feeds,
    make_movement,
    product,
    rows,
    make_sale,
    site,
    snapshot,
)

JANUARY, FEBRUARY = day(1), day(32)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Backfill a sample warehouse and return a function that runs a report by name.

    SKU A costs 4, rising to 5 in February. B costs 12, and C has no cost. Day 1 is a holiday.
    """
    base_dir = tmp_path_factory.mktemp("by-hand")

    def make_transfer_leg(
        movement_id, movement_type, quantity, day_number, **overrides
    ):
        return make_movement(
            movement_id,
            quantity,
            day_number,
            sku="B",
            movement_type=movement_type,
            **overrides
        )

    def make_task_run(attempt, status):
        timestamps = (
            datetime(2026, 1, 1, 2, attempt, second) for second in (0, 10 * attempt)
        )
        task_fields = {
            "dag_id": "job",
            "dag_run_id": "run",
            "task_id": "load",
            "status": status,
        }
        return {
            "run_id": attempt,
            **task_fields,
            **dict(zip(("started_at", "finished_at"), timestamps)),
        }

    source = write_feeds(
        spark,
        base_dir / "feeds",
        products=map(product, "ABC"),
        stores=map(site, ("S1", "W1", "W2")),
        costs=[cost("A", 4), cost("B", 12), cost("A", 5, 32), cost("B", 12, 32)],
        declared_changes=[cost("B", None, 32, change_kind="unit_cost")],
        transactions=[
            make_sale("T1", quantity=2, total_amount=Decimal(21)),
            make_sale("T2", 5, on=3, total_amount=Decimal(7)),
            make_sale("T3", 5, sku="B", total_amount=Decimal(10)),
            make_sale("T4", 30, on=33, quantity=4, unit_price=Decimal(11)),
            make_sale("T5", 33, sku="C"),
        ],
        movements=[
            make_movement("M1", 50),
            make_transfer_leg("M2", "transfer_out", -5, 2, reference_id="TRF1"),
            make_transfer_leg(
                "M3", "transfer_in", 4, 4, reference_id="TRF1", warehouse_id="W2"
            ),
        ],
        snapshots=[snapshot(40, 2), snapshot(30, 4), snapshot(50, 5), snapshot(60, 6)],
        branch_runs=[make_task_run(1, "FAILED"), make_task_run(2, "SUCCESS")],
    )
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    backfill(warehouse, source)

    def run_report(name, on_feeds=False, **kwargs):
        input_path = source.folder if on_feeds else warehouse.root.uri
        return queries.discover_queries()[name](spark, input_path, **kwargs)

    return run_report


def test_margin_bridge(report):
    # A goes from 3 units (price 10, cost 4) to 4 units (price 11, cost 5). B's loss of 2 ends, and C adds 10.
    assert rows(report("margin_bridge")) == [
        (FEBRUARY, "Tools", 16, 4, -4, 6, 2, 10, 34)
    ]


def test_margin_by_day_type(report):
    assert rows(
        report("margin_by_day_type"), "day_type", "net_revenue", "gross_margin"
    ) == [
        ("holiday", 20, 12),
        ("weekday", 64, 32),
        ("weekend", 10, 6),
    ]


def test_margin_rollup(report):
    actual = rows(
        report("margin_rollup"), "month_start", "region", "category", "gross_margin"
    )
    assert actual == [
        (month, region, category, margin)
        for month, margin in ((None, 50), (JANUARY, 16), (FEBRUARY, 34))
        for region in (None, "North")
        for category in (None, "Tools")
    ]


def test_late_arrival_profile(report):
    result_df = (
        report("late_arrival_profile").filter("feed = 'transactions'").drop("feed")
    )
    assert rows(result_df) == [
        (JANUARY, 0, 2, Decimal("0.6667")),
        (JANUARY, 2, 1, 1),
        (FEBRUARY, -3, 1, Decimal("0.5")),
        (FEBRUARY, 0, 1, 1),
    ]


def test_till_total_audit(report):
    assert rows(report("till_total_audit", on_feeds=True)) == [
        ("S1", JANUARY, 3, 2, 1, 3),
        ("S1", FEBRUARY, 0, 0, 0, 0),
    ]


def test_variance_streaks(report):
    assert rows(report("variance_streaks")) == [
        ("A", "W1", day(2), day(4), 2, 20, -20, False),
        ("A", "W1", day(6), day(6), 1, 10, 10, True),
    ]


def test_variance_threshold_sweep(report):
    thresholds = {"units": (5, 10), "shares": (Decimal("0.1"), Decimal("0.7"))}
    result_df = report(
        "variance_threshold_sweep", start=day(3), end=day(9), **thresholds
    )
    # From day 3, A's absolute variances are 20 (30 reported), 0, and 10 (60 reported). W2 has no snapshots.
    assert [row[3:] for row in rows(result_df)] == [
        *((3, 2, 1, 30), (3, 0, 0, 0), (3, 1, 1, 20), (3, 0, 0, 0)),
        *[(0, 0, 0, 0)] * 4,
    ]
    with pytest.raises(ValueError, match="after its end"):
        report("variance_threshold_sweep", start=day(2), end=day(1))


def test_below_cost_sales(report):
    assert rows(report("below_cost_sales")) == [("B", JANUARY, 1, 1, 1, 2)]


def test_inventory_turnover(report):
    # January opens with no stock and closes with 50 of A at 4 and -1 of B at 12, so the average value is 94.
    assert rows(report("inventory_turnover")) == [
        (JANUARY, "Tools", 94, 24, 16, Decimal("0.2553"), Decimal("0.1702")),
        (FEBRUARY, "Tools", 0, 20, 34, None, None),
    ]


def test_transfer_match(report):
    assert rows(report("transfer_match")) == [
        ("TRF1", "B", 5, 4, day(2), day(4), 2, "short")
    ]


def test_sales_cost_pinning(report):
    result_df = report("sales_cost_pinning", on_feeds=True)
    assert rows(result_df) == [("T4", day(30), day(33), "A", 4, 4, 5, -4)]


def test_declared_change_check(report):
    assert rows(report("declared_change_check", on_feeds=True)) == [
        (FEBRUARY, "A", "unit_cost", "undeclared"),
        (FEBRUARY, "B", "unit_cost", "unfounded"),
    ]


def test_task_health(report):
    assert rows(report("task_health", on_feeds=True)) == [
        ("load", 1, 2, 1, 0, 0, 1, 20)
    ]
