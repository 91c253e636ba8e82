from decimal import Decimal

from tallyhouse.operators import cleaning
from tallyhouse.plans import histories
from tallyhouse.schema import feeds, tables
from tests.builders import cost, day, make_df, make_movement, rows, make_sale, snapshot


def test_deduplicates_within_each_drop_before_validating(spark):
    raw = [
        make_sale("T1", store_id=None),
        make_sale("T1", quantity=2),
        make_sale("T1", drop=2, quantity=-3, sku=" a", total_amount=Decimal(1)),
        make_sale(None),
        make_sale(None),
    ]
    raw = make_df(spark, feeds.TRANSACTIONS, raw)

    cleaned_df = cleaning.clean_transactions(raw)

    assert rows(cleaned_df, "drop_date", "sku", "total_amount", "is_return") == [
        (day(2), "A", -30, True)
    ]
    assert rows(cleaning.count_removed_rows_by_step({feeds.TRANSACTIONS: raw})) == [
        ("transactions", day(1), 4, 2, 2, 0, 0),
        ("transactions", day(2), 1, 0, 0, 0, 1),
    ]


def test_cleaning_keeps_wrong_signs_and_duplicate_snapshots(spark):
    movements = [
        make_movement("M1", 5, movement_type="sale_out"),
        make_movement("M2", None),
    ]
    snapshots = [snapshot(0), snapshot(0), snapshot(-2), snapshot(None)]

    movements_df = cleaning.clean_movements(make_df(spark, feeds.MOVEMENTS, movements))
    assert rows(movements_df, "quantity") == [5]
    snapshots_df = cleaning.clean_snapshots(make_df(spark, feeds.SNAPSHOTS, snapshots))
    assert rows(snapshots_df, "reported_qty") == [-2, 0, 0]


def test_non_positive_costs_are_quarantined(spark, warehouse):
    raw = [cost("a", 0), cost("A", 5), cost("B", 2), cost("C", None)]

    with warehouse.transaction() as tx:
        cleaned_df = histories.clean_cost_lists(tx, make_df(spark, feeds.COSTS, raw))

    assert rows(cleaned_df, "sku") == ["B"]
    assert rows(warehouse.read(tables.QUARANTINE), "source", "reason") == [
        ("costs", "non_positive_cost")
    ]
