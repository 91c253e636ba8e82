import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tallyhouse import Period, Policy, Thresholds, Warehouse
from tallyhouse.errors import MissingColumnsError
from tallyhouse.operators import facts, reconciliation, scope, stock
from tallyhouse.plans import dimensions, marts
from tallyhouse.plans.loads import load_fact
from tallyhouse.queries.margin import daily_margin_refresh
from tallyhouse.queries.reconciliation import reconciliation_scope_refresh
from tallyhouse.queries.stock import dense_stock_balance
from tallyhouse.schema import feeds, tables
from tests.builders import day, make_df, product, rows, make_sale

SCOPE = tables.RECONCILIATION_SCOPE


def make_movement_event(sku, day_number, quantity=1, drop=1):
    return {
        "sku": sku,
        "warehouse_id": "W1",
        "drop_date": day(drop),
        "movement_date": day(day_number),
        "quantity": quantity,
    }


def make_snapshot_event(sku, day_number, quantity, drop=1):
    return make_movement_event(sku, day_number, drop=drop) | {
        "snapshot_date": day(day_number),
        "snapshot_source": "ERP",
        "reported_qty": quantity,
    }


def make_stock_events(spark, records):
    movements = (record for record in records if "reported_qty" not in record)
    snapshots = (record for record in records if "reported_qty" in record)
    return reconciliation.stock_events(
        make_df(spark, tables.FACT_MOVEMENTS, movements),
        make_df(spark, tables.BRIDGE_SNAPSHOTS, snapshots),
    )


def test_margin_is_updated_only_for_changed_dates(spark, stocked):
    def load_sales_and_update(*sales):
        with stocked.transaction() as tx:
            if sales:
                load_fact(tx, facts.SALES, make_df(spark, feeds.TRANSACTIONS, sales))
            return marts.update_margin(tx)

    def read_mart(*columns):
        return rows(stocked.read(tables.DAILY_MARGIN), *columns)

    load_sales_and_update(make_sale("T1", quantity=3), make_sale("T2", drop=2))

    assert load_sales_and_update(make_sale("T3", drop=3, on=1, quantity=-1)) == [day(1)]
    assert load_sales_and_update() == []
    assert read_mart(
        "summary_date", "net_revenue", "total_cost", "return_cost", "gross_margin"
    ) == [
        (day(1), 20, 12, -4, 12),
        (day(2), 10, 4, 0, 6),
    ]

    def upsert_products_and_update(*products):
        with stocked.transaction() as tx:
            dimensions.upsert_products(tx, make_df(spark, feeds.PRODUCTS, products))
        return load_sales_and_update()

    load_sales_and_update(make_sale("T4", drop=4, sku="B"))
    assert (
        upsert_products_and_update(
            product("A", 5, brand="Renamed"), product("B", 5), product("C", 5)
        )
        == []
    )
    assert upsert_products_and_update(product("A", 6, category="Toys")) == [
        day(1),
        day(2),
    ]
    assert read_mart("category") == ["Tools", "Toys", "Toys"]


def test_repeated_margin_updates_do_not_rewrite_unchanged_dates(spark, stocked):
    mart = tables.DAILY_MARGIN
    with stocked.transaction() as tx:
        load_fact(
            tx,
            facts.SALES,
            make_df(spark, feeds.TRANSACTIONS, [make_sale("T1"), make_sale("T2", 2)]),
        )
        marts.update_margin(tx)
        first_load = tx.loads(mart)[0]
        first_day_rows = rows(tx.read(mart, [day(1)]))
        second_day_df = tx.read(mart, [day(2)])
        for _ in range(34):
            tx.replace_dates(mart, second_day_df, [day(2)])
        load_fact(
            tx, facts.SALES, make_df(spark, feeds.TRANSACTIONS, [make_sale("T3", 2)])
        )
        marts.update_margin(tx)

    assert (tx.loads(mart)[0], len(tx.loads(mart))) == (first_load, 36)
    assert rows(tx.read(mart, [day(1)])) == first_day_rows
    assert rows(tx.read(mart), "net_revenue") == [10, 20]


def test_empty_fact_table_clears_margin_mart(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(
            tables.DAILY_MARGIN,
            make_df(spark, tables.DAILY_MARGIN, [{"region": "North"}]),
        )
    assert daily_margin_refresh(spark, warehouse.root.uri).isEmpty()
    assert warehouse.read(tables.DAILY_MARGIN).isEmpty()


def test_variance_must_exceed_both_thresholds_to_alert(spark):
    expected = {
        (100, 100): "reconciled",
        (100, 80): "variance_above_threshold",
        (50, None): "no_erp_snapshot",
        (15, 10): "reconciled",
        (-16, -10): "variance_above_threshold",
        (1020, 1000): "reconciled",
        (103_004, 100_000): "reconciled",
        (103_005, 100_000): "variance_above_threshold",
        (-10, 0): "reconciled",
    }
    schema = {"derived_qty": "bigint", "reported_qty": "int"}
    positions_df = make_df(
        spark, schema, (dict(zip(schema, quantities)) for quantities in expected)
    )

    actual = reconciliation.with_variance(positions_df, Thresholds()).collect()

    assert {
        (row.derived_qty, row.reported_qty): row.alert_reason for row in actual
    } == expected
    with pytest.raises(MissingColumnsError, match="reported_qty"):
        reconciliation.with_variance(positions_df.drop("reported_qty"), Thresholds())


def compute_expected_scope(movements):
    """Compute the expected scope by refreshing after each drop from all movements loaded so far."""
    scope_by_sku = {}
    for drop in sorted({movement["drop_date"] for movement in movements}):
        loaded = (movement for movement in movements if movement["drop_date"] <= drop)
        sku_dates = [
            (movement["sku"], movement["movement_date"]) for movement in loaded
        ]
        as_of = max(movement_date for _, movement_date in sku_dates)
        active_skus = {
            sku
            for sku, movement_date in sku_dates
            if movement_date >= as_of - timedelta(days=90)
        }
        for sku in active_skus | scope_by_sku.keys():
            added_at, removed_at = scope_by_sku.get(sku, (as_of, None))
            scope_by_sku[sku] = added_at, (
                None if sku in active_skus else removed_at or as_of
            )
    return sorted(
        (sku, removed is None, added, removed)
        for sku, (added, removed) in scope_by_sku.items()
    )


@pytest.mark.parametrize("cuts", [(365,), (100, 101, 220, 290, 365)])
def test_batched_scope_refresh_matches_per_drop_refresh(spark, cuts):
    rng = random.Random(3)
    movements = [
        make_movement_event(
            f"K{rng.randrange(60)}",
            drop - rng.choice((0, 5, 30, 90, 95, 150)),
            drop=drop,
        )
        for drop in rng.choices(range(5, 365, 5), k=200)
    ]
    scope_records = []

    for start, end in zip((0, *cuts), cuts):
        batch = [
            movement
            for movement in movements
            if day(start) < movement["drop_date"] <= day(end)
        ]
        latest_dates_df = scope.get_latest_movement_dates(
            make_df(spark, tables.FACT_MOVEMENTS, batch)
        )
        scope_records = (
            scope.refresh(make_df(spark, SCOPE, scope_records), latest_dates_df, 90)
            .toArrow()
            .to_pylist()
        )

    actual = rows(
        make_df(spark, SCOPE, scope_records),
        "sku",
        "is_in_scope",
        "added_at",
        "removed_at",
    )
    assert actual == compute_expected_scope(movements)


def test_dense_balances_include_opening_balance_and_respect_scope(spark):
    movements = [
        make_movement_event("A", 1, 10),
        make_movement_event("A", 4, -3),
        make_movement_event("B", 4, 7),
        make_movement_event("C", 9),
    ]
    flows_df = stock.aggregate_daily_flows(
        make_df(spark, tables.FACT_MOVEMENTS, movements)
    )

    def compute_balances(**in_scope):
        scope_records = (
            make_movement_event(sku, 1) | {"is_in_scope": flag}
            for sku, flag in in_scope.items()
        )
        pairs_df = scope.get_pairs_to_reconcile(
            make_df(spark, SCOPE, scope_records), flows_df
        )
        dense_df = stock.compute_dense_balance(
            flows_df, pairs_df, Period(day(3), day(5))
        )
        balances_by_sku = {}
        for sku, _, quantity in rows(
            dense_df, "sku", "reconciliation_date", "derived_qty"
        ):
            balances_by_sku.setdefault(sku, []).append(quantity)
        return balances_by_sku

    assert compute_balances(A=False) == {
        "A": [10, 7, 7],
        "B": [0, 7, 7],
        "C": [0, 0, 0],
    }
    assert compute_balances(A=False, B=True, Z=True) == {"B": [0, 7, 7], "Z": [0, 0, 0]}
    with pytest.raises(ValueError, match="after its end"):
        dense_stock_balance(spark, "unread", day(2), day(1))


FIRST_DROP = [
    *(
        make_movement_event("OLD", 10, 5),
        make_movement_event("A", 12, 50),
        make_movement_event("A", 95, -8),
        make_movement_event("IDLE", 3, 30),
    ),
    *(
        make_snapshot_event("A", 20, 50),
        make_snapshot_event("A", 96, 42),
        make_snapshot_event("IDLE", 8, 1),
    ),
]


@pytest.mark.parametrize(
    "late",
    [
        pytest.param(
            [
                make_movement_event("A", 96, -20, 2),
                make_movement_event("IDLE", 104, 1, 2),
            ],
            id="scope changes",
        ),
        pytest.param([make_snapshot_event("A", 99, 0, 2)], id="after a gap"),
        pytest.param([make_movement_event("A", 1, 9, 2)], id="before the first day"),
    ],
)
def test_incremental_reconciliation_matches_full_rebuild(spark, warehouse, late):
    def refresh(records, new_events_df=None):
        with warehouse.transaction() as tx:
            restated_df = marts.reconcile_events(
                tx, make_stock_events(spark, records), new_events_df
            )
        mart_rows = rows(tx.read(tables.STOCK_RECONCILIATION).drop("refreshed_at"))
        return {row[:3]: row[3:] for row in mart_rows}, restated_df

    initial, _ = refresh(FIRST_DROP)
    updated, restated_df = refresh(FIRST_DROP + late, make_stock_events(spark, late))
    rebuilt, _ = refresh(FIRST_DROP + late)

    assert updated == rebuilt
    changed_keys = sorted(
        key for key in initial.keys() & rebuilt.keys() if initial[key] != rebuilt[key]
    )
    assert rows(restated_df, *reconciliation.POSITION_KEY) == changed_keys


def test_pair_leaves_and_reenters_scope_without_rewriting_files(spark, warehouse):
    mart = tables.STOCK_RECONCILIATION
    drops = [
        [
            make_movement_event("A", 1, 5),
            make_movement_event("B", 2, 7),
            make_movement_event("A", 50),
        ],
        [make_movement_event("A", 100)],
        [make_movement_event("B", 101, 2), make_movement_event("NEW", 40)],
    ]
    all_events, skus_per_drop, loads = [], [], []

    for drop in drops:
        all_events += drop
        with warehouse.transaction() as tx:
            marts.reconcile_events(
                tx, make_stock_events(spark, all_events), make_stock_events(spark, drop)
            )
        skus_per_drop.append(set(rows(tx.read(mart), "sku")))
        loads.append(tx.loads(mart))

    assert skus_per_drop == [{"A", "B"}, {"A"}, {"A", "B", "NEW"}]
    assert loads[2][:2] == loads[1] and loads[1][:1] == loads[0]
    restored_rows = rows(
        tx.read(mart).filter("sku = 'B'"), "reconciliation_date", "derived_qty"
    )
    assert restored_rows == list(zip(map(day, range(1, 102)), [0, *[7] * 99, 9]))


def test_dense_stock_balance_uses_stored_scope(spark, warehouse):
    movements_df = make_df(
        spark,
        tables.FACT_MOVEMENTS,
        [make_movement_event("IDLE", 1), make_movement_event("A", 100, 3)],
    )
    with warehouse.transaction() as tx:
        tx.append(tables.FACT_MOVEMENTS, movements_df)

    reconciliation_scope_refresh(spark, warehouse.root.uri)

    dense_df = dense_stock_balance(spark, warehouse.root.uri, day(99), day(100))
    assert rows(dense_df, "sku", "derived_qty") == [("A", 0), ("A", 3)]


def test_new_thresholds_apply_retroactively_and_empty_facts_clear_mart(
    spark, warehouse
):
    events_df = make_stock_events(
        spark, [make_movement_event("A", 1, 12), make_snapshot_event("A", 1, 10)]
    )
    empty_df = make_stock_events(spark, [])
    strict_warehouse = Warehouse(
        spark, warehouse.root.uri, Policy(thresholds=Thresholds(1, Decimal("0.1")))
    )

    def reconcile_and_get_flags(target, *args):
        with target.transaction() as tx:
            marts.reconcile_events(tx, *args)
        return rows(target.read(tables.STOCK_RECONCILIATION), "alert_flag")

    assert reconcile_and_get_flags(warehouse, events_df) == [False]
    assert (
        reconcile_and_get_flags(strict_warehouse, events_df, empty_df)
        == reconcile_and_get_flags(strict_warehouse, events_df)
        == [True]
    )
    assert rows(warehouse.read(tables.ALERTS), "affected_rows") == [1]
    assert reconcile_and_get_flags(strict_warehouse, empty_df) == []


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.rows.ROWS_PER_TASK", 100, raising=False)


def test_task_count_scales_with_mart_row_count(spark, warehouse, small_tasks):
    mart, all_events = tables.STOCK_RECONCILIATION, []
    for start, end in ((1, 10), (11, 20)):
        new_events = [
            make_movement_event(str(sku), day_number)
            for sku in range(200)
            for day_number in (start, end)
        ]
        all_events += new_events
        with warehouse.transaction() as tx:
            marts.reconcile_events(
                tx,
                make_stock_events(spark, all_events),
                make_stock_events(spark, new_events),
                alert=False,
            )

    files_df = tx.read_with_hidden(mart).selectExpr("input_file_name() AS file")
    assert max(rows(files_df.groupBy("file").count(), "count")) <= 200
    balance_counts = rows(tx.read(mart).groupBy("derived_qty").count())
    assert balance_counts == [(1, 1800), (2, 200), (3, 1800), (4, 200)]
