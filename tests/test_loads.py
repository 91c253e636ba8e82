import json
from datetime import date, datetime

import pytest

from tallyhouse import Period, Policy, Warehouse
from tallyhouse.operators import facts
from tallyhouse.operators.rows import in_range_of
from tallyhouse.plans import audit, staging
from tallyhouse.plans.backfill import initialise
from tallyhouse.plans.loads import DropLoadResult, load_fact
from tallyhouse.queries.quality import orphan_sku_alerts
from tallyhouse.schema import feeds, tables
from tests.builders import (
    cost,
    day,
    make_df,
    write_feeds,
    make_movement,
    rows,
    make_sale,
    snapshot,
)


def load(warehouse, spec, records, **options):
    with warehouse.transaction() as tx:
        return load_fact(
            tx, spec, make_df(warehouse.spark, spec.feed, records), **options
        )


def test_sales_load_is_idempotent_for_valid_and_rejected_rows(stocked):
    first_batch = [
        make_sale("T1"),
        make_sale("T2", sku="B"),
        make_sale("T3", quantity=0),
        make_sale("T4", sku="NOWHERE"),
        make_sale("T5", store_id="s1"),
        make_sale("T6", transaction_date="31/12/2025"),
    ]
    second_batch = [
        make_sale("T1", drop=2, quantity=9),
        make_sale("T3", drop=2, quantity=3),
    ]

    assert load(stocked, facts.SALES, first_batch) == [
        DropLoadResult(day(1), 3, 1, True, 2, 1)
    ]
    initial_rows = rows(stocked.read(tables.FACT_SALES))
    assert [
        result.rows_added
        for result in load(stocked, facts.SALES, first_batch + second_batch)
    ] == [0, 1]

    sales_df = stocked.read(tables.FACT_SALES)
    assert rows(sales_df)[:2] == initial_rows
    assert rows(
        sales_df, "transaction_id", "quantity", "unit_cost", "is_orphan_cost"
    ) == [
        ("T1", 1, 4, False),
        ("T2", 1, 0, True),
        ("T3", 3, 4, False),
    ]
    assert rows(stocked.read(tables.QUARANTINE), "reason") == [
        "not_zero(quantity)",
        "unknown_date",
        "unknown_product",
        "unknown_site",
    ]
    (alert,) = stocked.read(tables.ALERTS).collect()
    assert (alert.alert_severity, alert.affected_table) == (
        "ERROR",
        "warehouse.fact_sales",
    )
    assert json.loads(alert.sample_values)["sample_rows"][0]["transaction_id"] == "T3"


def test_rejected_drop_adds_no_rows_and_its_keys_can_be_loaded_later(stocked):
    records = [
        make_movement("M1", 1),
        make_movement("M2", 5, movement_type="sale_out"),
        make_movement("M1", 2, drop=2),
        make_movement("M3", 0, drop=2, sku="NOWHERE"),
    ]

    results = load(stocked, facts.MOVEMENTS, records, all_or_nothing=True)

    assert results == [
        DropLoadResult(day(1), 2, 1, False, 0),
        DropLoadResult(day(2), 1, 0, True, 1),
    ]
    assert rows(stocked.read(tables.FACT_MOVEMENTS), "movement_id", "quantity") == [
        ("M1", 2)
    ]


def test_keeps_first_snapshot_per_date_and_source(stocked):
    load(stocked, facts.SNAPSHOTS, [snapshot(1), snapshot(2)])
    late_snapshots = [
        snapshot(3, drop=2, on=1),
        snapshot(4, drop=2, on=1, snapshot_source="WMS"),
    ]
    load(stocked, facts.SNAPSHOTS, late_snapshots)

    assert rows(stocked.read(tables.BRIDGE_SNAPSHOTS), "reported_qty") == [1, 4]


def test_load_accepts_only_stored_calendar_dates_by_default(spark, stocked):
    march = Period(date(2027, 3, 1), date(2027, 3, 31))
    initialise(Warehouse(spark, stocked.root.uri, Policy(march, scope_days=30)))
    dates = ("2026-12-31", "2027-02-28", "2027-03-01", "2027-04-01")

    load(
        stocked,
        facts.SALES,
        [make_sale(date_str, transaction_date=date_str) for date_str in dates],
    )

    assert rows(stocked.read(tables.FACT_SALES), "transaction_id") == [
        dates[0],
        dates[2],
    ]
    assert stocked.snapshot().policy.scope_days == 30


def test_range_filter_skips_gap_after_outlier_id(spark):
    stored_df = spark.range(100_000).selectExpr("format_string('TXN%06d', id) AS name")
    batch_df = stored_df.filter("name >= 'TXN099000' OR name = 'TXN000007'")
    assert in_range_of(stored_df, batch_df, "name").count() == 1001


def test_staging_is_overwritten_even_by_empty_batch(spark, warehouse):
    for records in ([cost(" a", 0), cost(" a", 0)], [cost("B", 1)], []):
        with warehouse.transaction() as tx:
            staging.reload_staging(
                tx, {feeds.COSTS: make_df(spark, feeds.COSTS, records)}
            )
        staged_df = warehouse.read(tables.STAGING[feeds.COSTS]).filter(
            "loaded_at IS NOT NULL"
        )
        assert rows(staged_df, "sku") == [record["sku"] for record in records]


def test_single_orphan_alert_counts_all_skus_and_samples_ten(
    spark, warehouse, tmp_path
):
    skus = [f"K{i:02}" for i in range(14)]
    sales = [make_sale("T", sku=sku) for sku in reversed(skus * 2)]
    source = write_feeds(
        spark, tmp_path / "feeds", transactions=sales, costs=[cost("k00", 0)]
    )

    orphan_sku_alerts(spark, source.folder, warehouse)
    alerts_df = orphan_sku_alerts(spark, source.folder, warehouse)

    assert rows(alerts_df, "affected_rows", "sample_skus") == [(13, skus[1:11])]


@pytest.mark.parametrize(
    ("load_log", "feed", "table", "coded", "known"),
    [
        (
            audit.import_alerts,
            feeds.BRANCH_ALERTS,
            tables.ALERTS,
            "alert_severity",
            "INFO",
        ),
        (audit.import_runs, feeds.BRANCH_RUNS, tables.RUN_LOG, "status", "RUNNING"),
    ],
)
def test_log_import_is_idempotent(
    spark, warehouse, load_log, feed, table, coded, known
):
    defaults_by_type = {"string": "x", "timestamp_ntz": datetime(2026, 1, 1), "int": 1}
    records = [
        {name: defaults_by_type.get(dtype, i) for name, dtype in feed.fields.items()}
        | {coded: value}
        for i, value in enumerate((known, "unheard of"))
    ]

    for _ in range(2):
        with warehouse.transaction() as tx:
            load_log(tx, make_df(spark, feed, records))

    assert rows(warehouse.read(table), coded) == [known]
    assert rows(warehouse.read(tables.QUARANTINE), "reason") == [f"in_list({coded})"]
