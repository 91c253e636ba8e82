from pathlib import Path

import pytest

from tallyhouse.operators import facts, positions
from tallyhouse.schema import feeds, tables
from tallyhouse.streaming import loads, monitors
from tests.builders import (
    cost,
    day,
    write_feeds,
    make_movement,
    rows,
    make_sale,
    snapshot,
)


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda **records: write_feeds(spark, tmp_path / "feeds", **records)


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    commits = Path(warehouse.root.uri).glob("_streams/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_redelivered_records_do_not_duplicate_facts(stocked, deliver):
    first_batch = [make_movement("M1", 5)]
    for records in (
        first_batch,
        [
            *first_batch,
            make_movement("M1", 7, drop=300),
            make_movement("M2", 2, 300, on=1),
        ],
    ):
        source = deliver(movements=records)
        loads.stream_fact(stocked, facts.MOVEMENTS, source.stream(feeds.MOVEMENTS))

    fact_df = stocked.read(tables.FACT_MOVEMENTS)
    assert rows(fact_df, "movement_id", "quantity") == [("M1", 5), ("M2", 2)]


def test_cost_lists_arriving_together_each_create_a_version(warehouse, deliver):
    def ingest_and_collect(*records):
        loads.stream_costs(warehouse, deliver(costs=records).stream(feeds.COSTS))
        return rows(warehouse.read(tables.DIM_PRODUCT_COST), "cost_key", "unit_cost")

    before = ingest_and_collect(cost("A", 1))
    delete_last_checkpoint_commit(warehouse)
    after = ingest_and_collect(cost("A", 1), cost("A", 2, drop=2), cost("A", 3, drop=3))

    assert after[:2] == before
    assert [unit_cost for _, unit_cost in after] == [0, 1, 2, 3]
    assert warehouse.read(tables.CHANGE_LOG).count() == 3


def test_late_arriving_sale_updates_margin_for_its_sale_date(stocked, deliver):
    def ingest_and_collect(*records):
        loads.stream_margin(
            stocked, deliver(transactions=records).stream(feeds.TRANSACTIONS)
        )
        return rows(stocked.read(tables.DAILY_MARGIN), "summary_date", "gross_margin")

    assert ingest_and_collect(make_sale("T1"), make_sale("T2", 2)) == [
        (day(1), 6),
        (day(2), 6),
    ]
    delete_last_checkpoint_commit(stocked)
    assert ingest_and_collect(make_sale("T2", 200), make_sale("T3", 200, on=1)) == [
        (day(1), 12),
        (day(2), 6),
    ]


def test_positions_update_regardless_of_stream_arrival_order(stocked, deliver):
    def ingest_and_collect(**records):
        source = deliver(**records)
        loads.stream_stock(
            stocked, source.stream(feeds.MOVEMENTS), source.stream(feeds.SNAPSHOTS)
        )
        live_positions_df = positions.get_live_positions(
            stocked.read(tables.STOCK_POSITIONS)
        )
        return rows(
            live_positions_df,
            "sku",
            "on_hand",
            "reported_qty",
            "derived_qty",
            "alert_reason",
        )

    assert ingest_and_collect(snapshots=[snapshot(99, 1), snapshot(50, 5)]) == []
    assert ingest_and_collect(
        movements=[make_movement("M1", 30, 2), make_movement("M2", 7, 6)]
    ) == [("A", 37, 50, 30, "variance_above_threshold")]
    delete_last_checkpoint_commit(stocked)
    assert ingest_and_collect(
        movements=[make_movement("M3", 20, 7, on=5), make_movement("M4", 1, 7, sku="B")]
    ) == [
        ("A", 57, 50, 50, "reconciled"),
        ("B", 1, None, None, "no_erp_snapshot"),
    ]


def test_daily_drop_is_released_once_when_all_feeds_arrive(warehouse, deliver):
    def monitor_and_collect(**records):
        source = deliver(**records)
        monitors.monitor_readiness(
            warehouse, {feed: source.stream(feed) for feed in feeds.DAILY}
        )
        return rows(warehouse.read(tables.DROP_READINESS))

    assert monitor_and_collect(
        transactions=[make_sale("T1")], snapshots=[snapshot(1)]
    ) == [(day(1), 2, ["costs", "movements"], False)]
    delete_last_checkpoint_commit(warehouse)
    assert monitor_and_collect(
        costs=[cost("A", 1)], movements=[make_movement("M1", 1)]
    ) == [(day(1), 4, [], True)]
    released = rows(warehouse.read(tables.RELEASED_DROPS))
    monitor_and_collect(costs=[cost("B", 1)])
    assert (
        len(released) == 1 and rows(warehouse.read(tables.RELEASED_DROPS)) == released
    )


def test_sale_matches_movement_regardless_of_arrival_order(warehouse, deliver):
    def monitor_and_collect(sales, reference_id):
        movements = [
            make_movement("M", -1, movement_type="sale_out", reference_id=reference_id)
        ]
        source = deliver(transactions=sales, movements=movements)
        streams = map(source.stream, (feeds.TRANSACTIONS, feeds.MOVEMENTS))
        monitors.monitor_unmatched_sales(warehouse, *streams)
        return rows(warehouse.read(tables.UNMATCHED_SALES))

    assert monitor_and_collect(
        [make_sale("TXN1", 5), make_sale("TXN2", 5), make_sale(None)],
        reference_id="TXN3",
    ) == [
        ("TXN1", day(5), 1),
        ("TXN2", day(5), 1),
    ]
    delete_last_checkpoint_commit(warehouse)
    assert monitor_and_collect(
        [make_sale("TXN1", 2), make_sale("TXN3", 9)], reference_id="TXN2"
    ) == [("TXN1", day(2), 2)]
