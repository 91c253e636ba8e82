import shutil

import pytest

from tallyhouse import (
    backfill,
    replay_quarantine,
)
from tallyhouse.errors import ConstraintError
from tallyhouse.queries import margin, reconciliation
from tallyhouse.schema import tables
from tests.builders import (
    cost,
    day,
    write_feeds,
    make_master_data,
    make_movement,
    product,
    rows,
    make_sale,
    snapshot,
)

COMPARED_TABLES = (
    *tables.STAR_SCHEMA,
    tables.QUARANTINE,
    tables.MERGE_LOG,
    tables.ALERTS,
)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write four daily drops: 1 and 4 are valid, 2 has no costs and 3 has an invalid movement."""
    master_data = make_master_data()
    return write_feeds(
        spark,
        tmp_path_factory.mktemp("feeds"),
        stores=master_data["stores"],
        products=[*master_data["products"], product("LOST", 2), product("NEW", 4)],
        costs=[cost("A", 4), cost("A", 5, 3), cost("A", 6, 4), cost("NEW", 1, 4)],
        transactions=[
            *(make_sale("T1"), make_sale("EARLY", on=3), make_sale("T2", 2)),
            *(
                make_sale("T3", 3, sku="NEW"),
                make_sale("T4", 3, sku="B"),
                make_sale("T5", 3, sku="LOST"),
            ),
            *(
                make_sale("T6", 4, sku="NEW"),
                make_sale("LATE", 4, on=1),
                make_sale("T1", 4),
            ),
        ],
        movements=[
            *(make_movement("M1", 50), make_movement("M2", 1, 2)),
            *(
                make_movement("M3", 1, 3),
                make_movement("M4", 0, 3),
                make_movement("M3", -20, 4, on=2),
            ),
        ],
        snapshots=[snapshot(40), snapshot(30, 3), snapshot(50, 4)],
    )


def read_comparable_rows(warehouse):
    """Return each compared table's rows, excluding surrogate keys and audit timestamps."""
    state = warehouse.snapshot()

    def get_stable_columns(table):
        return (
            name
            for name in table.columns
            if name != table.clock and name[-4:] != "_key"
        )

    return {
        table.name: rows(state.read(table), *get_stable_columns(table))
        for table in COMPARED_TABLES
    }


def test_backfill_loads_all_drops_idempotently_and_enforces_constraints(
    warehouse, source
):
    backfill(warehouse, source)
    first_run_rows = read_comparable_rows(warehouse)
    backfill(warehouse, source)

    assert read_comparable_rows(warehouse) == first_run_rows
    assert len(first_run_rows[tables.FACT_SALES.name]) == 8

    with warehouse.transaction() as tx:
        tx.append(tables.FACT_SALES, tx.read(tables.FACT_SALES))
    with pytest.raises(ConstraintError, match="unique"):
        backfill(warehouse, source)
    assert warehouse.snapshot().loads(tables.DAILY_MARGIN) == tx.loads(
        tables.DAILY_MARGIN
    )


def test_incremental_refreshes_persist_to_target_warehouse(spark, warehouse, source):
    refreshed_df = margin.margin_incremental_refresh(spark, source.folder, warehouse)
    restated_df = reconciliation.reconciliation_restatement(
        spark, source.folder, warehouse
    )

    assert rows(refreshed_df.filter("was_refreshed"), "summary_date") == [
        day(1),
        day(4),
    ]
    assert restated_df.isEmpty()
    assert rows(warehouse.read(tables.STOCK_RECONCILIATION), "abs_variance") == [
        0,
        2,
        10,
        22,
    ]
    high_threshold_df = reconciliation.stock_reconciliation_refresh(
        spark, source.folder, warehouse, 10
    )
    assert rows(high_threshold_df.filter("alert_flag"), "abs_variance") == [22]
