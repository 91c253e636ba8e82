import json
import random
from datetime import date, datetime, time

import pytest

from tallyhouse.errors import ConstraintError, TallyhouseError
from tallyhouse.operators import history
from tallyhouse.operators.history import COST_HISTORY, HistorySpec
from tallyhouse.plans import histories
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.rules import OPEN_END_DATE
from tallyhouse.schema.tables import Table
from tests.builders import cost, day, make_df, rows

VERSION_COLUMNS = ("sku", "effective_from", "effective_to", *COST_HISTORY.attributes)


def merge(warehouse, records, **options):
    with warehouse.transaction() as tx:
        return histories.merge_costs(
            tx, make_df(warehouse.spark, feeds.COSTS, records), **options
        )


def read_cost_versions(warehouse):
    return history.exclude_placeholder(
        warehouse.read(tables.DIM_PRODUCT_COST), COST_HISTORY
    )


def make_legacy_version(cost_key, sku, start, end=OPEN_END_DATE, **overrides):
    validity = {
        "effective_from": day(start),
        "effective_to": end,
        "is_current": end == OPEN_END_DATE,
    }
    return cost(sku, 1, cost_key=cost_key, **validity | overrides)


def generate_cost_lists(rng):
    def make_record(sku, drop, extracted_at):
        attributes = {
            "supplier_id": rng.choice(["V1"] * 6 + ["V2"]),
            "uom": rng.choice(("each", "each", "box", None)),
        }
        return cost(
            sku, rng.choice("11112"), drop, extracted_at=extracted_at, **attributes
        )

    for drop in range(1, 13):
        extracted_at = datetime.combine(day(drop - rng.choice((0, 0, 0, 2))), time(2))
        yield [
            make_record(f"K{n}", drop, extracted_at)
            for n in range(25)
            if rng.random() < 0.8
        ]


def compute_expected_merge(cost_lists):
    """Compute the expected SCD history by merging the cost lists sequentially, SKU by SKU."""
    closed, current, watermark = [], {}, None
    for records in cost_lists:
        effective_date = records[0]["extracted_at"].date()
        if watermark and effective_date <= watermark:
            continue
        incoming = {record["sku"]: record for record in records}
        for sku, existing in list(current.items()):
            if any(
                incoming.get(sku, {}).get(name) != existing[name]
                for name in COST_HISTORY.tracked
            ):
                closed.append(current.pop(sku) | {"effective_to": effective_date})
        new_version = {
            "effective_from": effective_date if watermark else date(2000, 1, 1)
        }
        for sku, record in incoming.items():
            current[sku] = (
                current.get(sku, new_version) | record | {"effective_to": OPEN_END_DATE}
            )
        watermark = effective_date
    return sorted(
        tuple(version[name] for name in VERSION_COLUMNS)
        for version in [*closed, *current.values()]
    )


@pytest.mark.parametrize("cuts", [(12,), (1, 5, 12)])
def test_batched_merge_matches_sequential_merge(warehouse, cuts):
    cost_lists, keys = list(generate_cost_lists(random.Random(4))), set()

    for cutoff in cuts:
        merge(
            warehouse, [record for records in cost_lists[:cutoff] for record in records]
        )

        assert rows(
            read_cost_versions(warehouse), *VERSION_COLUMNS
        ) == compute_expected_merge(cost_lists[:cutoff])
        previous_keys, keys = keys, set(
            rows(read_cost_versions(warehouse), "cost_key", *VERSION_COLUMNS[:2])
        )
        assert previous_keys <= keys and len({key for key, *_ in keys}) == len(keys)
    assert not all(rows(warehouse.read(tables.MERGE_LOG), "merged"))


def test_each_change_type_is_logged_once(warehouse):
    first_batch = [cost(sku, 100) for sku in ("SAME", "DEARER", "BOXED", "GONE")]
    second_batch = [
        cost("SAME", 100, 2, supplier_id=" V1 "),
        cost("DEARER", 110, 2, uom="box"),
        cost("BOXED", 100, 2, uom=None),
        cost("FRESH", 75, 2),
    ]
    merge(warehouse, first_batch)
    merge(warehouse, second_batch)

    assert merge(warehouse, second_batch) == []
    change_log_df = warehouse.read(tables.CHANGE_LOG).filter(
        "dag_run_id = 'daily_load@2026-01-02'"
    )
    assert rows(change_log_df, "natural_key", "change_type", "notes") == [
        ("BOXED", "type1_update", "uom: each → null"),
        ("DEARER", "type2_change", "unit_cost: 100.0000 → 110.0000"),
        ("FRESH", "insert_initial", "new SKU"),
        ("GONE", "discontinued", "SKU disappeared from source"),
    ]
    assert rows(warehouse.read(tables.MERGE_LOG))[-1][3:] == (True, 1, 1, 1, 1, 1, 1, 4)
    type1_update = change_log_df.filter("natural_key = 'BOXED'").first()
    assert json.loads(type1_update.new_attributes) == {"currency": "NZD", "uom": None}
    assert type1_update.closed_key == type1_update.new_key


def test_explicit_effective_date_takes_precedence_and_cannot_be_reused(warehouse):
    merge(warehouse, [cost("A", 1)])
    merge(warehouse, [cost("A", 2, drop=2)], effective_date=day(9))

    (result,) = merge(warehouse, [cost("A", 3, drop=3)], effective_date=day(9))

    assert not result.merged
    assert rows(read_cost_versions(warehouse), "unit_cost", "effective_to") == [
        (1, day(9)),
        (2, OPEN_END_DATE),
    ]


def test_defaults_apply_to_missing_columns_but_not_to_nulls(spark, warehouse):
    costs_df = make_df(spark, feeds.COSTS, [cost("A", 1, currency=None)]).drop("uom")
    with warehouse.transaction() as tx:
        histories.merge_costs(tx, costs_df)
    assert rows(read_cost_versions(warehouse), "currency", "uom") == [(None, "each")]


def test_invalid_history_commits_neither_dimension_nor_change_log(spark, warehouse):
    future_dated_df = make_df(
        spark, feeds.LEGACY_COSTS, [make_legacy_version(1, "A", start=50)]
    )
    with warehouse.transaction() as tx:
        tx.append(tables.DIM_PRODUCT_COST, future_dated_df)

    with pytest.raises(ConstraintError, match="bad_range"):
        merge(warehouse, [cost("A", 2)])

    assert rows(read_cost_versions(warehouse), "unit_cost", "is_current") == [(1, True)]
    assert warehouse.read(tables.CHANGE_LOG).isEmpty()


def test_migration_preserves_valid_keys_and_does_not_reuse_quarantined_keys(
    spark, warehouse
):
    legacy_costs = [
        make_legacy_version(5, "KEPT", -300, uom="box "),
        make_legacy_version(6, "TWICE", -300),
        make_legacy_version(900, "TWICE", -200),
    ]
    legacy_costs = make_df(spark, feeds.LEGACY_COSTS, legacy_costs)
    costs_df = make_df(spark, feeds.COSTS, [cost("KEPT", 1), cost("TWICE", 1)])

    with warehouse.transaction() as tx:
        histories.migrate_legacy_costs(tx, legacy_costs, costs_df)

    migrated, recreated = rows(
        read_cost_versions(warehouse), "cost_key", "sku", "effective_from", "uom"
    )
    assert migrated == (5, "KEPT", day(-300), "each")
    assert recreated[0] > 900 and recreated[1:3] == ("TWICE", day(1))
    assert warehouse.read(tables.QUARANTINE).count() == 2
    with pytest.raises(TallyhouseError, match="already"), warehouse.transaction() as tx:
        histories.migrate_legacy_costs(tx, legacy_costs, costs_df)


def test_diff_snapshot_supports_custom_key_and_float_attributes(spark):
    table = Table("warehouse.rates", {"code": "string", "rate": "double"})

    def make_rates_df(**rates):
        return make_df(
            spark, table, ({"code": code, "rate": rate} for code, rate in rates.items())
        )

    changes_df = history.diff_snapshot(
        make_rates_df(a=0.3, b=0.3, c=None, d=None),
        make_rates_df(a=0.1 + 0.2, b=0.30001, c=None, d=0.0),
        HistorySpec(table, key="code", tracked=("rate",)),
    )

    assert rows(changes_df.filter("change_type = 'type2'"), "code") == ["b", "d"]
    assert rows(changes_df.filter("change_type = 'unchanged'"), "code") == ["a", "c"]
