import random

import pytest
from pyspark.sql.functions import count

from tallyhouse.errors import ConstraintError, EmptyFeedError
from tallyhouse.operators import constraints
from tallyhouse.queries.cleaning import movement_rule_violations
from tallyhouse.queries.costs import cost_history_check
from tallyhouse.queries.quality import staging_quality_gate
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.rules import OPEN_END_DATE
from tests.builders import (
    cost,
    day,
    make_df,
    write_feeds,
    make_movement,
    rows,
    make_sale,
)


def find_violations(spark, table, records):
    """Count constraint violations in fact records, with each parent table containing only key 1."""
    parent_dfs = {
        parent: make_df(spark, parent, [{column: 1}])
        for parent, column in table.parents.values()
    }
    fact_rows = (
        {table.surrogate: i, **dict.fromkeys(table.parents, 1), **record}
        for i, record in enumerate(records)
    )
    return rows(
        constraints.count_table_violations(
            table, make_df(spark, table, fact_rows), parent_dfs
        )
    )


def test_quantity_sign_must_match_movement_type_except_for_adjustments(spark):
    movements = [
        ("sale_out", 5),
        ("receipt", -5),
        ("adjustment", 5),
        ("adjustment", -5),
        ("theft", 0),
    ]
    records = (
        {"movement_id": str(i), "movement_type": movement_type, "quantity": quantity}
        for i, (movement_type, quantity) in enumerate(movements)
    )
    assert find_violations(spark, tables.FACT_MOVEMENTS, records) == [
        ("unknown_type", "movement_type", 1),
        ("wrong_sign", "quantity", 2),
        ("zero_quantity", "quantity", 1),
    ]


def test_detects_rule_uniqueness_and_foreign_key_violations_in_fact_table(spark):
    valid_record = {"transaction_id": "T1", "quantity": 1, "unit_price": 1}
    records = [
        valid_record,
        valid_record | {"quantity": 0},
        valid_record | {"transaction_id": None, "sale_key": 0, "cost_key": 2},
    ]
    assert find_violations(spark, tables.FACT_SALES, records) == [
        ("foreign_key", "cost_key", 1),
        ("not_null", "transaction_id", 1),
        ("not_zero", "quantity", 1),
        ("unique", "sale_key", 2),
        ("unique", "transaction_id", 2),
    ]


def test_foreign_keys_are_aggregated_before_casting_to_string(spark, capsys):
    child_df = spark.range(90).selectExpr(
        "id % 3 AS product", "nullif(id % 2, 1) AS site"
    )
    foreign_keys = {
        "products": ("product", spark.range(2)),
        "sites": ("site", spark.range(1)),
    }

    orphans_df = constraints.find_orphan_foreign_keys(
        child_df, foreign_keys, count("*").alias("copies")
    )

    assert rows(orphans_df) == [("products", "2", 30), ("sites", None, 45)]
    orphans_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("Aggregate")


def test_history_violations_match_brute_force(spark):
    rng = random.Random(2)
    versions = []
    for key in range(400):
        start = rng.randrange(30)
        end = rng.choice(
            [OPEN_END_DATE, *(day(start + length) for length in (-1, 0, 1, 2, 3, 9))]
        )
        versions.append(
            {
                "cost_key": key,
                "sku": f"K{rng.randrange(90)}",
                "effective_from": day(start),
                "effective_to": end,
                "is_current": rng.random() < 0.2,
            }
        )

    def evaluate_rules(row):
        start = row["effective_from"]
        end = row["effective_to"]
        is_current = row["is_current"]
        others = [
            other
            for other in versions
            if other["sku"] == row["sku"] and other is not row
        ]
        return {
            "bad_range": start >= end,
            "current_not_open": is_current and end != OPEN_END_DATE,
            "several_current": is_current
            and any(other["is_current"] for other in others),
            "overlap": any(
                max(start, other["effective_from"]) < min(end, other["effective_to"])
                for other in others
            ),
        }

    violations_df = constraints.find_history_violations(
        make_df(spark, feeds.LEGACY_COSTS, versions), "sku"
    )

    assert rows(violations_df, "cost_key", "rule_name") == sorted(
        (row["cost_key"], rule)
        for row in versions
        for rule, is_violated in evaluate_rules(row).items()
        if is_violated
    )


def test_enforce_mode_raises_without_writing(spark, warehouse, tmp_path):
    empty_range = {
        "effective_from": day(1),
        "effective_to": day(1),
        "is_current": False,
    }
    source = write_feeds(
        spark,
        tmp_path / "feeds",
        transactions=[make_sale("T1")],
        movements=[make_movement("M1", 5, movement_type="sale_out")],
        legacy_costs=[cost("A", 1, cost_key=1, **empty_range)],
    )

    with pytest.raises(ConstraintError, match="wrong_sign"):
        movement_rule_violations(spark, source.folder, enforce=True)
    with pytest.raises(ConstraintError, match="bad_range"):
        cost_history_check(spark, source.folder, enforce=True)
    with pytest.raises(EmptyFeedError, match="2026-01-01 has no costs"):
        staging_quality_gate(spark, source.folder, warehouse, enforce=True)
    assert not warehouse.exists()
