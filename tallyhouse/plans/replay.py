"""Replay of quarantined rows once their late-arriving date, product or site has been loaded."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit

from tallyhouse.operators import facts
from tallyhouse.operators.facts import ALREADY_LOADED, FactSpec
from tallyhouse.operators.rows import (
    filter_new_rows,
    in_range_of,
    never_broadcast,
    prefilter_by_batch_keys,
    union_by_name,
)
from tallyhouse.plans import dimensions, marts
from tallyhouse.runtime import run_in_parallel, materialise
from tallyhouse.schema import tables
from tallyhouse.schema.columns import to_ddl
from tallyhouse.storage import Transaction, Warehouse

LOADED = "loaded"


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Retry every row quarantined for a missing dimension member, and update the marts.

    Invalid rows do not block valid ones. Rows whose key exists in the fact table after the retry
    are removed from quarantine.

    Returns:
        Each retried row's ``feed``, ``row_id``, ``drop_date`` and ``first_reason``, its
        ``outcome`` (the current rejection reason, ``already_loaded`` or ``loaded``), and its
        point-in-time ``unit_cost`` if it is a loaded sale.
    """
    table = tables.QUARANTINE
    with warehouse.transaction() as tx:
        retried = union_by_name(
            run_in_parallel(
                tx.spark,
                *(
                    partial(_retry_quarantined_rows, tx, spec)
                    for spec in facts.ALL_SPECS
                )
            )
        )
        resolved = retried.filter(col("outcome").isin(LOADED, ALREADY_LOADED))
        if not resolved.isEmpty():
            run_in_parallel(
                tx.spark,
                partial(
                    tx.replace,
                    table,
                    filter_new_rows(tx.read(table), resolved, table.key),
                ),
                partial(marts.update_margin, tx),
                partial(marts.refresh_reconciliation, tx, runs=()),
            )
    return retried.withColumnRenamed("source", "feed").drop("place")


def _retry_quarantined_rows(tx: Transaction, spec: FactSpec) -> DataFrame:
    # Sales can come from a drop (identified by row number) or from an upload.
    upload_columns = (
        name for name in facts.UPLOADED_SALES.place if name in spec.table.columns
    )
    spec = replace(spec, place=(*spec.place, *upload_columns))
    table = spec.table
    calendar = dimensions.get_calendar_periods(tx)
    products = tx.read(tables.DIM_PRODUCT)
    stores = tx.read(tables.DIM_STORE)
    candidates = materialise(
        facts.resolve_dimension_keys(
            _read_quarantined_rows(tx, spec), spec, products, stores, calendar
        )
    )

    valid_rows = candidates.filter("reason IS NULL")
    existing_rows = prefilter_by_batch_keys(
        in_range_of(tx.read(table), valid_rows, table.key[0]), valid_rows, table.key
    )
    new_rows = filter_new_rows(
        facts.deduplicate_valid_rows(candidates, spec),
        never_broadcast(existing_rows),
        table.key,
    )
    if spec.costed:
        new_rows = facts.assign_point_in_time_costs(
            new_rows, tx.read(tables.DIM_PRODUCT_COST)
        )
    new_rows = materialise(new_rows)
    if not new_rows.isEmpty():
        tx.append(table, new_rows)

    cost_columns = ["unit_cost"] if spec.costed else []
    loaded_rows = new_rows.select("place", lit(LOADED).alias("outcome"), *cost_columns)
    outcome = coalesce("reason", "outcome", lit(ALREADY_LOADED)).alias("outcome")
    return candidates.join(loaded_rows, "place", "left").select(
        "source", "place", "row_id", "drop_date", "first_reason", outcome, *cost_columns
    )


def _read_quarantined_rows(tx: Transaction, spec: FactSpec) -> DataFrame:
    """Read a fact's cleaned rows that were quarantined for a missing dimension member."""
    quarantined = tx.read(tables.QUARANTINE).filter(
        (col("source") == spec.feed.name)
        & col("reason").isin(*facts.UNKNOWN_MEMBER_REASONS)
    )
    parsed = quarantined.select(
        "source", "place", col("reason").alias("first_reason"), _parse_record(spec)
    )
    return parsed.select("*", "row.*").drop("row")


def _parse_record(spec: FactSpec) -> Column:
    table = spec.table
    generated_columns = {
        table.surrogate,
        table.clock,
        *table.parents,
        "unit_cost",
        "is_orphan_cost",
    }
    columns = {
        name: dtype
        for name, dtype in table.columns.items()
        if name not in generated_columns
    }
    return from_json("record", to_ddl({"row_id": "bigint", **columns})).alias("row")
