"""Merges of full source snapshots into the stored SCD Type 2 dimensions."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.errors import TallyhouseError
from tallyhouse.operators import cleaning, constraints, costs, dimensions, history
from tallyhouse.operators.history import (
    COST_HISTORY,
    PRODUCT_HISTORY,
    SourceSnapshot,
    HistorySpec,
)
from tallyhouse.operators.rows import union_by_name
from tallyhouse.operators.run_log import run_id_from_drop_date
from tallyhouse.plans.audit import quarantine
from tallyhouse.runtime import run_in_parallel, materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.columns import create_empty_df
from tallyhouse.storage import Transaction

log = logging.getLogger(__name__)


def merge_history(
    tx: Transaction,
    spec: HistorySpec,
    snapshot_rows: DataFrame,
    effective_date: date | None = None,
    any_order: bool = False,
) -> list[SourceSnapshot]:
    """Merge the snapshots that are not yet in the merge log, and log every change.

    Args:
        tx: The open transaction, which commits the dimension and its logs together.
        spec: The dimension's configuration.
        snapshot_rows: Cleaned rows, one per key and drop. They are read twice.
        effective_date: Overrides the effective date inferred from a snapshot's rows.
        any_order: Consider only effective dates, even if a later drop has already been merged.

    Returns:
        The new snapshots, whether merged or rejected.

    Raises:
        ConstraintError: If the merged history would be invalid.
    """
    merge_log = tx.read(tables.MERGE_LOG).filter(
        col("dimension_table") == spec.table.name
    )
    processed_dates = merge_log.select("drop_date", "effective_date").collect()
    new_snapshots = history.plan_snapshots(
        snapshot_rows, spec, processed_dates, effective_date, any_order
    )
    for rejected in (snapshot for snapshot in new_snapshots if not snapshot.merged):
        log.warning(
            "%s: refused the list of %s, whose effective date %s does not advance the history",
            spec.table.name,
            rejected.drop_date,
            rejected.effective_date,
        )
    if any(snapshot.merged for snapshot in new_snapshots):
        _apply_merge(tx, spec, snapshot_rows, new_snapshots)
    elif new_snapshots:
        no_changes = create_empty_df(tx.spark, tables.CHANGE_LOG.columns)
        tx.append(
            tables.MERGE_LOG,
            history.count_merge_changes(new_snapshots, no_changes, spec),
        )
    initialise(tx, spec)
    return new_snapshots


def clean_cost_lists(tx: Transaction, raw: DataFrame) -> DataFrame:
    """Clean raw cost lists, materialise them for reuse, and quarantine non-positive costs."""
    valid_costs, non_positive_costs = cleaning.split_costs(
        materialise(cleaning.get_complete_costs(raw))
    )
    quarantine(tx, feeds.COSTS.name, non_positive_costs, lit("non_positive_cost"))
    return valid_costs


def initialise(tx: Transaction, spec: HistorySpec) -> None:
    """Insert the dimension's placeholder member if it has not been inserted yet."""
    for member in _create_placeholder_once(tx, spec):
        tx.append(spec.table, member)


def merge_costs(
    tx: Transaction,
    raw: DataFrame,
    effective_date: date | None = None,
    any_order: bool = False,
) -> list[SourceSnapshot]:
    """Clean raw cost lists and merge them into the cost dimension."""
    return merge_history(
        tx, COST_HISTORY, clean_cost_lists(tx, raw), effective_date, any_order
    )


def migrate_legacy_costs(
    tx: Transaction, legacy_history: DataFrame, raw: DataFrame
) -> list[SourceSnapshot]:
    """Seed the cost dimension from a legacy system's history, then merge the new cost lists.

    Migrated versions keep their surrogate keys, and legacy keys are never reused. SKUs with an
    invalid history are quarantined and start a new history. The placeholder member is not added
    until the first regular merge.
    """
    dimension = tables.DIM_PRODUCT_COST
    if _has_versions(tx, COST_HISTORY):
        raise TallyhouseError(f"{dimension.name} already has a history of its own")
    snapshot_rows, max_legacy_key = run_in_parallel(
        tx.spark,
        lambda: clean_cost_lists(tx, raw),
        lambda: legacy_history.agg(F.max("cost_key")).first()[0],
    )
    accepted_snapshots = (
        snapshot
        for snapshot in history.plan_snapshots(snapshot_rows, COST_HISTORY)
        if snapshot.merged
    )
    cutover_date = next(
        (snapshot.effective_date for snapshot in accepted_snapshots), None
    )
    validated_rows = materialise(
        costs.validate_legacy_history(legacy_history, cutover_date)
    )
    rejected_rows = validated_rows.filter("reason IS NOT NULL")
    tx.highest_key(dimension, at_least=max_legacy_key or 0)
    run_in_parallel(
        tx.spark,
        lambda: tx.append(dimension, validated_rows.filter("reason IS NULL")),
        lambda: quarantine(
            tx, feeds.LEGACY_COSTS.name, rejected_rows, col("reason"), ["cost_key"]
        ),
    )
    return merge_history(tx, replace(COST_HISTORY, placeholder=None), snapshot_rows)


def merge_product_history(tx: Transaction, catalog: DataFrame) -> list[SourceSnapshot]:
    """Merge catalog drops into the history of list prices and categories."""
    return merge_history(
        tx, PRODUCT_HISTORY, materialise(dimensions.deduplicate_catalog(catalog))
    )


def validate_history(versions: DataFrame, spec: HistorySpec) -> None:
    """Raise ``ConstraintError`` on invalid or overlapping ranges, or duplicate current versions."""
    violations = constraints.find_history_violations(versions, spec.key)
    constraints.raise_on_violations(
        constraints.count_violations(violations), spec.table.name
    )


def _apply_merge(
    tx: Transaction,
    spec: HistorySpec,
    snapshot_rows: DataFrame,
    new_snapshots: Sequence[SourceSnapshot],
) -> None:
    existing_versions = tx.read(spec.table)
    plan = history.plan_merge(
        existing_versions.filter("is_current"),
        snapshot_rows,
        spec,
        merged=[snapshot for snapshot in new_snapshots if snapshot.merged],
        highest_key=tx.highest_key(spec.table),
        first_load=not _has_versions(tx, spec),
    )
    plan = materialise(plan)
    closed_versions = existing_versions.filter("NOT is_current")
    dimension = union_by_name(
        [
            closed_versions,
            history.build_versions(plan, spec),
            *_create_placeholder_once(tx, spec),
        ]
    )
    changes = history.change_log(plan, spec)
    changes = changes.withColumn("dag_run_id", run_id_from_drop_date(col("drop_date")))
    run_in_parallel(
        tx.spark,
        lambda: validate_history(history.exclude_placeholder(dimension, spec), spec),
        lambda: tx.replace(spec.table, dimension),
        lambda: tx.append(tables.CHANGE_LOG, changes),
        lambda: tx.append(
            tables.MERGE_LOG, history.count_merge_changes(new_snapshots, changes, spec)
        ),
    )


def _create_placeholder_once(tx: Transaction, spec: HistorySpec) -> list[DataFrame]:
    """Return the dimension's placeholder member on the first call only. Callers must write it."""
    marker_key = f"{spec.table.name} has its placeholder"
    if spec.placeholder is None or tx.marks.get(marker_key):
        return []
    tx.marks[marker_key] = True
    return [history.build_placeholder_member(tx.spark, spec)]


def _has_versions(tx: Transaction, spec: HistorySpec) -> bool:
    return not history.exclude_placeholder(tx.read(spec.table), spec).isEmpty()
