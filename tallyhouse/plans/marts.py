"""Incremental mart refreshes. Each mart recomputes only the data affected by new fact rows."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators import alerts, margin, positions, reconciliation, scope, stock
from tallyhouse.operators.reconciliation import POSITION_KEY, VARIANCE_SAMPLE_COLUMNS
from tallyhouse.operators.rows import get_distinct_dates, union_by_name
from tallyhouse.operators.variance_history import flags_by_run
from tallyhouse.policy import Period
from tallyhouse.runtime import run_in_parallel, materialise
from tallyhouse.schema import tables
from tallyhouse.schema.columns import create_empty_df
from tallyhouse.schema.tables import Table
from tallyhouse.storage import Snapshot, Transaction

log = logging.getLogger(__name__)

_STOCK_FACTS = (tables.FACT_MOVEMENTS, tables.BRIDGE_SNAPSHOTS)
_MARGIN_DEPENDENCIES_KEY = "dimensions behind the margin mart"
_RECONCILIATION_DEPENDENCIES_KEY = "period and policy of the reconciliation mart"


def rebuild_margin(tx: Transaction) -> None:
    """Fully rebuild the margin mart from the stored sales and their point-in-time costs."""
    tx.take_unseen(tables.FACT_SALES, tables.DAILY_MARGIN.name)
    run_in_parallel(
        tx.spark,
        partial(
            tx.replace,
            tables.DAILY_MARGIN,
            _compute_daily_margin(tx, tx.read(tables.FACT_SALES)),
        ),
        partial(_save_margin_labels, tx),
    )


def update_margin(tx: Transaction) -> list[date] | None:
    """Incrementally refresh the margin mart, overwriting only the affected dates.

    A date is affected if it has newly loaded sales, or sales for a product or store whose
    category, region or type has changed since the last refresh.

    Returns:
        The overwritten dates, or None if the mart did not exist yet.
    """
    mart = tables.DAILY_MARGIN
    fact = tables.FACT_SALES
    if not tx.loads(tables.MARGIN_LABELS):
        rebuild_margin(tx)
        return None
    affected_sales = [tx.take_unseen(fact, mart.name)]
    if tx.marks.get(_MARGIN_DEPENDENCIES_KEY) != _get_dimension_load_ids(tx):
        previous_labels = tx.read(tables.MARGIN_LABELS)
        affected_sales.append(
            margin.find_relabelled_sales(
                tx.read(fact), previous_labels, _save_margin_labels(tx)
            )
        )
    dates = get_distinct_dates(union_by_name(affected_sales), "transaction_date")
    if dates:
        tx.replace_dates(mart, _compute_daily_margin(tx, tx.read(fact, dates)), dates)
    return dates


def refresh_scope(tx: Transaction, new_movements: DataFrame) -> int:
    """Merge new movements into the reconciliation scope and return the active pair count."""
    table = tables.RECONCILIATION_SCOPE
    latest_movements = materialise(scope.get_latest_movement_dates(new_movements))
    updated_scope = tx.replace(
        table, scope.refresh(tx.read(table), latest_movements, tx.policy.scope_days)
    )
    active_pair_count = scope.active(updated_scope).count()
    log.info("%s: %d active pairs", table.name, active_pair_count)
    return active_pair_count


def read_stock_events(snapshot: Snapshot) -> DataFrame:
    """Read both stock fact tables as a single DataFrame of stock events."""
    return reconciliation.stock_events(*map(snapshot.read, _STOCK_FACTS))


def refresh_reconciliation(
    tx: Transaction, rebuild: bool = False, runs: Sequence[date] | None = None
) -> DataFrame:
    """Refresh the reconciliation scope and mart from the stored facts.

    Args:
        tx: The open transaction.
        rebuild: Recompute all dates instead of only those affected by newly loaded rows.
        runs: Drop dates of the runs that loaded those rows, in ascending order. Each gets the
            alert that a refresh immediately after it would have raised. By default, only the
            latest drop among the rows gets an alert.

    Returns:
        The positions restated by the newly loaded rows.
    """
    mart = tables.STOCK_RECONCILIATION
    events = read_stock_events(tx)
    processed_events = reconciliation.stock_events(
        *(tx.seen(fact, mart.name) for fact in _STOCK_FACTS)
    )
    new_events = reconciliation.stock_events(*_consume_new_stock_facts(tx, mart))

    def refresh_mart() -> DataFrame:
        restated = reconcile_events(
            tx, events, None if rebuild else new_events, alert=runs is None
        )
        if runs:
            raise_variance_alert(tx, tx.read(mart), runs[-1])
        return restated

    def backfill_variance_alerts() -> None:
        if runs and runs[:-1]:
            history = flags_by_run(
                union_by_name([processed_events.drop("drop_date"), new_events]),
                runs,
                tx.policy,
            )
            flagged_runs = history.filter(
                f"affected_rows > 0 AND drop_date < DATE '{runs[-1]}'"
            )
            tx.add_absent(
                tables.ALERTS, alerts.build_alerts(flagged_runs, alerts.STOCK_VARIANCE)
            )

    return run_in_parallel(tx.spark, refresh_mart, backfill_variance_alerts)[0]


def reconcile_events(
    tx: Transaction,
    events: DataFrame,
    new_events: DataFrame | None = None,
    alert: bool = True,
) -> DataFrame:
    """Refresh the scope, then the reconciliation mart.

    Args:
        tx: The open transaction. Its policy provides the thresholds.
        events: All stock events.
        new_events: Events not yet reflected in the mart. Dates before the earliest new event are
            not rewritten. If None, or if the policy has changed, the mart is fully rebuilt.
        alert: Raise a warning for the flagged positions, under the events' latest drop date.

    Returns:
        The previously stored positions whose quantities have changed.
    """
    mart = tables.STOCK_RECONCILIATION
    thresholds = tx.policy.thresholds
    stored_period = None if new_events is None else _get_reconciled_period(tx)
    batch, previous_mart, since = (
        new_events if stored_period else events,
        tx.read(mart),
        None,
    )
    extent, active_pair_count = run_in_parallel(
        tx.spark,
        lambda: reconciliation.compute_extent(batch),
        lambda: refresh_scope(tx, reconciliation.filter_movement_events(batch)),
    )
    if extent.period:
        period = extent.period.spanning(stored_period or extent.period)
        since = (
            min(extent.first_day, stored_period.end + timedelta(days=1))
            if stored_period
            else period.start
        )
        pairs = scope.active(tx.read(tables.RECONCILIATION_SCOPE))
        estimated_rows = active_pair_count * ((period.end - period.start).days + 1)
        if since > period.start:
            stored_rows = tx.read_with_hidden(mart)
            reconciled_rows = reconciliation.reconcile_since(
                stored_rows, events, pairs, period, since, thresholds, estimated_rows
            )
            stale_offsets = range((stored_period.end - since).days + 1)
            tx.replace_dates(
                mart,
                reconciled_rows,
                [since + timedelta(days=offset) for offset in stale_offsets],
            )
        else:
            activity = reconciliation.aggregate_daily_activity(events)
            tx.replace(
                mart,
                reconciliation.reconcile(
                    activity, pairs, period, thresholds, estimated_rows
                ),
            )
        tx.marks[_RECONCILIATION_DEPENDENCIES_KEY] = [
            str(period.start),
            str(period.end),
            tx.policy.saved(),
        ]
        if alert:
            raise_variance_alert(tx, tx.read(mart), extent.last_drop_date)
    elif not stored_period:
        tx.replace(mart, create_empty_df(tx.spark, mart.columns))
        tx.marks.pop(_RECONCILIATION_DEPENDENCIES_KEY, None)
    is_recomputed = col("reconciliation_date") >= date_literal(since)
    return reconciliation.find_restated_positions(
        previous_mart.filter(is_recomputed), tx.read(mart).filter(is_recomputed)
    )


def raise_variance_alert(
    tx: Transaction, mart: DataFrame, drop_date: date | None
) -> None:
    """Raise a single warning covering all flagged positions, at most once per ``drop_date``."""
    flagged = mart.filter("alert_flag").withColumn("drop_date", date_literal(drop_date))
    sample = struct(*VARIANCE_SAMPLE_COLUMNS)
    variance_alerts = alerts.build_alerts_per_drop(
        flagged, alerts.STOCK_VARIANCE, sample, POSITION_KEY
    )
    tx.add_absent(tables.ALERTS, variance_alerts)


def update_positions(tx: Transaction) -> None:
    """Merge newly loaded movements and snapshots into the current stock positions."""
    table = tables.STOCK_POSITIONS
    merged = materialise(
        positions.merge_stock_updates(
            tx.read(table), *_consume_new_stock_facts(tx, table)
        )
    )
    min_snapshot_date = merged.filter("touched").agg(F.min("snapshot_date")).first()[0]
    later_movements = tx.read(tables.FACT_MOVEMENTS).filter(
        col("movement_date") > date_literal(min_snapshot_date)
    )
    tx.replace(
        table,
        positions.reconcile_positions(
            merged, stock.aggregate_daily_flows(later_movements), tx.policy.thresholds
        ),
    )


def _compute_daily_margin(tx: Transaction, sales: DataFrame) -> DataFrame:
    products = tx.read(tables.DIM_PRODUCT)
    stores = tx.read(tables.DIM_STORE)
    return margin.daily_margin(margin.with_labels(sales, products, stores))


def _save_margin_labels(tx: Transaction) -> DataFrame:
    """Save the mart's current dimension labels for change detection in later refreshes."""
    tx.marks[_MARGIN_DEPENDENCIES_KEY] = _get_dimension_load_ids(tx)
    products = tx.read(tables.DIM_PRODUCT)
    stores = tx.read(tables.DIM_STORE)
    return tx.replace(tables.MARGIN_LABELS, margin.get_member_labels(products, stores))


def _get_dimension_load_ids(tx: Transaction) -> list[str]:
    return tx.loads(tables.DIM_PRODUCT) + tx.loads(tables.DIM_STORE)


def _consume_new_stock_facts(tx: Transaction, consumer: Table) -> list[DataFrame]:
    return [tx.take_unseen(fact, consumer.name) for fact in _STOCK_FACTS]


def _get_reconciled_period(tx: Transaction) -> Period | None:
    """Return the period the stored mart covers, if it was built under the current policy."""
    start, end, policy = tx.marks.get(
        _RECONCILIATION_DEPENDENCIES_KEY, (None, None, None)
    )
    if policy != tx.policy.saved():
        return None
    return Period(date.fromisoformat(start), date.fromisoformat(end))
