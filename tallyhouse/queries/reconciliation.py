"""Reconciliation scope and mart refreshes, and stock variance reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, posexplode, transform

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators import alerts, facts, reconciliation, scope, valuation
from tallyhouse.operators.rows import get_latest_date
from tallyhouse.operators.variance_history import flags_by_run
from tallyhouse.plans import backfill, daily, marts
from tallyhouse.plans.star import Star
from tallyhouse.policy import Period, Thresholds
from tallyhouse.runtime import materialise
from tallyhouse.schema import tables
from tallyhouse.schema.columns import to_ddl, create_empty_df
from tallyhouse.storage import Warehouse

_STOCK_FACT_SPECS = (facts.MOVEMENTS, facts.SNAPSHOTS)


def reconciliation_scope_refresh(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the scope with the SKU-warehouse pairs that had movements in the last 90 days.

    Stale pairs are deactivated, and inactive pairs with new movements are reactivated.
    """
    with backfill.open_with_facts(
        spark, folder, warehouse, facts.MOVEMENTS
    ).transaction() as tx:
        marts.refresh_scope(tx, tx.read(tables.FACT_MOVEMENTS))
    return tx.read(tables.RECONCILIATION_SCOPE).drop("last_movement_date", "notes")


def stock_reconciliation_refresh(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    alert_units: int | None = None,
    alert_share: Decimal | None = None,
) -> DataFrame:
    """Rebuild the daily reconciliation of derived and reported stock, and flag large variances.

    Any threshold passed in overrides the warehouse policy. A dry run does not persist facts.
    """
    star = Star(spark, folder)
    dry_run = not warehouse and not star.stored
    target = backfill.open_with_facts(
        spark, folder, warehouse, *(() if dry_run else _STOCK_FACT_SPECS)
    )
    policy = target.snapshot().policy
    policy = replace(policy, thresholds=policy.thresholds.but(alert_units, alert_share))
    with Warehouse(spark, target.root.uri, policy).transaction() as tx:
        if dry_run:
            marts.reconcile_events(tx, materialise(star.stock_events))
        else:
            marts.refresh_reconciliation(tx, rebuild=True)
    return tx.read(tables.STOCK_RECONCILIATION).drop(*tables.AUDIT_COLUMNS)


def reconciliation_restatement(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the latest drop to the mart and return positions restated by its late-arriving rows."""
    star = Star(spark, folder)
    if warehouse or star.stored:
        warehouse = warehouse or Warehouse(spark, folder)
        return backfill.load_latest_drop(
            warehouse, folder, marts.refresh_reconciliation, *_STOCK_FACT_SPECS
        )
    warehouse = Warehouse.scratch(spark)
    events_df = materialise(star.stock_events)
    in_latest_drop = col("drop_date") == date_literal(
        get_latest_date(events_df, "drop_date")
    )
    with warehouse.transaction() as tx:
        marts.reconcile_events(tx, events_df.filter(~in_latest_drop))
    with warehouse.transaction() as tx:
        return marts.reconcile_events(
            tx, events_df, new_events=events_df.filter(in_latest_drop)
        )


def variance_alert_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track flagged stock positions across runs, using the data available as of each run."""
    snapshot = daily.open_loaded(spark, folder, warehouse).snapshot()
    history_df = flags_by_run(
        marts.read_stock_events(snapshot),
        daily.reconciled_drops(snapshot),
        snapshot.policy,
    )
    sample_keys = transform(
        "samples",
        lambda sample: concat_ws(
            "|", *(sample[name] for name in reconciliation.POSITION_KEY)
        ),
    )
    return history_df.withColumn("samples", sample_keys)


def variance_threshold_sweep(
    spark: SparkSession,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    units: Sequence[int] = (0, 2, 5, 10, 20),
    shares: Sequence[Decimal] = tuple(
        map(Decimal, ("0", "0.01", "0.03", "0.05", "0.10"))
    ),
) -> DataFrame:
    """Count the alerts that each threshold combination would raise within the stored scope.

    The period defaults to the full date range of the facts. Stored data is not modified.
    """
    requested_period = Period(start or date.min, end or date.max)
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        warehouse = backfill.open_with_facts(spark, folder, None, *_STOCK_FACT_SPECS)
        reconciliation_scope_refresh(spark, warehouse.root.uri)
    star = Star(spark, warehouse.root.uri)
    first_day = start or star.stock_extent.first_day or requested_period.end
    last_day = end or star.stock_extent.last_day or requested_period.start
    positions_df = create_empty_df(spark, tables.STOCK_RECONCILIATION.columns)
    if first_day <= last_day:
        activity_df = reconciliation.aggregate_daily_activity(star.stock_events)
        pairs_df = scope.active(star.scope)
        positions_df = reconciliation.reconcile(
            activity_df, pairs_df, Period(first_day, last_day), Thresholds()
        )
    return reconciliation.sweep_thresholds(positions_df, units, shares)


def reconciliation_alert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raise one warning for all flagged stock positions, and return its row count and samples."""
    star = Star(spark, folder)
    drop_date = star.stock_extent.last_drop_date
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        marts.raise_variance_alert(tx, star.reconciliation, drop_date)
    columns = tables.STOCK_RECONCILIATION.columns
    sample_fields = {
        name: columns[name] for name in reconciliation.VARIANCE_SAMPLE_COLUMNS
    }
    alerts_df = alerts.parse_alert_samples(
        tx.read(tables.ALERTS),
        alerts.STOCK_VARIANCE,
        f"struct<{to_ddl(sample_fields)}>",
    )
    return (
        alerts_df.filter(col("drop_date") == date_literal(drop_date))
        .select("*", posexplode("samples").alias("place", "sample"))
        .selectExpr(
            "place + 1 AS sample_no",
            "alert_severity",
            "alert_type",
            "affected_table",
            "affected_rows",
            "sample.*",
        )
    )


def scope_by_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products in the reconciliation scope at each warehouse."""
    star = Star(spark, folder)
    return scope.count_by_warehouse(star.scope, star.stores)


def stock_alert_list(spark: SparkSession, folder: str) -> DataFrame:
    """Report the flagged stock positions with product and warehouse names."""
    star = Star(spark, folder)
    return reconciliation.build_alert_list(
        star.reconciliation, star.products, star.stores
    )


def reconciliation_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day's positions, missing snapshots, alerts and variance."""
    return reconciliation.summarise_by_day(Star(spark, folder).reconciliation)


def variance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report streaks of consecutive alerts, to separate persistent drift from one-day miscounts."""
    return reconciliation.variance_streaks(Star(spark, folder).reconciliation)


def variance_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the monetary value of flagged shortages and surpluses by day and warehouse."""
    star = Star(spark, folder)
    return valuation.compute_variance_value(star.reconciliation, star.costs)


def approx_variance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate variance quantiles by warehouse and month, to help set thresholds."""
    return reconciliation.estimate_variance_quantiles(
        Star(spark, folder).reconciliation
    )
