"""Load jobs for branch alerts and task attempts, and reports on alerts and tasks."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import alerts, run_log
from tallyhouse.plans import audit
from tallyhouse.plans.star import Star
from tallyhouse.schema import feeds, tables
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def alert_log_merge(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load branch alerts, deduplicating those repeated by task retries."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        audit.import_alerts(tx, LandedFeeds(spark, folder).read(feeds.BRANCH_ALERTS))
    return tx.read(tables.ALERTS).selectExpr(
        *tables.ALERTS.key,
        "alert_id",
        "detected_at",
        "alert_severity",
        "int(affected_rows)",
        "resolved_at",
        "times_raised",
    )


def run_log_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load task attempts into the run log, validating their status and computing their duration."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        audit.import_runs(tx, LandedFeeds(spark, folder).read(feeds.BRANCH_RUNS))
    return tx.read(tables.RUN_LOG).selectExpr(
        "run_id",
        "dag_id",
        "dag_run_id",
        "task_id",
        "started_at",
        "finished_at",
        "duration_seconds",
        "status",
        "int(rows_in)",
        "int(rows_out)",
        "int(rows_changed)",
        "notes",
        "error_message",
    )


def unresolved_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Report unresolved data-quality alerts, newest first."""
    return alerts.get_unresolved_alerts(Star(spark, folder).alerts)


def task_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report failure, retry, recovery and duration metrics per task."""
    return run_log.task_health(Star(spark, folder).run_log)
