"""Data-quality alerts: one per run, alert type and table, each with a row count and samples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    format_string,
    from_json,
    lit,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.operators.rows import union_by_name, top_rows
from tallyhouse.operators.run_log import drop_date_from_run_id, run_id_from_drop_date
from tallyhouse.schema import feeds
from tallyhouse.schema.tables import ALERTS, STAGING, STOCK_RECONCILIATION, Table

SAMPLE_SIZE = 10


@dataclass(frozen=True)
class AlertType:
    """The definition of a data-quality alert type.

    Attributes:
        name: The stored ``alert_type``.
        severity: The stored ``alert_severity``.
        table: The affected table.
        sample_field: The JSON field that holds the samples.
        message: The description template, with ``%d`` for the number of affected rows.
    """

    name: str
    severity: str
    table: Table
    sample_field: str
    message: str


ORPHAN_SKUS = AlertType(
    "orphan_skus_in_transactions",
    "WARNING",
    STAGING[feeds.TRANSACTIONS],
    "sample_orphan_skus",
    "%d sold SKUs are not on the cost list of the same drop, so their margin may be overstated.",
)

STOCK_VARIANCE = AlertType(
    "stock_reconciliation_variance",
    "WARNING",
    STOCK_RECONCILIATION,
    "sample_alerts",
    "%d daily stock positions differ from reported stock by more than both thresholds.",
)


def make_rule_violation_alert_type(table: Table) -> AlertType:
    """Return the alert type for incoming rows that violate the rules of ``table``."""
    message = "%d delivered rows break a rule of the table and are in quarantine."
    return AlertType("rule_violations", "ERROR", table, "sample_rows", message)


def malformed_records(table: Table) -> AlertType:
    """Return the alert type for source records of ``table`` that cannot be parsed."""
    message = "%d records of the extract cannot be read and are in quarantine."
    return AlertType("malformed_records", "ERROR", table, "sample_records", message)


def build_alerts_per_drop(
    affected_df: DataFrame,
    alert_type: AlertType,
    sample_expr: Column,
    order: Sequence[str],
) -> DataFrame:
    """Build one alert per ``drop_date`` in the affected rows.

    The id is a hash of the run, alert type and table, so a rerun builds the same alert.

    Args:
        affected_df: The rows that trigger the alert.
        alert_type: The type of alert to build.
        sample_expr: The value to report for each sampled row.
        order: The sort columns. The top rows become the samples.
    """
    counts = affected_df.groupBy("drop_date").agg(count("*").alias("affected_rows"))
    samples = top_rows(
        affected_df, ["drop_date"], order, SAMPLE_SIZE, "sample_no"
    ).select(
        "drop_date", struct("sample_no", sample_expr.alias("sample")).alias("numbered")
    )
    summary_df = (
        union_by_name([counts, samples])
        .groupBy("drop_date")
        .agg(
            F.max("affected_rows").alias("affected_rows"),
            sort_array(collect_list("numbered"))["sample"].alias("samples"),
        )
    )
    return build_alerts(summary_df, alert_type)


def build_alerts(summary_df: DataFrame, alert_type: AlertType) -> DataFrame:
    """Build one alert per summary row (``drop_date``, ``affected_rows``, ``samples``)."""
    samples = struct(col("samples").alias(alert_type.sample_field))
    alerts = summary_df.select(
        "drop_date",
        run_id_from_drop_date(col("drop_date")).alias("dag_run_id"),
        lit(alert_type.severity).alias("alert_severity"),
        lit(alert_type.name).alias("alert_type"),
        lit(alert_type.table.name).alias("affected_table"),
        "affected_rows",
        to_json(samples, {"ignoreNullFields": "false"}).alias("sample_values"),
        format_string(alert_type.message, "affected_rows").alias("description"),
        lit(1).alias("times_raised"),
    )
    return alerts.withColumn("alert_id", shiftrightunsigned(xxhash64(*ALERTS.key), 1))


def parse_alert_samples(
    alerts: DataFrame, alert_type: AlertType, sample_type: str
) -> DataFrame:
    """Filter stored alerts by type, adding their ``drop_date`` and parsed ``samples``."""
    parsed = from_json(
        "sample_values", f"{alert_type.sample_field} array<{sample_type}>"
    )
    matching_alerts = alerts.filter(col("alert_type") == alert_type.name)
    return matching_alerts.withColumns(
        {
            "drop_date": drop_date_from_run_id("dag_run_id"),
            "samples": parsed[alert_type.sample_field],
        }
    )


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per run, alert type and table, counting how often it was raised."""
    non_key_struct = struct(
        *(name for name in alerts.columns if name not in ALERTS.key)
    )
    earliest_alerts = alerts.groupBy(*ALERTS.key).agg(
        min_by(non_key_struct, struct("detected_at", "alert_id")).alias("first"),
        count("*").alias("times_raised"),
    )
    return earliest_alerts.select(*ALERTS.key, "first.*", "times_raised")


def get_unresolved_alerts(alerts: DataFrame) -> DataFrame:
    """Return unresolved alerts, newest first."""
    return (
        alerts.filter("resolved_at IS NULL")
        .select(
            "alert_id",
            "detected_at",
            "dag_run_id",
            "alert_severity",
            "alert_type",
            "affected_table",
            "affected_rows",
            "sample_values",
            "description",
        )
        .orderBy(desc("detected_at"), desc("alert_severity"))
    )
