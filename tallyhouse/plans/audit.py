"""Writers for the quarantine table, the alert table and the run log."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, when

from tallyhouse.functions.dates import is_in_dates, timestamp_ntz_literal, utc_now
from tallyhouse.operators import alerts, run_log
from tallyhouse.operators.constraints import violates_any_rule, get_first_violated_rule
from tallyhouse.operators.rows import keep_first
from tallyhouse.runtime import run_in_parallel
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.rules import Rule
from tallyhouse.storage import Transaction

LANDED_ROW_KEY = ("drop_date", "row_id")


def quarantine(
    tx: Transaction,
    source: str,
    rows: DataFrame,
    reason: Column,
    place: Sequence[str] = LANDED_ROW_KEY,
) -> None:
    """Store rejected rows as full JSON records for manual repair, skipping duplicates.

    Args:
        tx: The open transaction.
        source: Name of the source the rows came from.
        rows: The rejected rows.
        reason: Expression for each row's rejection reason.
        place: Key columns that identify a row within its source.
    """
    entries = rows.select(
        lit(source).alias("source"),
        to_json(struct(*place)).alias("place"),
        reason.alias("reason"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
        *{"drop_date"}.intersection(rows.columns),
    )
    tx.add_absent(
        tables.QUARANTINE, keep_first(entries, tables.QUARANTINE.key, ["record"])
    )


def quarantine_invalid_rows(
    tx: Transaction,
    source: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    place: Sequence[str] = LANDED_ROW_KEY,
) -> None:
    """Quarantine rows that fail validation, with the first violated rule as the reason."""
    quarantine(
        tx,
        source,
        rows.filter(violates_any_rule(rules)),
        get_first_violated_rule(rules),
        place,
    )


def clear_quarantined_drops(
    tx: Transaction, sources: Sequence[str], drop_dates: Collection[date]
) -> None:
    """Delete quarantined rows for drops that are being redelivered."""
    quarantined = tx.read(tables.QUARANTINE)
    is_superseded = col("source").isin(*sources) & is_in_dates("drop_date", drop_dates)
    tx.replace(
        tables.QUARANTINE, quarantined.filter(~coalesce(is_superseded, lit(False)))
    )


def import_alerts(tx: Transaction, raised: DataFrame) -> None:
    """Import alerts from other jobs, deduplicating retries by run, alert type and table."""
    rules = tables.ALERTS.rules
    deduplicated = alerts.deduplicate_alerts(raised.filter(~violates_any_rule(rules)))
    source = feeds.BRANCH_ALERTS.name
    run_in_parallel(
        tx.spark,
        lambda: tx.add_absent(tables.ALERTS, deduplicated),
        lambda: quarantine_invalid_rows(tx, source, raised, rules, ["alert_id"]),
    )


def resolve_alerts(tx: Transaction, alert_ids: Sequence[int], notes: str) -> int:
    """Resolve the open alerts with these IDs and return the count. Reruns do not re-raise them."""
    existing = tx.read(tables.ALERTS)
    should_resolve = col("alert_id").isin(*alert_ids) & isnull("resolved_at")
    resolution = {
        "resolved_at": timestamp_ntz_literal(utc_now()),
        "resolution_notes": lit(notes),
    }
    updates = {
        name: when(should_resolve, value).otherwise(existing[name])
        for name, value in resolution.items()
    }
    tx.replace(tables.ALERTS, existing.withColumns(updates))
    return existing.filter(should_resolve).count()


def import_runs(tx: Transaction, attempts: DataFrame) -> None:
    """Import other jobs' task attempts and their durations into the run log, without duplicates."""
    rules = tables.RUN_LOG.rules
    run_in_parallel(
        tx.spark,
        lambda: tx.add_absent(tables.RUN_LOG, run_log.accepted(attempts)),
        lambda: quarantine_invalid_rows(
            tx, feeds.BRANCH_RUNS.name, attempts, rules, ["run_id"]
        ),
    )
