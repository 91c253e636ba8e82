"""Loaders for the date, product and store dimensions."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import timestamp_ntz_literal, utc_now
from tallyhouse.operators import dimensions
from tallyhouse.plans.audit import quarantine_invalid_rows
from tallyhouse.policy import DEFAULT_CALENDAR, Period
from tallyhouse.runtime import run_in_parallel
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.rules import STORE_RULES
from tallyhouse.schema.tables import Table
from tallyhouse.storage import Snapshot, Transaction


def load_calendar(tx: Transaction, period: Period | None = None) -> None:
    """Insert missing dates from ``period``, or the policy's calendar, into the date dimension.

    If neither is set, a populated dimension is left unchanged and a new one gets the default year.
    """
    period = period or tx.policy.calendar
    if period is None and tx.loads(tables.DIM_DATE):
        return
    period = period or DEFAULT_CALENDAR
    if not any(
        existing.spanning(period) == existing for existing in get_calendar_periods(tx)
    ):
        tx.add_absent(
            tables.DIM_DATE, dimensions.build_date_dimension(tx.spark, period)
        )


def get_calendar_periods(snapshot: Snapshot) -> list[Period]:
    """Return the contiguous date ranges in the date dimension, in chronological order."""
    periods: list[Period] = []
    for (day,) in sorted(snapshot.read(tables.DIM_DATE).select("full_date").collect()):
        is_consecutive = periods and (day - periods[-1].end).days == 1
        periods.append(Period(periods.pop().start if is_consecutive else day, day))
    return periods


def upsert_products(tx: Transaction, catalog: DataFrame) -> None:
    """Upsert catalog drops into the product dimension. Keys are stable and no rows are deleted."""
    _upsert(tx, tables.DIM_PRODUCT, dimensions.get_latest_products(catalog))


def upsert_stores(tx: Transaction, raw: DataFrame) -> None:
    """Upsert store master drops into the store dimension and quarantine invalid rows."""
    run_in_parallel(
        tx.spark,
        lambda: _upsert(tx, tables.DIM_STORE, dimensions.get_latest_stores(raw)),
        lambda: quarantine_invalid_rows(tx, feeds.STORES.name, raw, STORE_RULES),
    )


def _upsert(tx: Transaction, table: Table, members: DataFrame) -> None:
    (key,) = table.key
    updates = members.withColumn("updated_at", timestamp_ntz_literal(utc_now()))
    tx.replace(table, dimensions.upsert(tx.read(table), updates, key, table.surrogate))
