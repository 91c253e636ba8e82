"""Reconciliation scope: the product-warehouse pairs with recent movements, reconciled daily."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count,
    date_add,
    element_at,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.dates import date_array
from tallyhouse.operators.rows import get_latest_date, union_by_name
from tallyhouse.schema.tables import PAIR_KEY


def get_latest_movement_dates(movements: DataFrame) -> DataFrame:
    """Return the latest movement date for each pair and drop."""
    return movements.groupBy(*PAIR_KEY, "drop_date").agg(
        F.max("movement_date").alias("last_movement_date")
    )


def refresh(
    scope: DataFrame, latest_movements: DataFrame, window_days: int
) -> DataFrame:
    """Update the scope as if it had been refreshed after each new drop in order.

    The refresh date is the latest movement date seen so far. Each refresh adds or reopens pairs
    with a movement within ``window_days`` of that date and closes the rest. The date never
    decreases, so no replay is needed: a pair is added by its first movement that arrived within
    the window, and removed at the first refresh more than ``window_days`` after the last such one.

    Args:
        scope: The current scope.
        latest_movements: Output of :func:`get_latest_movement_dates` for the movements loaded
            since the last refresh. It is read twice, so materialise it first.
        window_days: Number of days a movement keeps its pair in scope.
    """
    latest_by_drop = sorted(
        latest_movements.groupBy("drop_date").agg(F.max("last_movement_date")).collect()
    )
    watermark = get_latest_date(scope, "last_movement_date") or date.min
    refresh_dates = date_array(
        accumulate((max(day, watermark) for _, day in latest_by_drop), max)
    )
    drop_number = array_position(
        date_array(drop for drop, _ in latest_by_drop), col("drop_date")
    )
    expiry = date_add("last_movement_date", window_days)

    new_entries = latest_movements.select(
        *PAIR_KEY,
        "last_movement_date",
        element_at(refresh_dates, drop_number.cast("int")).alias("added_at"),
        lit(True).alias("is_in_scope"),
    ).filter(expiry >= col("added_at"))
    pairs = (
        union_by_name([scope, new_entries])
        .groupBy(*PAIR_KEY)
        .agg(
            F.max("is_in_scope").alias("was_open"),
            F.min("added_at").alias("added_at"),
            F.max("removed_at").alias("removed_at"),
            F.max("last_movement_date").alias("last_movement_date"),
        )
    )
    expired_on = when(
        expiry < array_max(refresh_dates),
        array_min(F.filter(refresh_dates, lambda day: day > expiry)),
    )
    removed_at = when(col("was_open"), expired_on).otherwise(col("removed_at"))
    in_scope = col("was_open") & isnull("removed_at")
    notes = when(
        in_scope, f"In scope: moved within the last {window_days} days"
    ).otherwise(f"Out of scope: no movement for more than {window_days} days")
    return pairs.withColumn("removed_at", removed_at).select(
        *PAIR_KEY,
        in_scope.alias("is_in_scope"),
        "added_at",
        "removed_at",
        "last_movement_date",
        notes.alias("notes"),
    )


def active(scope: DataFrame) -> DataFrame:
    """Return the pairs that are currently in scope."""
    return scope.filter("is_in_scope AND removed_at IS NULL")


def get_pairs_to_reconcile(scope: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the active pairs, or all distinct pairs in ``movements`` if none are active."""
    pairs = active(scope).select(*PAIR_KEY)
    return movements.select(*PAIR_KEY).distinct() if pairs.isEmpty() else pairs


def count_by_warehouse(scope: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the in-scope products at each warehouse."""
    counts = (
        active(scope)
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("scoped_sku_count"),
            F.min("added_at").alias("first_added_at"),
            F.max("added_at").alias("last_added_at"),
        )
    )
    return (
        get_warehouse_names(stores).join(counts, "warehouse_id").orderBy("warehouse_id")
    )


def get_warehouse_names(stores: DataFrame) -> DataFrame:
    """Return store IDs and names, aliased to the warehouse columns used in stock reports."""
    return stores.selectExpr("store_id AS warehouse_id", "store_name AS warehouse_name")
