"""Live stock positions: one row per SKU-warehouse pair, reconciled against its latest snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from tallyhouse.operators.reconciliation import SNAPSHOT_FIELDS, with_variance
from tallyhouse.operators.rows import union_by_name
from tallyhouse.policy import Thresholds
from tallyhouse.schema.tables import PAIR_KEY

_LATEST_SNAPSHOT_FIELDS = ("snapshot_date", *SNAPSHOT_FIELDS)


def merge_stock_updates(
    positions: DataFrame, movements: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add new movements to each pair's ``on_hand`` and keep its latest snapshot.

    ``on_hand`` is null for a pair with a snapshot but no movements yet. ``touched`` flags the pairs
    with new rows, whose ``derived_qty`` is stale until :func:`reconcile_positions` runs.
    """
    snapshot = when(isnotnull("snapshot_date"), struct(*_LATEST_SNAPSHOT_FIELDS)).alias(
        "report"
    )
    updates = union_by_name(
        [
            movements.select(*PAIR_KEY, col("quantity").alias("on_hand")),
            snapshots.select(*PAIR_KEY, snapshot),
        ]
    )
    combined = union_by_name(
        [
            positions.select(*PAIR_KEY, "on_hand", "derived_qty", snapshot),
            updates.withColumn("touched", lit(True)),
        ]
    )
    merged = combined.groupBy(*PAIR_KEY).agg(
        F.sum("on_hand").alias("on_hand"),
        F.max("report").alias("report"),
        F.max("derived_qty").alias("derived_qty"),
        (count("touched") > 0).alias("touched"),
    )
    return merged.select(*PAIR_KEY, "on_hand", "report.*", "derived_qty", "touched")


def reconcile_positions(
    positions: DataFrame, daily_movements: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Derive each updated pair's stock as of its latest snapshot date and compute the variance.

    Derived stock is ``on_hand`` minus later movements, so ``daily_movements`` only needs to go back
    to the earliest of those snapshot dates.
    """
    later_movements = (
        daily_movements.join(
            positions.filter("touched").select(*PAIR_KEY, "snapshot_date"),
            list(PAIR_KEY),
        )
        .filter("movement_date > snapshot_date")
        .groupBy(*PAIR_KEY)
        .agg(F.sum("daily_qty").alias("moved_since"))
    )
    derived_qty = when(
        col("touched") & isnotnull("snapshot_date"),
        expr("coalesce(on_hand, 0) - coalesce(moved_since, 0)"),
    ).otherwise(col("derived_qty"))
    updated = positions.join(later_movements, list(PAIR_KEY), "left").withColumn(
        "derived_qty", derived_qty
    )
    return with_variance(updated, thresholds)


def get_live_positions(positions: DataFrame) -> DataFrame:
    """Return the positions of pairs with at least one movement."""
    return positions.filter("on_hand IS NOT NULL").select(
        *PAIR_KEY,
        "on_hand",
        "snapshot_date",
        "reported_qty",
        "derived_qty",
        "alert_reason"
    )
