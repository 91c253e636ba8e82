"""Daily reconciliation of stock derived from movements against warehouse snapshots."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    when,
)

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.numbers import ratio, sum_where
from tallyhouse.operators.rows import (
    filter_new_rows,
    never_broadcast,
    repartition_by_size,
    union_by_name,
)
from tallyhouse.operators.scope import get_warehouse_names
from tallyhouse.operators.stock import (
    forward_fill_days,
    pair_window,
    cumulative_pair_window,
)
from tallyhouse.policy import Period, Thresholds
from tallyhouse.runtime import materialise
from tallyhouse.schema.columns import require_columns
from tallyhouse.schema.tables import PAIR_KEY

POSITION_KEY = ("reconciliation_date", *PAIR_KEY)

# Columns of a flagged position that are included in an alert.
VARIANCE_SAMPLE_COLUMNS = (
    *POSITION_KEY,
    "derived_qty",
    "reported_qty",
    "abs_variance",
    "pct_variance",
)

# Possible reconciliation outcomes.
FLAGGED = "variance_above_threshold"
UNREPORTED = "no_erp_snapshot"
RECONCILED = "reconciled"

# Field order matters: each day's latest snapshot is used, with ties broken by the greatest source.
SNAPSHOT_FIELDS = ("snapshot_taken_at", "snapshot_source", "reported_qty")


@dataclass(frozen=True)
class StockExtent:
    """Date bounds of the stock fact tables. All dates are None if the tables are empty."""

    first_day: date | None
    last_day: date | None
    last_movement_date: date | None
    last_drop_date: date | None

    @property
    def period(self) -> Period | None:
        """The date range to reconcile."""
        return self.first_day and Period(self.first_day, self.last_day)


def stock_events(movements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union movements and snapshots into stock events.

    Each event has a SKU-warehouse pair, a ``day``, and either a ``daily_qty`` or a ``report``.
    """
    require_columns(
        movements, (*PAIR_KEY, "drop_date", "movement_date", "quantity"), "movements"
    )
    require_columns(
        snapshots,
        (*PAIR_KEY, "drop_date", "snapshot_date", *SNAPSHOT_FIELDS),
        "snapshots",
    )
    movement_events = movements.selectExpr(
        *PAIR_KEY,
        "drop_date",
        "movement_date AS day",
        "CAST(quantity AS bigint) AS daily_qty",
    )
    snapshot_events = snapshots.selectExpr(
        *PAIR_KEY,
        "drop_date",
        "snapshot_date AS day",
        f"struct({', '.join(SNAPSHOT_FIELDS)}) AS report",
    )
    return union_by_name([movement_events, snapshot_events])


def filter_movement_events(events: DataFrame) -> DataFrame:
    """Filter :func:`stock_events` to movements, renaming ``day`` to ``movement_date``."""
    return events.filter("daily_qty IS NOT NULL").withColumnRenamed(
        "day", "movement_date"
    )


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate :func:`stock_events` to one row per pair and day, avoiding a fact-to-fact join.

    ``daily_qty`` is null on days without movements, and ``report`` on days without a snapshot.
    """
    return events.groupBy(*PAIR_KEY, "day").agg(
        F.max("drop_date").alias("drop_date"),
        F.sum("daily_qty").alias("daily_qty"),
        F.max("report").alias("report"),
    )


def compute_extent(events: DataFrame) -> StockExtent:
    """Compute the date bounds of :func:`stock_events` or :func:`aggregate_daily_activity` output."""
    last_movement_date = F.max(when(isnotnull("daily_qty"), col("day")))
    return StockExtent(
        *events.agg(
            F.min("day"), F.max("day"), last_movement_date, F.max("drop_date")
        ).first()
    )


def get_active_pairs(
    activity: DataFrame, as_of: date | None, window_days: int
) -> DataFrame:
    """Return active pairs for a new scope: those with movements within ``window_days`` of ``as_of``."""
    is_recent = col("movement_date") >= date_sub(date_literal(as_of), window_days)
    return (
        filter_movement_events(activity).filter(is_recent).select(*PAIR_KEY).distinct()
    )


def with_variance(positions: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the variance between ``derived_qty`` and ``reported_qty``, and the alert flag and reason.

    The percentage variance is rounded before the threshold check. It is null when ``reported_qty``
    is 0, so those positions never raise an alert.
    """
    require_columns(positions, ("derived_qty", "reported_qty"), "stock positions")
    abs_variance = expr("abs(CAST(derived_qty AS bigint) - reported_qty)")
    pct_variance = ratio(abs_variance, expr("abs(CAST(reported_qty AS bigint))"))
    is_alert = expr(
        f"abs_variance > {thresholds.units} AND pct_variance > {thresholds.share}"
    )
    reason = (
        when(is_alert, FLAGGED)
        .when(isnull("reported_qty"), UNREPORTED)
        .otherwise(RECONCILED)
    )
    return positions.withColumns(
        {"abs_variance": coalesce(abs_variance, lit(0)), "pct_variance": pct_variance}
    ).withColumns(
        {"alert_flag": coalesce(is_alert, lit(False)), "alert_reason": reason}
    )


def reconcile(
    activity: DataFrame,
    pairs: DataFrame,
    period: Period,
    thresholds: Thresholds,
    estimated_rows: int = 0,
) -> DataFrame:
    """Reconcile derived against reported stock for each pair on every day of a period.

    Args:
        activity: The output of :func:`aggregate_daily_activity`.
        pairs: The pairs to reconcile. An optional ``first_day`` column overrides the period start.
        period: The date range to reconcile.
        thresholds: The variance thresholds for raising an alert.
        estimated_rows: Approximate number of output positions, if known. Sets the partition count.
    """
    if "first_day" not in pairs.columns:
        pairs = pairs.withColumn("first_day", date_literal(period.start))
    daily_stock = forward_fill_days(
        activity,
        repartition_by_size(
            pairs.select(*PAIR_KEY, "first_day"), PAIR_KEY, estimated_rows
        ),
        period.end,
    )
    snapshot = when(col("reconciliation_date") == col("day"), col("report"))
    positions = daily_stock.select(
        *POSITION_KEY,
        "derived_qty",
        snapshot["reported_qty"].alias("reported_qty"),
        snapshot["snapshot_source"].alias("snapshot_source"),
    )
    return with_variance(positions, thresholds)


def reconcile_since(
    mart: DataFrame,
    events: DataFrame,
    pairs: DataFrame,
    period: Period,
    since: date,
    thresholds: Thresholds,
    estimated_rows: int = 0,
) -> DataFrame:
    """Return the rows to incrementally refresh a mart whose facts changed on or after ``since``.

    Recomputes all days from ``since``, using the mart's previous-day balances as opening balances,
    and backfills missing earlier days for pairs entering the scope. Older facts are read only for
    those pairs. Rows retained from when a pair was previously in scope are still valid, because
    late-arriving data for any of those days would have overwritten that day.

    Args:
        mart: The stored mart, including hidden rows. It must extend to the day before ``since``.
        events: All :func:`stock_events`.
        pairs: The pairs currently in scope.
        period: The date range that the mart now covers. It starts before ``since``.
        since: The first day to recompute.
        thresholds: The thresholds that the stored mart was built with.
        estimated_rows: See :func:`reconcile`.
    """
    cutoff = date_literal(since)
    join_key = list(PAIR_KEY)
    opening_balances = mart.filter(
        col("reconciliation_date") == date_sub(cutoff, 1)
    ).selectExpr(*PAIR_KEY, "reconciliation_date AS day", "derived_qty AS daily_qty")
    event_dfs = [opening_balances, events.filter(col("day") >= cutoff)]
    pair_dfs = [
        pairs.join(opening_balances, join_key, "left_semi").select(
            *PAIR_KEY, cutoff.alias("first_day")
        )
    ]
    new_pairs = materialise(
        filter_new_rows(pairs.select(*PAIR_KEY), opening_balances, PAIR_KEY)
    )
    if not new_pairs.isEmpty():
        event_dfs.append(
            events.filter(col("day") < cutoff).join(new_pairs, join_key, "left_semi")
        )
        retained = mart.filter(col("reconciliation_date") < cutoff).join(
            new_pairs, join_key, "left_semi"
        )
        last_retained_date = F.max("reconciliation_date")
        backfill_start = coalesce(
            date_add(last_retained_date, 1), date_literal(period.start)
        )
        pair_dfs.append(
            union_by_name([new_pairs, retained])
            .groupBy(*PAIR_KEY)
            .agg(backfill_start.alias("first_day"))
        )
    return reconcile(
        aggregate_daily_activity(union_by_name(event_dfs)),
        union_by_name(pair_dfs),
        period,
        thresholds,
        estimated_rows,
    )


def sweep_thresholds(
    positions: DataFrame,
    abs_thresholds: Collection[int],
    pct_thresholds: Collection[Decimal],
) -> DataFrame:
    """Count alerts per warehouse for each combination of absolute and percentage threshold.

    Each pair's positions are first bucketed by how many thresholds of each type they exceed, so
    only those few buckets are exploded across the combinations.
    """
    abs_thresholds = sorted(set(abs_thresholds))
    pct_thresholds = sorted(set(pct_thresholds))

    def count_exceeded(column: str, thresholds: list) -> Column:
        return expr(
            " + ".join(
                [
                    "0",
                    *(f"if({column} > {threshold}, 1, 0)" for threshold in thresholds),
                ]
            )
        )

    def explode_thresholds(thresholds: list, dtype: str, *aliases: str) -> Column:
        return posexplode(
            lit(list(map(str, thresholds))).cast(f"array<{dtype}>")
        ).alias(*aliases)

    buckets = positions.groupBy(
        *PAIR_KEY,
        count_exceeded("abs_variance", abs_thresholds).alias("units_exceeded"),
        count_exceeded("pct_variance", pct_thresholds).alias("shares_exceeded"),
    ).agg(
        count("reported_qty").alias("compared"), F.sum("abs_variance").alias("variance")
    )
    exploded = buckets.select(
        "*", explode_thresholds(abs_thresholds, "int", "unit_no", "abs_threshold")
    ).select(
        "*",
        explode_thresholds(pct_thresholds, "decimal(5,4)", "share_no", "pct_threshold"),
    )
    is_alert = expr("unit_no < units_exceeded AND share_no < shares_exceeded")
    group_key = ("warehouse_id", "abs_threshold", "pct_threshold")
    per_sku = exploded.groupBy(*group_key, "sku").agg(
        F.sum("compared").alias("compared"),
        sum_where(is_alert, "compared").alias("alerts"),
        sum_where(is_alert, "variance").alias("variance"),
    )
    return per_sku.groupBy(*group_key).agg(
        F.sum("compared").alias("compared_positions"),
        F.sum("alerts").alias("alert_positions"),
        count_if(col("alerts") > 0).alias("alert_skus"),
        F.sum("variance").alias("variance_units"),
    )


def find_restated_positions(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Find positions present in both versions of the mart whose quantities differ."""
    value_columns = ("derived_qty", "reported_qty", "alert_reason")

    def prefix_columns(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.selectExpr(
            *POSITION_KEY, *(f"{name} AS {prefix}_{name}" for name in value_columns)
        )

    return (
        prefix_columns(old_mart, "old")
        .join(never_broadcast(prefix_columns(new_mart, "new")), list(POSITION_KEY))
        .filter(
            "old_derived_qty <> new_derived_qty OR NOT old_reported_qty <=> new_reported_qty"
        )
        .select(
            *POSITION_KEY,
            *(
                f"{prefix}_{name}"
                for name in value_columns
                for prefix in ("old", "new")
            ),
        )
    )


def build_alert_list(
    mart: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """List flagged positions with product and warehouse names, by date and descending variance."""
    return (
        mart.filter("alert_flag")
        .join(get_warehouse_names(stores), "warehouse_id")
        .join(products.select("sku", "product_name", "category"), "sku")
        .select(
            "reconciliation_date",
            "sku",
            "product_name",
            "category",
            "warehouse_id",
            "warehouse_name",
            "derived_qty",
            "reported_qty",
            "abs_variance",
            "pct_variance",
            "alert_reason",
        )
        .orderBy("reconciliation_date", desc("abs_variance"), "sku")
    )


def summarise_by_day(mart: DataFrame) -> DataFrame:
    """Return daily counts of positions, missing snapshots and alerts, with variance statistics."""
    return (
        mart.groupBy("reconciliation_date")
        .agg(
            count("*").alias("scoped_positions"),
            count_if(isnull("snapshot_source")).alias("missing_snapshots"),
            count_if("alert_flag").alias("alert_positions"),
            ratio(F.sum("abs_variance"), count("*"), 20, 2).alias("avg_abs_variance"),
            F.max("abs_variance").alias("max_abs_variance"),
        )
        .orderBy("reconciliation_date")
    )


def variance_streaks(mart: DataFrame) -> DataFrame:
    """Group each pair's consecutive alerts into streaks, ignoring days without a snapshot."""
    date_column = "reconciliation_date"
    reported_positions = mart.filter("reported_qty IS NOT NULL").withColumns(
        {
            # Gaps and islands: non-alert rows separate streaks, so their running count is a streak ID.
            "streak": count_if(~col("alert_flag")).over(
                cumulative_pair_window(date_column)
            ),
            "is_last_report": lead(date_column).over(pair_window(date_column)).isNull(),
        }
    )
    return (
        reported_positions.filter("alert_flag")
        .groupBy(*PAIR_KEY, "streak")
        .agg(
            F.min(date_column).alias("start_date"),
            F.max(date_column).alias("end_date"),
            count("*").alias("alert_days"),
            F.max("abs_variance").alias("max_abs_variance"),
            max_by(expr("reported_qty - derived_qty"), date_column).alias(
                "last_difference"
            ),
            F.max("is_last_report").alias("is_ongoing"),
        )
        .drop("streak")
    )


def estimate_variance_quantiles(
    mart: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of non-zero variances per warehouse and month, using mergeable sketches."""
    estimates = percentile_approx(
        "abs_variance", [percentile / 100 for percentile in percentiles]
    )

    def get_percentile(index: int) -> Column:
        return estimates[index].alias(f"p{percentiles[index]}")

    return (
        mart.filter("abs_variance > 0")
        .groupBy("warehouse_id", month_start("reconciliation_date"))
        .agg(
            count("*").alias("positions"), *map(get_percentile, range(len(percentiles)))
        )
    )
