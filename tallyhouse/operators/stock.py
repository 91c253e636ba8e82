"""Stock levels derived from movements. A *pair* is one product at one warehouse.

Movements are pre-aggregated to one row per pair and day, so the size of a window partition is
bounded by the number of calendar days, regardless of movement volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.numbers import ratio, sum_where
from tallyhouse.operators.rows import never_broadcast
from tallyhouse.policy import Period
from tallyhouse.schema.rules import MOVEMENT_TYPES
from tallyhouse.schema.tables import PAIR_KEY


def pair_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by pair and ordered by the given columns."""
    return Window.partitionBy(*PAIR_KEY).orderBy(*order_cols)


def cumulative_pair_window(*order_cols: str) -> WindowSpec:
    """Return a per-pair window covering all rows up to and including the current row."""
    return pair_window(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def on_hand(movements: DataFrame) -> DataFrame:
    """Sum each pair's movements to get its on-hand quantity, which may be negative."""
    return movements.groupBy(*PAIR_KEY).agg(
        F.sum("quantity").alias("on_hand"),
        count("*").alias("movement_count"),
        F.max("movement_date").alias("last_movement_date"),
    )


def aggregate_daily_flows(movements: DataFrame) -> DataFrame:
    """Aggregate net, inbound and per-type (``<type>_qty``) quantities by pair and day."""
    totals_by_type = (
        sum_where(col("movement_type") == movement_type, "quantity").alias(
            f"{movement_type}_qty"
        )
        for movement_type in MOVEMENT_TYPES
    )
    return movements.groupBy(*PAIR_KEY, "movement_date").agg(
        F.sum("quantity").alias("daily_qty"),
        sum_where(col("quantity") > 0, "quantity").alias("inflow_qty"),
        *totals_by_type,
    )


def running_balance(flows: DataFrame) -> DataFrame:
    """Return the net quantity and running balance for each pair and movement date."""
    balance = F.sum("daily_qty").over(cumulative_pair_window("movement_date"))
    return flows.select(
        *PAIR_KEY, "movement_date", "daily_qty", balance.alias("running_balance")
    )


def forward_fill_days(
    sparse_flows: DataFrame, pairs: DataFrame, last_day: date
) -> DataFrame:
    """Forward-fill each pair's balance across days with no activity.

    Each sparse row is repeated until the pair's next row. The explode runs after the only shuffle,
    so no calendar join is needed and the dense rows are never shuffled.

    Args:
        sparse_flows: At most one row per pair and ``day``, with the net movement in ``daily_qty``.
        pairs: The pairs to include, each with its output start date in ``first_day``.
        last_day: The output end date, inclusive.

    Returns:
        One row per pair and ``reconciliation_date``, with the end-of-day ``derived_qty`` and the
        columns of its source row in ``sparse_flows``.
    """
    end_date = date_literal(last_day)
    pair_days = pairs.join(
        never_broadcast(sparse_flows.filter(col("day") <= end_date)),
        list(PAIR_KEY),
        "left",
    )
    is_first = lag("day").over(pair_window("day")).isNull()
    date_ranges = pair_days.withColumns(
        {
            "balance": F.sum("daily_qty").over(cumulative_pair_window("day")),
            "since": greatest("first_day", when(~is_first, col("day"))),
            "until": coalesce(
                date_sub(lead("day").over(pair_window("day")), 1), end_date
            ),
        }
    )
    balance = expr("coalesce(if(day <= reconciliation_date, balance, NULL), 0)")
    return (
        date_ranges.filter("since <= until")
        .withColumn("reconciliation_date", explode(sequence("since", "until")))
        .withColumn("derived_qty", balance)
        .drop("first_day", "balance", "since", "until")
    )


def compute_dense_balance(
    flows: DataFrame, pairs: DataFrame, period: Period
) -> DataFrame:
    """Compute each pair's end-of-day stock for every day in a period.

    Movements before the period count towards its opening balance.
    """
    sparse_flows = flows.select(
        *PAIR_KEY, col("movement_date").alias("day"), "daily_qty"
    )
    target_pairs = pairs.select(
        *PAIR_KEY, date_literal(period.start).alias("first_day")
    )
    return forward_fill_days(sparse_flows, target_pairs, period.end).select(
        "reconciliation_date", *PAIR_KEY, "derived_qty"
    )


def compute_roll_forward(flows: DataFrame, as_of: date | None) -> DataFrame:
    """Compute the monthly stock roll-forward by movement type, through the month of ``as_of``.

    Each pair's series starts in the month of its first movement and includes inactive months.
    """
    qty_cols = [f"{movement_type}_qty" for movement_type in MOVEMENT_TYPES]
    monthly_flows = flows.groupBy(
        *PAIR_KEY, month_start("movement_date").alias("moved_in")
    ).agg(
        F.sum("daily_qty").alias("net_qty"),
        *(F.sum(qty_col).alias(qty_col) for qty_col in qty_cols),
    )
    fill_until = coalesce(
        add_months(lead("moved_in").over(pair_window("moved_in")), -1),
        date_literal(as_of),
    )
    monthly_balances = monthly_flows.withColumns(
        {
            "closing_qty": F.sum("net_qty").over(cumulative_pair_window("moved_in")),
            "until": fill_until,
        }
    ).withColumn(
        "month_start", expr("explode(sequence(moved_in, until, INTERVAL 1 MONTH))")
    )
    return monthly_balances.selectExpr(
        *PAIR_KEY,
        "month_start",
        "closing_qty - if(month_start = moved_in, net_qty, 0) AS opening_qty",
        *(
            f"if(month_start = moved_in, {qty_col}, 0) AS {qty_col}"
            for qty_col in qty_cols
        ),
        "closing_qty",
    )


def find_stock_out_periods(flows: DataFrame, as_of: date | None) -> DataFrame:
    """Find each pair's periods of consecutive out-of-stock days, up to ``as_of``."""
    as_of_date = date_literal(as_of)
    next_movement_date = lead("movement_date").over(pair_window("movement_date"))
    balances = running_balance(flows).withColumns(
        {
            "until": coalesce(date_sub(next_movement_date, 1), as_of_date),
            # Gaps and islands: the running count of in-stock days identifies each stock-out period.
            "spell": count_if(col("running_balance") > 0).over(
                cumulative_pair_window("movement_date")
            ),
        }
    )
    start = F.min("movement_date")
    end = F.max("until")
    return (
        balances.filter("running_balance <= 0")
        .groupBy(*PAIR_KEY, "spell")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            (date_diff(end, start) + 1).alias("spell_days"),
            F.min("running_balance").alias("lowest_qty"),
            (end == as_of_date).alias("is_ongoing"),
        )
        .drop("spell")
    )


def days_of_cover(
    flows: DataFrame, as_of: date | None, window_days: int = 28
) -> DataFrame:
    """Compute each pair's days of cover from its sales in the ``window_days`` up to ``as_of``.

    Cover is 0 if the pair is out of stock, and null if it had no sales in the window.
    """
    is_recent = date_diff(date_literal(as_of), "movement_date") < window_days
    on_hand_qty = F.sum("daily_qty")
    sold_qty = -sum_where(is_recent, "sale_out_qty")
    return flows.groupBy(*PAIR_KEY).agg(
        on_hand_qty.alias("on_hand"),
        sold_qty.alias("recent_units"),
        ratio(greatest(on_hand_qty, lit(0)) * window_days, sold_qty, 18, 1).alias(
            "days_of_cover"
        ),
    )


def compute_fifo_ageing(flows: DataFrame, as_of: date | None) -> DataFrame:
    """Split each pair's on-hand stock into FIFO layers by inflow date."""
    newest_first = Window.partitionBy(*PAIR_KEY).orderBy(desc("movement_date"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newer_rows_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    unallocated_qty = F.sum("daily_qty").over(full_window) - coalesce(
        F.sum("inflow_qty").over(newer_rows_window), lit(0)
    )
    layers = flows.select(
        *PAIR_KEY,
        col("movement_date").alias("inflow_date"),
        least("inflow_qty", unallocated_qty).alias("units_left"),
        date_diff(date_literal(as_of), "movement_date").alias("age_days"),
    )
    return layers.filter("units_left > 0")
