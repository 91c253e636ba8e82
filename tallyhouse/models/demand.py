"""Forecast daily demand as each product's recent share of the median total for that weekday."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
)

from tallyhouse.functions.dates import date_array, date_literal
from tallyhouse.functions.numbers import sum_where
from tallyhouse.runtime import materialise

# Daily sales are scaled down so that their total is capped at this multiple of the weekday median.
OUTLIER_THRESHOLD = 1.5

# The weight of the latest history day. Weights are integers so that their sums are exact.
_FULL_WEIGHT = 10_000


def backtest(
    sales: DataFrame, horizon_days: int = 14, half_life_days: float = 14
) -> DataFrame:
    """Forecast the last ``horizon_days`` from prior history, returning forecasts and actuals.

    Weekly seasonality is the median total for each weekday, as most products' sales are too sparse
    to estimate their own. A product's share is an exponentially weighted mean with a half-life of
    ``half_life_days``, so it tracks trends. Both are robust to a single outlier day.

    Returns:
        One row per horizon day and SKU sold in the history, with ``baseline_units`` (its unweighted
        daily mean) for comparison.
    """
    daily_sales = materialise(
        sales.filter("NOT is_return")
        .groupBy("sku", col("transaction_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    daily_totals = dict(daily_sales.groupBy("day").agg(F.sum("units")).collect())
    days = _date_range(min(daily_totals), max(daily_totals)) if daily_totals else []
    history = {day: daily_totals.get(day, 0) for day in days[:-horizon_days]}
    weekday_medians = _compute_weekday_medians(history)
    weights, exposure = _compute_day_weights(history, weekday_medians, half_life_days)

    day_index = date_diff("day", date_literal(min(daily_totals, default=None)))
    in_history = day_index < len(history)
    weighted_units = col("units") * get(_array_literal(weights, "bigint"), day_index)
    actuals = (
        sum_where(day_index == len(history) + offset, "units")
        for offset in range(horizon_days)
    )
    sku_stats = daily_sales.groupBy("sku").agg(
        try_divide(sum_where(in_history, "units"), lit(len(history))).alias(
            "baseline_units"
        ),
        (sum_where(in_history, weighted_units) / (exposure or 1)).alias("share"),
        array(*actuals).alias("actuals"),
    )
    weekday_median = _array_literal(weekday_medians, "double")[
        F.weekday("forecast_date")
    ]
    return (
        sku_stats.filter("baseline_units > 0")
        .select(
            "*",
            posexplode(date_array(days[-horizon_days:])).alias(
                "ahead", "forecast_date"
            ),
        )
        .select(
            "sku",
            "forecast_date",
            expr("actuals[ahead]").alias("actual_units"),
            "baseline_units",
            (col("share") * weekday_median).alias("forecast_units"),
        )
    )


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _compute_weekday_medians(history: Mapping[date, int]) -> list[float]:
    """Return each weekday's median total, Monday first. Missing weekdays use the overall median."""
    return [
        median(
            [total for day, total in history.items() if day.weekday() == weekday]
            or history.values()
            or [0]
        )
        for weekday in range(7)
    ]


def _compute_day_weights(
    history: Mapping[date, int], weekday_medians: Sequence[float], half_life_days: float
) -> tuple[list[int], float]:
    """Return each day's outlier-adjusted weight and the decay-weighted sum of weekday medians."""
    weights, exposure = [], 0.0
    for day_number, (day, total) in enumerate(history.items(), 1):
        decay = round(
            _FULL_WEIGHT * 0.5 ** ((len(history) - day_number) / half_life_days)
        )
        weekday_median = weekday_medians[day.weekday()]
        weights.append(
            round(decay * min(1, OUTLIER_THRESHOLD * weekday_median / max(total, 1)))
        )
        exposure += decay * weekday_median
    return weights, exposure


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    return expr(f"array({', '.join(map(repr, values))})").cast(f"array<{element_type}>")
