"""Estimate the probability that a SKU-warehouse pair raises a stock alert within a week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    floor,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    when,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.models import shrinkage
from tallyhouse.models.shrinkage import Level
from tallyhouse.operators.stock import pair_window
from tallyhouse.runtime import materialise
from tallyhouse.schema.tables import PAIR_KEY

# The levels are nested, so every estimate is a weighted average of observed rates.
LEVELS = (
    Level(("still_flagged",), prior_rows=5),
    Level(("still_flagged", "proneness"), prior_rows=20),
    Level(("still_flagged", "proneness", "last_week_alerts"), prior_rows=20),
)

# Fallback risk when there are fewer than two past weeks to train on.
DEFAULT_RISK = 0.5


def backtest(mart: DataFrame, end_date: date | None) -> DataFrame:
    """Return each pair's predicted risk and actual outcome for the week ending on ``end_date``.

    Alerts have two causes. Drift is persistent, and is captured by the latest report's flag and the
    previous week's alert count. Miscounts are transient, and are captured by the fraction of prior
    weeks with an alert. Past weeks are the training examples for the alert rate of each combination
    of these features.

    Args:
        mart: The stock reconciliation mart.
        end_date: The last date in the mart.
    """
    weeks_ago = floor(date_diff(date_literal(end_date), "reconciliation_date") / 7)
    report_date = when(isnotnull("reported_qty"), col("reconciliation_date"))
    weekly_alerts = mart.groupBy(*PAIR_KEY, (-weeks_ago).alias("week")).agg(
        count_if("alert_flag").alias("alerts"),
        max_by("alert_flag", report_date).alias("ended_flagged"),
    )
    had_alert = col("alerts") > 0
    preceding_window = pair_window("week").rowsBetween(Window.unboundedPreceding, -1)
    is_training_row = (col("week") < 0) & (count("*").over(preceding_window) > 0)
    features = weekly_alerts.select(
        *PAIR_KEY,
        "week",
        had_alert.alias("had_alert"),
        when(is_training_row, had_alert.cast("int")).alias("outcome"),
        coalesce(F.sum("alerts").over(preceding_window), lit(0)).alias(
            "earlier_alerts"
        ),
        last("ended_flagged", ignorenulls=True)
        .over(preceding_window)
        .alias("still_flagged"),
        ceil(avg(had_alert.cast("int")).over(preceding_window) * 10).alias("proneness"),
        last(least("alerts", lit(3))).over(preceding_window).alias("last_week_alerts"),
    ).fillna({"still_flagged": False, "proneness": 0, "last_week_alerts": 0})
    predictions = shrinkage.estimate(materialise(features), "outcome", LEVELS)
    risk = coalesce("estimate", lit(DEFAULT_RISK))
    return predictions.filter("week = 0").select(
        *PAIR_KEY, "earlier_alerts", "had_alert", risk.alias("risk")
    )
