"""Additive group effects, each shrunk towards zero by a prior."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from tallyhouse.operators.rows import enable_skew_join
from tallyhouse.runtime import materialise

_EXACT_DECIMAL_TYPE = "decimal(12,8)"


@dataclass(frozen=True)
class Level:
    """A grouping level that contributes one additive effect per group.

    Attributes:
        columns: The grouping columns. Their values must not be null.
        prior_rows: Prior strength. A group with this many training rows has its effect halved.
    """

    columns: tuple[str, ...]
    prior_rows: float


def estimate(df: DataFrame, target_col: str, levels: Sequence[Level]) -> DataFrame:
    """Add an ``estimate`` of ``target_col``, fitted on the rows where it is not null.

    The estimate starts at the global mean. Each level in turn adds the mean residual of the row's
    group, with stronger shrinkage for smaller groups. An unseen group has zero effect.
    The estimate is null if there are no training rows.
    """
    feature_cols = list(
        dict.fromkeys(column for level in levels for column in level.columns)
    )
    group_stats = materialise(
        df.groupBy(*feature_cols).agg(
            F.sum(col(target_col).cast(_EXACT_DECIMAL_TYPE)).alias("total"),
            count(target_col).alias("examples"),
        )
    )
    global_mean = group_stats.agg(
        try_divide(F.sum("total"), F.sum("examples"))
    ).first()[0]
    group_stats = group_stats.withColumn(
        "estimate", lit(global_mean).cast(_EXACT_DECIMAL_TYPE)
    )
    for level in levels:
        residual_sum = expr("sum(total - examples * estimate)").cast("double")
        effects = group_stats.groupBy(*level.columns).agg(
            (residual_sum / (F.sum("examples") + level.prior_rows)).alias("effect")
        )
        group_stats = (
            group_stats.join(enable_skew_join(effects), list(level.columns))
            .withColumn(
                "estimate",
                expr("estimate + coalesce(effect, 0)").cast(_EXACT_DECIMAL_TYPE),
            )
            .drop("effect")
        )
    estimates = group_stats.select(*feature_cols, col("estimate").cast("double"))
    return df.join(enable_skew_join(estimates), feature_cols)
