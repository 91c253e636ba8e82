"""Impute missing unit costs so that they need not be treated as zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, expr, lit, log, when

from tallyhouse.models import shrinkage
from tallyhouse.models.shrinkage import Level
from tallyhouse.operators.costs import with_current_cost
from tallyhouse.runtime import materialise

# Mark-ups vary widely by category and only slightly by brand, so brand gets a stronger prior.
LEVELS = (Level(("category",), prior_rows=0.5), Level(("brand",), prior_rows=3))


def estimate_costs(
    products: DataFrame, costs: DataFrame, is_holdout: Column
) -> DataFrame:
    """Estimate cost as list price times a cost-to-price ratio fitted per category and brand.

    The ratio is fitted on a log scale, which keeps estimates positive and errors relative.

    Args:
        products: The product dimension. Products without a positive price are excluded.
        costs: The cost dimension.
        is_holdout: Predicate selecting products with a known cost to hold out for evaluation.

    Returns:
        Holdout products and those with no cost, with ``baseline_cost`` from the global mean ratio
        for comparison. Empty if there is no training data.
    """
    priced_products = with_current_cost(products.filter("list_price > 0"), costs)
    cost_ratio = expr("CAST(unit_cost AS double) / list_price")
    features = materialise(
        priced_products.select(
            "sku",
            "category",
            "brand",
            "list_price",
            col("unit_cost").alias("actual_cost"),
            when(~is_holdout, cost_ratio).alias("share"),
        )
    )
    mean_cost_ratio = features.agg(avg(col("share").cast("decimal(28,18)"))).first()[0]
    predictions = shrinkage.estimate(
        features.withColumn("target", log("share")), "target", LEVELS
    )
    return predictions.filter("share IS NULL AND estimate IS NOT NULL").select(
        "sku",
        "list_price",
        "actual_cost",
        (col("list_price") * lit(mean_cost_ratio).cast("double")).alias(
            "baseline_cost"
        ),
        (col("list_price") * exp("estimate")).alias("estimated_cost"),
    )
