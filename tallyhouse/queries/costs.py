"""Load jobs and reports for the cost history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.operators import cleaning, constraints, costs, history
from tallyhouse.operators.history import COST_HISTORY
from tallyhouse.operators.rows import get_distinct_dates
from tallyhouse.plans import histories
from tallyhouse.plans.star import Star
from tallyhouse.runtime import materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def cost_scd2_merge(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the daily cost lists into an SCD Type 2 dimension that tracks cost and supplier."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        histories.merge_costs(tx, LandedFeeds(spark, folder).read(feeds.COSTS))
    return tx.read(tables.DIM_PRODUCT_COST).drop(*tables.AUDIT_COLUMNS)


def cost_change_log(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the cost lists and return the stored change log."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        histories.merge_costs(tx, LandedFeeds(spark, folder).read(feeds.COSTS))
    return history.read_change_log(tx.read(tables.CHANGE_LOG), COST_HISTORY).select(
        "drop_date",
        "sku",
        "effective_date",
        "change_type",
        col("closed_key").alias("closed_cost_key"),
        col("new_key").alias("new_cost_key"),
        *history.flatten_old_new_columns(COST_HISTORY),
        "notes",
    )


def cost_merge_onto_legacy(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Migrate the legacy cost history, preserving its keys, and merge in the new cost lists."""
    source = LandedFeeds(spark, folder)
    legacy = source.read(feeds.LEGACY_COSTS)
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        histories.migrate_legacy_costs(tx, legacy, source.read(feeds.COSTS))
    legacy_key = when(isnull("opened_by_drop"), col("cost_key"))
    versions = history.exclude_placeholder(
        tx.read(tables.DIM_PRODUCT_COST), COST_HISTORY
    )
    return versions.withColumn("legacy_cost_key", legacy_key).drop(
        *tables.AUDIT_COLUMNS
    )


def cost_history_check(
    spark: SparkSession, folder: str, enforce: bool = False
) -> DataFrame:
    """List the versions in the legacy cost history that violate a constraint.

    If ``enforce`` is set, raise ``ConstraintError`` on any violation instead.
    """
    legacy = LandedFeeds(spark, folder).read(feeds.LEGACY_COSTS)
    if enforce:
        histories.validate_history(legacy, COST_HISTORY)
    return constraints.find_history_violations(legacy, "sku").select(
        "cost_key", "rule_name", "sku"
    )


def cost_change_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the merge of the latest cost list, assigning each SKU one of five change types."""
    cost_lists = _cost_lists(spark, folder)
    drop_dates = [
        snapshot.drop_date
        for snapshot in history.plan_snapshots(cost_lists, COST_HISTORY)
        if snapshot.merged
    ]
    # The current versions always match the most recently merged cost list.
    current = cost_lists.filter(is_in_dates("drop_date", drop_dates[-2:-1]))
    incoming = cost_lists.filter(is_in_dates("drop_date", drop_dates[-1:]))
    return history.diff_snapshot(current, incoming, COST_HISTORY).select(
        "sku", "change_type", *history.flatten_old_new_columns(COST_HISTORY)
    )


def declared_change_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cost changes declared by buyers with those detected in the cost lists."""
    cost_lists = _cost_lists(spark, folder)
    declared_changes = LandedFeeds(spark, folder).read(feeds.DECLARED_CHANGES)
    return costs.check_declared_changes(
        cost_lists, get_distinct_dates(cost_lists), declared_changes
    )


def cost_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effective date, merge status and change counts for each cost list."""
    is_cost_dimension = col("dimension_table") == tables.DIM_PRODUCT_COST.name
    return (
        Star(spark, folder).merge_log.filter(is_cost_dimension).drop("dimension_table")
    )


def cost_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of logged cost changes by run and change type."""
    return costs.count_changes_by_run(Star(spark, folder).change_log)


def product_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report the full cost history of every SKU in the change log, with product names."""
    star = Star(spark, folder)
    return costs.get_changed_sku_history(star.costs, star.change_log, star.products)


def cost_coverage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many products in each category have a current cost."""
    star = Star(spark, folder)
    return costs.coverage_by_category(star.products, star.costs)


def _cost_lists(spark: SparkSession, folder: str) -> DataFrame:
    return materialise(
        cleaning.clean_costs(LandedFeeds(spark, folder).read(feeds.COSTS))
    )
