"""Feed cleaning jobs, and reports on rows rejected during cleaning and loading."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, constraints, facts
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import histories
from tallyhouse.plans.star import Star
from tallyhouse.schema import feeds
from tallyhouse.schema.rules import MOVEMENT_RULES, WRONG_SIGN
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse

log = logging.getLogger(__name__)


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales: parse dates, normalise SKUs, drop duplicate or incomplete rows, flag returns."""
    return cleaning.clean_transactions(
        LandedFeeds(spark, folder).read(feeds.TRANSACTIONS)
    )


def clean_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw stock movements, and log how many have the wrong sign."""
    movements = cleaning.clean_movements(
        LandedFeeds(spark, folder).read(feeds.MOVEMENTS)
    )
    if wrong_sign_count := movements.filter(WRONG_SIGN.broken_when).count():
        log.warning(
            "%d movements have the wrong sign; the load will refuse them",
            wrong_sign_count,
        )
    return movements


def clean_cost_master(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate each cost list to one positive cost per SKU; quarantine non-positive costs."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        return histories.clean_cost_lists(
            tx, LandedFeeds(spark, folder).read(feeds.COSTS)
        )


def clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Clean stock snapshots, keeping zero and negative quantities."""
    return cleaning.clean_snapshots(LandedFeeds(spark, folder).read(feeds.SNAPSHOTS))


def cleaning_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows removed by each cleaning step, per feed and drop."""
    return cleaning.count_removed_rows_by_step(
        LandedFeeds(spark, folder).read_each(*feeds.DAILY)
    )


def till_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report POS totals that differ from quantity times price, by store and month."""
    return cleaning.compare_pos_totals(
        LandedFeeds(spark, folder).read(feeds.TRANSACTIONS)
    )


def movement_rule_violations(
    spark: SparkSession, folder: str, enforce: bool = False
) -> DataFrame:
    """List the cleaned movements that have an unknown type, no quantity or the wrong sign.

    If ``enforce`` is set, raise ``ConstraintError`` on any violation instead.
    """
    movements = cleaning.clean_movements(
        LandedFeeds(spark, folder).read(feeds.MOVEMENTS)
    )
    violations = constraints.violations(movements, MOVEMENT_RULES)
    if enforce:
        constraints.raise_on_violations(
            constraints.count_violations(violations), feeds.MOVEMENTS.name
        )
    return violations.select(
        "row_id", "rule_name", "movement_id", "movement_type", "quantity"
    )


def load_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """List every cleaned row excluded from the fact tables, with its rejection reason."""
    star = Star(spark, folder)
    return union_by_name(
        facts.get_excluded_rows(star.screened(spec), spec) for spec in facts.ALL_SPECS
    )
