"""Staging loads and data quality checks for the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import alerts, facts, feed_checks
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import staging
from tallyhouse.plans.star import Star
from tallyhouse.schema import feeds, tables
from tallyhouse.sources import arrival
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def source_arrival_wait(
    spark: SparkSession,
    folder: str,
    drop_date: date | None = None,
    wait_policy: arrival.Patience = arrival.DEFAULT_PATIENCE,
) -> DataFrame:
    """Wait for a drop to arrive in all four daily feeds, then report each drop's completeness.

    ``drop_date`` defaults to the latest drop date in any feed. On timeout, raises
    ``SourceTimeoutError`` listing the feeds that are still missing.
    """
    source = LandedFeeds(spark, folder)
    if drop_date:
        arrival.wait_for_drop(source, drop_date, wait_policy)
    else:
        arrival.wait_for_latest_drop(source, wait_policy)
    return feed_checks.readiness(
        feed_checks.rows_per_drop(source.read_each(*feeds.DAILY))
    )


def staging_reload(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the four staging tables with the raw rows and return control totals."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        staged_dfs = staging.reload_staging(
            tx, LandedFeeds(spark, folder).read_each(*feeds.DAILY)
        )
    return feed_checks.staging_totals(
        {tables.STAGING[feed].short_name: df for feed, df in staged_dfs.items()}
    )


def staging_quality_gate(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Validate each drop before loading, and warn about sold SKUs that have no cost.

    If ``enforce`` is set, raises ``EmptyFeedError`` when any drop fails validation.
    """
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        return staging.check_drops(
            tx, LandedFeeds(spark, folder).read_each(*feeds.DAILY), enforce
        )


def orphan_sku_alerts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Raise one warning per cost list missing SKUs sold in its drop, with up to ten samples."""
    source = LandedFeeds(spark, folder)
    costs_df = source.read(feeds.COSTS)
    orphan_skus_df = feed_checks.orphan_skus(source.read(feeds.TRANSACTIONS), costs_df)
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        staging.raise_orphan_sku_alerts(
            tx, orphan_skus_df, costs_df.select("drop_date").distinct()
        )
    return alerts.parse_alert_samples(
        tx.read(tables.ALERTS), alerts.ORPHAN_SKUS, "string"
    ).select(
        "drop_date",
        "alert_severity",
        "alert_type",
        "affected_table",
        "affected_rows",
        col("samples").alias("sample_skus"),
        "description",
    )


def source_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Run seven cross-feed consistency checks on each drop's raw data."""
    source = LandedFeeds(spark, folder)
    return feed_checks.consistency(
        source.read_each(*feeds.DAILY),
        source.read(feeds.DECLARED_CHANGES),
        Star(spark, folder).stores,
    )


def column_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the raw feeds violate the not-null, allowed-value and non-zero rules."""
    audited_feeds = (feed for feed in feeds.ALL if feed.expectations)
    return feed_checks.expectation_audit(
        LandedFeeds(spark, folder).read_each(*audited_feeds)
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate sale and movement IDs, and whether the duplicate rows conflict."""
    source = LandedFeeds(spark, folder)
    return union_by_name(
        feed_checks.repeated_deliveries(
            source.read(spec.feed), spec.feed, *spec.table.key
        )
        for spec in (facts.SALES, facts.MOVEMENTS)
    )


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the product, site and date keys in the feeds that have no matching dimension row."""
    source = LandedFeeds(spark, folder)
    star = Star(spark, folder)
    return union_by_name(
        facts.find_unknown_members(
            source.read(spec.feed), spec, star.products, star.stores, star.days
        )
        for spec in facts.ALL_SPECS
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival lag per fact table, to show when a day's data can be treated as final."""
    star = Star(spark, folder)
    fact_dfs = (star.uncosted_sales, star.movements, star.snapshots)
    return union_by_name(map(facts.lateness, fact_dfs, facts.ALL_SPECS))
