"""Load jobs for the two fact tables and the snapshot bridge, using fully loaded dimensions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import facts
from tallyhouse.operators.facts import FactSpec
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import backfill
from tallyhouse.runtime import create_local_df
from tallyhouse.schema import tables
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse

_LOAD_RESULT_COLUMNS = {
    "drop_date": "date",
    "candidates": "bigint",
    "violations": "bigint",
    "accepted": "boolean",
    "rows_added": "bigint",
}


def sales_fact_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deduplicated sales with their dimension keys and point-in-time costs."""
    return _load_fact(spark, folder, facts.SALES, warehouse).drop(
        *facts.UPLOADED_SALES.place
    )


def movement_fact_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deduplicated stock movements, rejecting unknown types and wrong signs."""
    return _load_fact(spark, folder, facts.MOVEMENTS, warehouse)


def snapshot_bridge_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the first stock snapshot for each date, product, warehouse and source."""
    return _load_fact(spark, folder, facts.SNAPSHOTS, warehouse)


def strict_fact_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all three facts, rejecting a whole drop on any violation; return per-drop results."""
    source = LandedFeeds(spark, folder)
    raw_feeds = {spec: source.read(spec.feed) for spec in facts.ALL_SPECS}
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        load_results = backfill.load_facts(tx, source, raw_feeds, all_or_nothing=True)

    def build_load_report(spec: FactSpec) -> DataFrame:
        drops = (
            raw_feeds[spec]
            .select(lit(spec.feed.name).alias("feed"), "drop_date")
            .distinct()
        )
        drop_results = create_local_df(
            spark, map(asdict, load_results[spec]), _LOAD_RESULT_COLUMNS
        )
        return drops.join(drop_results, "drop_date", "left")

    # A drop with no cleaned rows has no load result, so report it as accepted with zero counts.
    return (
        union_by_name(map(build_load_report, raw_feeds))
        .select("feed", *_LOAD_RESULT_COLUMNS)
        .fillna(0)
        .fillna(True)
    )


def _load_fact(
    spark: SparkSession, folder: str, spec: FactSpec, warehouse: Warehouse | None
) -> DataFrame:
    source = LandedFeeds(spark, folder)
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        backfill.load_facts(tx, source, {spec: source.read(spec.feed)})
    return tx.read(spec.table).drop(*tables.AUDIT_COLUMNS)
