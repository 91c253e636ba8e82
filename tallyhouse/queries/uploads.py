"""Readers that parse branch uploads into typed rows.

Each reader stages its rows, and quarantines malformed lines and rejected files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import facts
from tallyhouse.plans import backfill, staging
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.feeds import Feed
from tallyhouse.sources import uploads
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def read_transaction_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read sales CSV files into typed rows with their source file ID and line number."""
    return _read_uploads(spark, folder, feeds.TRANSACTIONS, warehouse)


def read_movement_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read stock movement CSV files, including quoted notes, into typed rows."""
    return _read_uploads(spark, folder, feeds.MOVEMENTS, warehouse)


def read_cost_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read cost list CSV files into typed rows with decimal costs and extraction timestamps."""
    return _read_uploads(spark, folder, feeds.COSTS, warehouse)


def read_snapshot_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read stock snapshot CSV files into typed rows, leaving dates and timestamps as strings."""
    return _read_uploads(spark, folder, feeds.SNAPSHOTS, warehouse)


def read_store_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read store master CSV files, parsing the boolean and date columns."""
    return _read_uploads(spark, folder, feeds.STORES, warehouse)


def read_catalog_files(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read catalog files (one JSON array per file) into typed rows."""
    return _read_uploads(spark, folder, feeds.PRODUCTS, warehouse)


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each upload's status, valid and malformed record counts, and earlier duplicates."""
    return uploads.audit(LandedFeeds(spark, folder).read(feeds.UPLOADS))


def file_to_sales_fact(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load raw sales uploads into the sales fact table and return the rows sourced from uploads."""
    source = LandedFeeds(spark, folder)
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        staged_df = staging.stage_uploads(
            tx, source.read(feeds.UPLOADS), feeds.TRANSACTIONS
        )
        backfill.load_facts(tx, source, {facts.UPLOADED_SALES: staged_df})
    uploaded_sales_df = tx.read(tables.FACT_SALES).filter("file_id IS NOT NULL")
    return uploaded_sales_df.select(
        "transaction_id",
        "file_id",
        "line_no",
        "transaction_date",
        "store_id",
        "sku",
        "quantity",
        "total_amount",
        "unit_cost",
        "is_orphan_cost",
    )


def _read_uploads(
    spark: SparkSession, folder: str, feed: Feed, warehouse: Warehouse | None
) -> DataFrame:
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        staged_df = staging.stage_uploads(
            tx, LandedFeeds(spark, folder).read(feeds.UPLOADS), feed
        )
    return staged_df.select(*tables.UPLOADED[feed].key, *feed.fields)
