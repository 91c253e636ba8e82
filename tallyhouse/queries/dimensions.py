"""Load jobs for the date, product and store dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.operators import facts
from tallyhouse.operators.history import PRODUCT_HISTORY
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans import dimensions, histories
from tallyhouse.policy import DEFAULT_CALENDAR, Period
from tallyhouse.schema import feeds, tables
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def date_dim_load(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    start: date = DEFAULT_CALENDAR.start,
    end: date = DEFAULT_CALENDAR.end,
) -> DataFrame:
    """Add a period's missing dates to the date dimension, and count cleaned feed rows per date."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        dimensions.load_calendar(tx, Period(start, end))
    source = LandedFeeds(spark, folder)
    feed_dates = union_by_name(
        spec.clean(source.read(spec.feed), spec.place)
        .select(spec.table.dated_by)
        .toDF("full_date")
        for spec in facts.ALL_SPECS
    )
    row_counts = feed_dates.groupBy("full_date").agg(count("*").alias("feed_rows"))
    dates_with_counts = tx.read(tables.DIM_DATE).join(row_counts, "full_date", "left")
    return dates_with_counts.select(*tables.DIM_DATE.columns, "feed_rows").fillna(
        0, "feed_rows"
    )


def product_dim_upsert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the catalog into the product dimension, overwriting attributes and preserving keys."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        dimensions.upsert_products(tx, LandedFeeds(spark, folder).read(feeds.PRODUCTS))
    return tx.read(tables.DIM_PRODUCT).drop(*tables.AUDIT_COLUMNS)


def store_dim_upsert(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert stores and warehouses into one dimension, quarantining invalid rows."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        dimensions.upsert_stores(tx, LandedFeeds(spark, folder).read(feeds.STORES))
    return tx.read(tables.DIM_STORE).drop(*tables.AUDIT_COLUMNS)


def product_scd2_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track product price and category history using the same SCD Type 2 merge as for costs."""
    with (warehouse or Warehouse.scratch(spark)).transaction() as tx:
        histories.merge_product_history(
            tx, LandedFeeds(spark, folder).read(feeds.PRODUCTS)
        )
    table = PRODUCT_HISTORY.table
    return tx.read(table).drop(table.surrogate, *tables.AUDIT_COLUMNS)
