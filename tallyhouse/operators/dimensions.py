"""The date dimension and the SCD Type 1 product and store dimensions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    date_add,
    date_format,
    dayofmonth,
    expr,
    least,
    lit,
    max_by,
    month,
    quarter,
    struct,
    weekday,
    year,
)

from tallyhouse.functions.dates import date_key, date_literal, parse_date
from tallyhouse.functions.numbers import cents
from tallyhouse.functions.text import normalised_sku, text_flag
from tallyhouse.operators.constraints import violates_any_rule
from tallyhouse.operators.rows import keep_first
from tallyhouse.policy import Period
from tallyhouse.schema import feeds
from tallyhouse.schema.rules import STORE_RULES

# New Zealand's public holidays that fall on a fixed date, as MM-dd.
FIXED_HOLIDAYS = ("01-01", "01-02", "02-06", "04-25", "12-25", "12-26")

# Defaults for products with no brand or category in the catalog.
DEFAULT_BRAND = "Unknown"
DEFAULT_CATEGORY = "Uncategorised"


def build_date_dimension(
    spark: SparkSession, period: Period, holidays: Iterable[str] = FIXED_HOLIDAYS
) -> DataFrame:
    """Build the date dimension for a period. Days of the week count from Monday as 1."""
    offsets = spark.range((period.end - period.start).days + 1, numPartitions=1)
    dates = offsets.select(
        date_add(date_literal(period.start), col("id").cast("int")).alias("full_date")
    )
    full_date = col("full_date")
    return dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
        date_format(full_date, "MMMM").alias("month_name"),
        dayofmonth(full_date).alias("day"),
        (weekday(full_date) + 1).alias("day_of_week"),
        date_format(full_date, "EEEE").alias("day_name"),
        (weekday(full_date) >= 5).alias("is_weekend"),
        date_format(full_date, "MM-dd").isin(*holidays).alias("is_nz_holiday"),
    )


def normalise_catalog(catalog: DataFrame) -> DataFrame:
    """Normalise the catalog's SKUs, drop rows with a blank SKU and add missing columns as null."""
    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in feeds.PRODUCTS.fields.items()
        if name not in catalog.columns
    }
    return catalog.withColumns({"sku": normalised_sku("sku"), **missing_cols}).filter(
        "sku IS NOT NULL"
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the first row per SKU and drop, and round prices to cents. No defaults are applied."""
    deduplicated = keep_first(
        normalise_catalog(catalog), ("sku", "drop_date"), ["row_id"]
    )
    return deduplicated.withColumn("list_price", cents(col("list_price")))


def get_latest_products(catalog: DataFrame) -> DataFrame:
    """Deduplicate catalog drops to one row per product: the first row of its latest drop.

    A null attribute takes its default, not the value of an earlier drop.
    """
    products = normalise_catalog(catalog).select(
        "row_id",
        "drop_date",
        "sku",
        coalesce("product_name", "sku").alias("product_name"),
        coalesce("brand", lit(DEFAULT_BRAND)).alias("brand"),
        coalesce("category", lit(DEFAULT_CATEGORY)).alias("category"),
        cents(coalesce("list_price", lit(0.0))).alias("list_price"),
        coalesce("active", lit(True)).alias("is_active"),
    )
    # Bitwise NOT reverses the order of ids and, unlike negation, cannot overflow.
    return _get_latest_members(products, "sku", rank_in_drop=bitwise_not("row_id"))


def cast_store_columns(raw: DataFrame) -> DataFrame:
    """Parse the store master's ``is_warehouse`` as a boolean and ``open_date`` as a date."""
    return raw.withColumns(
        {
            "is_warehouse": text_flag("is_warehouse"),
            "open_date": parse_date(col("open_date")),
        }
    )


def get_latest_stores(raw: DataFrame) -> DataFrame:
    """Deduplicate store master drops to the latest valid row per site."""
    stores = cast_store_columns(raw.filter(~violates_any_rule(STORE_RULES))).select(
        *feeds.STORES.columns
    )
    return _get_latest_members(stores, "store_id", rank_in_drop=col("row_id"))


def upsert(
    target: DataFrame, updates: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Update existing members with newer values and insert new members. Nothing is deleted.

    Existing members keep their surrogate key, and new ones get a null key. Attributes are only
    overwritten by a later drop than the stored one, so replaying old drops is idempotent.
    """
    attributes = [
        name for name in target.columns if name not in (natural_key, surrogate_key)
    ]
    old = target.select(natural_key, surrogate_key, struct(*attributes).alias("old"))
    new = updates.select(natural_key, struct(*attributes).alias("new"))
    latest = expr(
        "if(old IS NULL OR new.last_drop_date > old.last_drop_date, new, old)"
    )
    first_seen = least("old.first_drop_date", "new.first_drop_date")
    return (
        old.join(new, natural_key, "full")
        .withColumn("member", latest.withField("first_drop_date", first_seen))
        .select(surrogate_key, natural_key, "member.*")
    )


def _get_latest_members(
    df: DataFrame, natural_key: str, rank_in_drop: Column
) -> DataFrame:
    """Return the highest-ranked row of each key's latest drop, with its first and last drop dates.

    The key is read from the selected row, not from the grouping column. That has the effect of
    :func:`~tallyhouse.operators.rows.enable_skew_join` without its extra stage.
    """
    row_struct = struct(*(name for name in df.columns if name != "drop_date"))
    members = df.groupBy(natural_key).agg(
        max_by(row_struct, struct("drop_date", rank_in_drop)).alias("latest"),
        F.min("drop_date").alias("first_drop_date"),
        F.max("drop_date").alias("last_drop_date"),
    )
    return members.select("latest.*", "first_drop_date", "last_drop_date")
