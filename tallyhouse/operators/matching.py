"""Matching of sales to stock movements, and of outbound to inbound transfer legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.numbers import sum_where
from tallyhouse.operators.rows import (
    filter_new_rows,
    keep_first,
    never_broadcast,
    union_by_name,
)

# A movement belongs to a sale if it has one of these types and its reference has this prefix.
SALE_MOVEMENT_TYPES = ("sale_out", "receipt")
SALE_PREFIX = "TXN"

# Fallback for stores without a home warehouse.
DEFAULT_WAREHOUSE = "WH001"


def is_sale_movement() -> Column:
    """Return a predicate matching movements recorded for a sale or return."""
    has_sale_prefix = col("reference_id").startswith(SALE_PREFIX)
    return col("movement_type").isin(*SALE_MOVEMENT_TYPES) & has_sale_prefix


def filter_sale_movements(movements: DataFrame) -> DataFrame:
    """Filter to sale and return movements, renaming ``reference_id`` to ``transaction_id``."""
    return movements.filter(is_sale_movement()).withColumnRenamed(
        "reference_id", "transaction_id"
    )


def derive_movements_from_sales(
    transactions: DataFrame,
    stores: DataFrame,
    default_warehouse: str = DEFAULT_WAREHOUSE,
) -> DataFrame:
    """Derive a stock movement at the store's home warehouse for each cleaned sale or return."""
    sales = keep_first(
        transactions.filter("quantity <> 0"), ["transaction_id"], ["drop_date"]
    )
    return sales.join(
        stores.select("store_id", "home_warehouse_id"), "store_id", "left"
    ).select(
        col("transaction_id").alias("reference_id"),
        col("transaction_date").alias("movement_date"),
        "sku",
        coalesce("home_warehouse_id", lit(default_warehouse)).alias("warehouse_id"),
        when(col("is_return"), "receipt").otherwise("sale_out").alias("movement_type"),
        (-col("quantity").cast("bigint")).alias("quantity"),
    )


def find_mismatched_sales(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Find sales with missing, duplicate or mismatched movements, and sale movements with no sale."""
    sale_lines = sales.selectExpr(
        "transaction_id", "sku AS sold_sku", "quantity AS sold_qty"
    )
    movement_totals = (
        filter_sale_movements(movements)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("movement_count"),
            F.sum("quantity").alias("moved_qty"),
            F.min("sku").alias("moved_sku"),
        )
    )
    mismatch_reason = (
        when(isnull("movement_count"), "no_movement")
        .when(isnull("sold_qty"), "no_sale")
        .when(expr("movement_count > 1"), "several_movements")
        .when(expr("moved_sku <> sold_sku"), "wrong_sku")
        .when(expr("moved_qty + sold_qty <> 0"), "wrong_quantity")
    )
    return (
        sale_lines.join(movement_totals, "transaction_id", "full")
        .withColumn("problem", mismatch_reason)
        .filter("problem IS NOT NULL")
        .select("transaction_id", "problem", "sold_qty", "movement_count", "moved_qty")
        .fillna({"movement_count": 0, "moved_qty": 0})
    )


def match_transfers(movements: DataFrame) -> DataFrame:
    """Reconcile both legs of each transfer by SKU to find in-transit, lost or duplicated stock."""
    is_outbound, is_inbound = (
        col("movement_type") == leg for leg in ("transfer_out", "transfer_in")
    )
    transfers = (
        movements.filter((is_outbound | is_inbound) & isnotnull("reference_id"))
        .groupBy("reference_id", "sku")
        .agg(
            (-sum_where(is_outbound, "quantity")).alias("sent_qty"),
            sum_where(is_inbound, "quantity").alias("received_qty"),
            F.min(when(is_outbound, col("movement_date"))).alias("sent_date"),
            F.max(when(is_inbound, col("movement_date"))).alias("received_date"),
        )
    )
    status = (
        when(expr("sent_qty = 0"), "never_sent")
        .when(expr("received_qty = 0"), "not_received")
        .when(expr("received_qty < sent_qty"), "short")
        .when(expr("received_qty > sent_qty"), "over")
        .otherwise("balanced")
    )
    return transfers.withColumns(
        {"transit_days": date_diff("received_date", "sent_date"), "status": status}
    )


def update_unmatched_sales(
    unmatched: DataFrame, raw_sales: DataFrame, matched_ids: DataFrame
) -> DataFrame:
    """Merge raw sales into those awaiting a movement, then remove any found in ``matched_ids``."""
    incoming = raw_sales.filter("transaction_id IS NOT NULL").selectExpr(
        "transaction_id", "drop_date AS first_drop", "1L AS copies"
    )
    pending = (
        union_by_name([unmatched, incoming])
        .groupBy("transaction_id")
        .agg(F.min("first_drop").alias("first_drop"), F.sum("copies").alias("copies"))
    )
    return filter_new_rows(pending, never_broadcast(matched_ids), ["transaction_id"])
