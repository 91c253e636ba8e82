"""Daily margin mart and margin reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import COST_TYPE, REVENUE_TYPE, ratio, sum_where
from tallyhouse.operators.costs import with_cost
from tallyhouse.operators.history import COST_HISTORY, exclude_placeholder
from tallyhouse.operators.rows import union_by_name, top_rows
from tallyhouse.runtime import materialise

# Store and product dimension attributes that the mart is grouped by.
LABEL_COLUMNS = ("region", "store_type", "category")

# Default for a missing region or store type, so that the mart's key is never null.
UNKNOWN_LABEL = "Unknown"

_LINE_COST = "quantity * unit_cost"
_LINE_MARGIN = f"total_amount - {_LINE_COST}"


def get_store_labels(stores: DataFrame) -> DataFrame:
    """Return each store's region and type, with nulls replaced by ``UNKNOWN_LABEL``."""
    return stores.select("store_id", "region", "store_type").fillna(UNKNOWN_LABEL)


def get_member_labels(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each product's and store's ``LABEL_COLUMNS`` with its join key name and value."""
    return union_by_name(
        dimension.select(
            lit(key_column).alias("member_column"),
            col(key_column).alias("member"),
            array(
                *(label for label in LABEL_COLUMNS if label in dimension.columns)
            ).alias("labels"),
        )
        for key_column, dimension in (
            ("sku", products),
            ("store_id", get_store_labels(stores)),
        )
    )


def find_relabelled_sales(
    sales: DataFrame, old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Return sales whose labels changed between two :func:`get_member_labels` results."""
    joined = old_labels.withColumnRenamed("labels", "old").join(
        new_labels, ["member_column", "member"]
    )
    changed = materialise(
        joined.filter("old <> labels").select("member_column", "member")
    )
    affected_sales = [
        sales.join(
            changed, expr(f"member_column = '{name}' AND member = {name}"), "left_semi"
        )
        for (name,) in changed.select("member_column").distinct().collect()
    ]
    return union_by_name(affected_sales or [sales.limit(0)])


def with_labels(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the current ``LABEL_COLUMNS`` of each sale's store and product."""
    return sales.join(get_store_labels(stores), "store_id").join(
        products.select("sku", "category"), "sku"
    )


def daily_margin(labelled_sales: DataFrame) -> DataFrame:
    """Aggregate sales by day and ``LABEL_COLUMNS``, using the unit cost recorded on each sale.

    Returns keep their negative sign. ``total_cost`` covers sales only, while ``gross_margin`` also
    credits the cost of returned goods.
    """
    is_return = col("is_return")
    is_orphan = col("is_orphan_cost")
    is_sale, cost = ~is_return, expr(_LINE_COST)
    margin = F.sum(expr(_LINE_MARGIN))
    revenue = F.sum("total_amount")
    return (
        labelled_sales.fillna(UNKNOWN_LABEL, list(LABEL_COLUMNS))
        .withColumnRenamed("transaction_date", "summary_date")
        .groupBy("summary_date", *LABEL_COLUMNS)
        .agg(
            count_if(is_sale).alias("transaction_count"),
            sum_where(is_sale, "quantity").alias("units_sold"),
            count_if(is_return).alias("return_count"),
            sum_where(is_sale, "total_amount")
            .cast(REVENUE_TYPE)
            .alias("gross_revenue"),
            sum_where(is_return, "total_amount")
            .cast(REVENUE_TYPE)
            .alias("return_value"),
            revenue.cast(REVENUE_TYPE).alias("net_revenue"),
            sum_where(is_sale, cost).cast(COST_TYPE).alias("total_cost"),
            sum_where(is_return, cost).cast(COST_TYPE).alias("return_cost"),
            margin.cast(COST_TYPE).alias("gross_margin"),
            ratio(margin, revenue).alias("margin_pct"),
            count_if(is_orphan).alias("orphan_txn_count"),
            sum_where(is_orphan, "total_amount")
            .cast(REVENUE_TYPE)
            .alias("orphan_value"),
        )
    )


def build_sales_aggregates() -> list[Column]:
    """Build aggregate expressions for net units, net revenue and gross margin, including returns."""
    return [
        F.sum("quantity").alias("net_units"),
        F.sum("total_amount").cast(REVENUE_TYPE).alias("net_revenue"),
        F.sum(expr(_LINE_MARGIN)).cast(COST_TYPE).alias("gross_margin"),
    ]


def summarise_by_region(mart: DataFrame) -> DataFrame:
    """Aggregate margin by day, region and store type, sorted by date and descending margin."""
    return (
        mart.groupBy("summary_date", "region", "store_type")
        .agg(
            F.sum("transaction_count").alias("transactions"),
            *_sums("units_sold", "net_revenue", "total_cost", "gross_margin"),
            _margin_pct(),
        )
        .orderBy("summary_date", desc("gross_margin"))
    )


def rank_categories(mart: DataFrame) -> DataFrame:
    """Rank the categories by gross margin over the whole mart."""
    return (
        mart.groupBy("category")
        .agg(
            F.sum("transaction_count").alias("transactions"),
            *_sums("units_sold", "net_revenue", "gross_margin"),
            _margin_pct(),
            F.sum("orphan_txn_count").alias("orphan_txns"),
        )
        .orderBy(desc("gross_margin"))
    )


def summarise_orphan_exposure(mart: DataFrame) -> DataFrame:
    """Report revenue booked without a known cost, which overstates the margin."""
    return (
        mart.filter("orphan_txn_count > 0")
        .select(
            "summary_date",
            "category",
            "region",
            "store_type",
            "orphan_txn_count",
            "orphan_value",
            "net_revenue",
            ratio(col("orphan_value"), col("net_revenue")).alias("orphan_revenue_pct"),
        )
        .orderBy("summary_date", desc("orphan_value"))
    )


def build_margin_rollup(mart: DataFrame) -> DataFrame:
    """Build a margin cube over month, region and category, including all subtotals.

    ``total_level`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for
    region and 1 for category.
    """
    dimensions = ("month_start", "region", "category")
    measures = ("units_sold", "net_revenue", "gross_margin")
    return (
        mart.withColumn("month_start", month_start("summary_date"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            *_sums(*measures),
            _margin_pct(),
        )
        .select("total_level", *dimensions, *measures, "margin_pct")
    )


def summarise_by_day_type(mart: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Compare average daily revenue across holidays, weekends and weekdays, per store type."""
    day_type = (
        when(col("is_nz_holiday"), "holiday")
        .when(col("is_weekend"), "weekend")
        .otherwise("weekday")
    )
    calendar = date_dim.select(
        col("full_date").alias("summary_date"), day_type.alias("day_type")
    )
    daily = mart.groupBy("summary_date", "store_type").agg(
        *_sums("net_revenue", "gross_margin")
    )
    return (
        daily.join(calendar, "summary_date")
        .groupBy("day_type", "store_type")
        .agg(
            count("*").alias("trading_days"),
            *_sums("net_revenue", "gross_margin"),
            ratio(F.sum("net_revenue"), count("*"), 20, 2).alias("revenue_per_day"),
            _margin_pct(),
        )
    )


def summarise_by_supplier(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the product's supplier as of the transaction date."""
    sales_by_version = sales.groupBy(
        "cost_key", "sku", month_start("transaction_date")
    ).agg(*build_sales_aggregates())
    return (
        sales_by_version.join(costs.select("cost_key", "supplier_id"), "cost_key")
        .groupBy("supplier_id", "month_start")
        .agg(
            count_distinct("sku").alias("skus"),
            *_sums("net_units", "net_revenue"),
            expr(f"CAST(sum(net_revenue) - sum(gross_margin) AS {COST_TYPE})").alias(
                "net_cost"
            ),
            *_sums("gross_margin"),
            _margin_pct(),
        )
    )


def find_top_products(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Find the top products by gross margin per store and month, excluding orphan-cost sales."""
    totals = (
        sales.filter("NOT is_orphan_cost")
        .groupBy("store_id", month_start("transaction_date"), "sku")
        .agg(*build_sales_aggregates())
    )
    group_key = ("store_id", "month_start")
    ranked = top_rows(
        totals, group_key, (desc("gross_margin"), "sku"), limit, "margin_rank"
    )
    return ranked.select(
        *group_key, "margin_rank", "sku", "net_units", "net_revenue", "gross_margin"
    )


def summarise_below_cost_sales(sales: DataFrame) -> DataFrame:
    """Aggregate below-cost sales by product and month, excluding returns."""
    is_below_cost = expr("unit_price < unit_cost")
    return (
        sales.filter("NOT is_return AND NOT is_orphan_cost")
        .groupBy("sku", month_start("transaction_date"))
        .agg(
            count("*").alias("sales_count"),
            count_if(is_below_cost).alias("below_cost_count"),
            sum_where(is_below_cost, "quantity").alias("below_cost_units"),
            (-sum_where(is_below_cost, expr(_LINE_MARGIN)))
            .cast(COST_TYPE)
            .alias("loss"),
        )
        .filter("below_cost_count > 0")
    )


def compute_cost_change_impact(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute the margin impact of each cost change on the sales made at the new cost."""
    previous_cost = lag("unit_cost").over(
        Window.partitionBy("sku").orderBy("effective_from")
    )
    cost_changes = (
        exclude_placeholder(costs, COST_HISTORY)
        .withColumn("old_unit_cost", previous_cost)
        .filter("old_unit_cost <> unit_cost")
    )
    units_by_version = sales.groupBy("cost_key").agg(
        F.sum("quantity").alias("net_units")
    )
    return (
        cost_changes.join(units_by_version, "cost_key", "left")
        .fillna({"net_units": 0})
        .selectExpr(
            "sku",
            "effective_from",
            "effective_to",
            "old_unit_cost",
            "unit_cost AS new_unit_cost",
            "net_units",
            f"CAST(net_units * (old_unit_cost - unit_cost) AS {COST_TYPE}) AS margin_impact",
        )
    )


def find_point_in_time_cost_mismatches(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Find sales whose cost as known on the drop date differs from the final cost history."""

    def with_unit_cost(
        rows: DataFrame, output_column: str, as_of_column: str | None
    ) -> DataFrame:
        joined = with_cost(rows, costs, "transaction_date", as_of_column)
        cost = coalesce("unit_cost", lit(0).cast("decimal(10,4)"))
        return joined.withColumn(output_column, cost).drop("cost_key", "unit_cost")

    rows = sales.select(
        "transaction_id", "drop_date", "transaction_date", "sku", "quantity"
    )
    rows = with_unit_cost(
        with_unit_cost(rows, "pinned_unit_cost", "drop_date"), "final_unit_cost", None
    )
    effect = expr(
        "CAST(quantity * (pinned_unit_cost - final_unit_cost) AS decimal(22,4))"
    )
    return rows.filter("pinned_unit_cost <> final_unit_cost").withColumn(
        "margin_effect", effect
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _margin_pct() -> Column:
    return ratio(F.sum("gross_margin"), F.sum("net_revenue")).alias("margin_pct")
