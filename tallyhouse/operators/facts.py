"""Build fact rows from raw rows: resolve dimension keys, reject invalid rows and deduplicate."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import date_key, date_literal, month_start, parse_time
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators import cleaning
from tallyhouse.operators.constraints import violates_any_rule, find_orphan_foreign_keys
from tallyhouse.operators.costs import select_effective_cost, with_cost
from tallyhouse.operators.history import UNKNOWN_KEY
from tallyhouse.operators.rows import keep_first, keep_first_stored, enable_skew_join
from tallyhouse.policy import Period
from tallyhouse.runtime import materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.feeds import Feed
from tallyhouse.schema.tables import Table

# Reasons why a cleaned row is excluded from its fact table.
UNKNOWN_MEMBER_REASONS = ("unknown_date", "unknown_product", "unknown_site")
RULE_BROKEN = "rule_broken"
ALREADY_LOADED = "already_loaded"


@dataclass(frozen=True)
class FactSpec:
    """Configuration for a fact load. The table defines the key, the rules and the date column.

    Attributes:
        feed: The raw input feed.
        table: The target fact table.
        clean: The cleaning function. Takes raw rows, the columns that order them within a drop,
            and an optional ``stored`` flag.
        site: The column that identifies a store or warehouse.
        site_key: The column for that site's surrogate key.
        place: The columns that order rows within a drop.
        costed: Whether rows are assigned the cost valid on their date.
    """

    feed: Feed
    table: Table
    clean: Callable[..., DataFrame]
    site: str = "warehouse_id"
    site_key: str = "warehouse_key"
    place: tuple[str, ...] = cleaning.FILE_ORDER
    costed: bool = False

    @property
    def arrival(self) -> tuple[str, ...]:
        """The columns that sort rows in arrival order."""
        return ("drop_date", *self.place)


def _clean_and_parse_snapshots(
    raw: DataFrame, _order: Sequence[str], stored: bool = False
) -> DataFrame:
    """Clean stock snapshots and parse the timestamp, keeping its raw text for fixing rejects."""
    raw_timestamp = col("snapshot_taken_at")
    return cleaning.clean_snapshots(raw).withColumns(
        {
            "snapshot_taken_at": parse_time(raw_timestamp),
            "snapshot_taken_at_text": raw_timestamp,
        }
    )


SALES = FactSpec(
    feeds.TRANSACTIONS,
    tables.FACT_SALES,
    cleaning.clean_transactions,
    site="store_id",
    site_key="store_key",
    costed=True,
)
UPLOADED_SALES = replace(SALES, place=("file_id", "line_no"))
MOVEMENTS = FactSpec(feeds.MOVEMENTS, tables.FACT_MOVEMENTS, cleaning.clean_movements)
SNAPSHOTS = FactSpec(
    feeds.SNAPSHOTS, tables.BRIDGE_SNAPSHOTS, _clean_and_parse_snapshots
)
ALL_SPECS = (SALES, MOVEMENTS, SNAPSHOTS)


def resolve_dimension_keys(
    cleaned: DataFrame,
    spec: FactSpec,
    products: DataFrame,
    stores: DataFrame,
    calendar: Sequence[Period],
    as_of_drop: bool = False,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Look up dimension keys for cleaned rows and add a rejection ``reason``, null if valid.

    No join hints are used. Spark broadcasts a dimension only while its measured size allows, and
    otherwise shuffles and splits hot SKUs and sites.

    Args:
        cleaned: Rows of the spec's feed, as returned by ``spec.clean``.
        spec: The fact to load.
        products: The product dimension.
        stores: The store dimension.
        calendar: The periods that fact dates must fall within.
        as_of_drop: Match a dimension member only from the drop that first delivered it onwards.
        labels: Product and store attributes to include in the result, to avoid a second join.
    """

    def join_dimension(
        df: DataFrame,
        foreign_key: str,
        dimension: DataFrame,
        natural_key: str,
        surrogate_expr: str,
    ):
        lookup = dimension.selectExpr(
            f"{natural_key} AS _member",
            "first_drop_date AS _since",
            surrogate_expr,
            *(label for label in labels if label in dimension.columns),
        )
        join_condition = f"{foreign_key} = _member" + (
            " AND _since <= drop_date" if as_of_drop else ""
        )
        return df.join(lookup, expr(join_condition), "left").drop("_member", "_since")

    df = join_dimension(
        cleaned, spec.site, stores, "store_id", f"store_key AS {spec.site_key}"
    )
    df = join_dimension(df, "sku", products, "sku", "product_key")
    fact_date = col(spec.table.dated_by)
    period_conditions = (
        fact_date.between(date_literal(period.start), date_literal(period.end))
        for period in calendar
    )
    unknown_date, unknown_product, unknown_site = UNKNOWN_MEMBER_REASONS
    reason = (
        when(~reduce(or_, period_conditions, lit(False)), unknown_date)
        .when(isnull("product_key"), unknown_product)
        .when(isnull(spec.site_key), unknown_site)
        .when(violates_any_rule(spec.table.rules), RULE_BROKEN)
    )
    return df.withColumns({"date_key": date_key(fact_date), "reason": reason})


def summarise_drops(validated: DataFrame) -> DataFrame:
    """Count each drop's rows with resolved dimension keys, and the rule violations among them."""
    is_valid = isnull("reason")
    violates_rule = col("reason") == RULE_BROKEN
    return validated.groupBy("drop_date").agg(
        count_if(is_valid | violates_rule).alias("candidates"),
        count_if(violates_rule).alias("violations"),
    )


def deduplicate_valid_rows(
    validated: DataFrame, spec: FactSpec, stored: bool = False
) -> DataFrame:
    """Filter to valid rows and deduplicate them by key, keeping the first to arrive.

    If the input is ``stored``, and so cheap to read again, only the duplicates are shuffled.
    """
    valid_rows = validated.filter("reason IS NULL").drop("reason")
    return (keep_first_stored if stored else keep_first)(
        valid_rows, spec.table.key, spec.arrival
    )


def assign_point_in_time_costs(
    sales: DataFrame, costs: DataFrame | None, as_of_drop: bool = False
) -> DataFrame:
    """Assign each sale the cost valid on its date. Flag unmatched sales as orphans with cost 0.

    If ``costs`` is None, the sales must already include their product's ``cost_versions``.
    """
    date_cols = ("transaction_date", "drop_date" if as_of_drop else None)
    sales_with_cost = (
        select_effective_cost(sales, *date_cols)
        if costs is None
        else with_cost(sales, costs, *date_cols)
    )
    return sales_with_cost.withColumns(
        {
            "is_orphan_cost": isnull("cost_key"),
            "cost_key": coalesce("cost_key", lit(UNKNOWN_KEY)),
            "unit_cost": coalesce("unit_cost", lit(0).cast("decimal(10,4)")),
        }
    )


def get_excluded_rows(validated: DataFrame, spec: FactSpec) -> DataFrame:
    """Return rows excluded from the fact table: rejects, and duplicates as ``already_loaded``."""
    key_cols = list(spec.table.key)
    arrival_order = struct(*spec.arrival)
    required_cols = dict.fromkeys(
        [*key_cols, *spec.arrival, "sku", spec.site, "reason"]
    )
    validated = materialise(validated.select(*required_cols))
    duplicate_keys = (
        validated.filter("reason IS NULL")
        .groupBy(*key_cols)
        .agg(F.min(arrival_order).alias("winner"), count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    reason = coalesce("reason", when(arrival_order != col("winner"), ALREADY_LOADED))
    classified = validated.join(
        enable_skew_join(duplicate_keys), key_cols, "left"
    ).select(
        lit(spec.feed.name).alias("feed"),
        *spec.place,
        "drop_date",
        "sku",
        col(spec.site).alias("site_id"),
        reason.alias("reason"),
    )
    return classified.filter("reason IS NOT NULL")


def lateness(fact: DataFrame, spec: FactSpec) -> DataFrame:
    """Count fact rows by month and arrival delay, in days from the fact date to the drop date.

    ``share_arrived`` is the cumulative share of the month's rows delivered within that delay,
    which shows how long a day's figures keep changing.
    """
    days_late = date_diff("drop_date", spec.table.dated_by).alias("days_late")
    counts = fact.groupBy(month_start(spec.table.dated_by), days_late).agg(
        count("*").alias("row_count")
    )
    month_window = Window.partitionBy("month_start")
    cumulative_count = F.sum("row_count").over(month_window.orderBy("days_late"))
    return counts.select(
        lit(spec.feed.name).alias("feed"),
        "*",
        ratio(cumulative_count, F.sum("row_count").over(month_window)).alias(
            "share_arrived"
        ),
    )


def find_unknown_members(
    raw: DataFrame,
    spec: FactSpec,
    products: DataFrame,
    stores: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Find products, sites and dates in the cleaned feed that are missing from the dimensions."""
    foreign_keys = {
        tables.DIM_PRODUCT.short_name: ("sku", products.select("sku")),
        tables.DIM_STORE.short_name: (spec.site, stores.select("store_id")),
        tables.DIM_DATE.short_name: (spec.table.dated_by, dates.select("full_date")),
    }
    orphans = find_orphan_foreign_keys(
        spec.clean(raw, spec.place),
        foreign_keys,
        count("*").alias("child_rows"),
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
    )
    renamed = orphans.withColumnRenamed("link", "parent_table")
    return renamed.select(lit(spec.feed.name).alias("feed"), "*")
