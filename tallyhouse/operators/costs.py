"""The cost dimension: point-in-time lookup, legacy history migration, and reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import date_array, date_literal
from tallyhouse.functions.text import normalised_sku, trim_whitespace
from tallyhouse.operators import history
from tallyhouse.operators.constraints import find_history_violations
from tallyhouse.operators.history import COST_HISTORY
from tallyhouse.operators.rows import enable_skew_join, union_by_name
from tallyhouse.policy import Period

# The change types that buyers can declare.
DECLARED_CHANGE_TYPES = ("new", "discontinued", "both", "unit_cost", "supplier", "uom")


def with_cost(
    df: DataFrame, costs: DataFrame, date_col: str, as_of_col: str | None = None
) -> DataFrame:
    """Add the ``cost_key`` and ``unit_cost`` valid for each SKU on ``date_col``, null if none.

    This is an equi-join on the SKU with an additional date range condition. A SKU has at most one
    version per cost snapshot, and Spark splits a hot SKU like any skewed key.

    Args:
        df: Rows with a ``sku`` column.
        costs: The cost dimension.
        date_col: The column with the date to look up.
        as_of_col: A drop date column. If given, only cost snapshots delivered by that date are
            considered, which gives the cost that a load on that day would have found.
    """
    join_condition = expr(
        f"sku = version.sku AND {_build_validity_predicate(date_col, as_of_col)}"
    )
    return _unpack_cost_version(
        df.join(_pack_cost_versions(costs), join_condition, "left")
    )


def with_cost_versions(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Add each product's ``cost_versions``, so that one join by SKU looks up product and cost."""
    versions_agg = collect_list("version").alias("cost_versions")
    versions_by_sku = (
        _pack_cost_versions(costs)
        .groupBy(col("version.sku").alias("sku"))
        .agg(versions_agg)
    )
    return enable_skew_join(products.join(versions_by_sku, "sku", "left"))


def select_effective_cost(
    df: DataFrame, date_col: str, as_of_col: str | None = None
) -> DataFrame:
    """Apply the :func:`with_cost` lookup to each row's ``cost_versions``, then drop that column."""
    version = expr(
        f"get(filter(cost_versions, version -> {_build_validity_predicate(date_col, as_of_col)}), 0)"
    )
    return _unpack_cost_version(df.withColumn("version", version).drop("cost_versions"))


def filter_costs_to_calendar(costs: DataFrame, calendar: Period) -> DataFrame:
    """Filter out all legacy versions that expired before the calendar starts."""
    ends_after_start = col("effective_to") > date_literal(calendar.start)
    return costs.filter(ends_after_start | isnotnull("closed_by_drop"))


def validate_legacy_history(legacy: DataFrame, cutover_date: date | None) -> DataFrame:
    """Trim whitespace in a legacy history and add a ``reason`` to SKUs that cannot be migrated.

    All versions of a SKU are rejected if any of them violates a rule, or records a change that
    overlaps the period from ``cutover_date`` on, which the new cost snapshots cover.
    """
    cutover = date_literal(cutover_date)
    past_cutover = legacy.filter(
        (col("effective_from") >= cutover)
        | (~col("is_current") & (col("effective_to") > cutover))
    )
    violations = union_by_name(
        [
            find_history_violations(legacy, "sku").select("sku", "rule_name"),
            past_cutover.select("sku", lit("reaches_past_takeover").alias("rule_name")),
        ]
    )
    rejected_skus = violations.groupBy("sku").agg(F.min("rule_name").alias("reason"))
    trimmed = legacy.withColumns(
        {name: trim_whitespace(name) for name in ("supplier_id", "currency", "uom")}
    )
    return trimmed.join(enable_skew_join(rejected_skus), "sku", "left")


def check_declared_changes(
    snapshots: DataFrame, drop_dates: Sequence[date], declared: DataFrame
) -> DataFrame:
    """Reconcile the changes that buyers declared with those between consecutive cost snapshots.

    Args:
        snapshots: Cleaned cost snapshots.
        drop_dates: Their drop dates, ascending. The first snapshot is only used as the baseline.
        declared: Rows of the declared changes feed.

    Returns:
        One row per drop, SKU and change type: ``confirmed``, ``unfounded`` or ``undeclared``.
    """
    cost_changed, supplier_changed, uom_changed = (
        history.attributes_differ(COST_HISTORY, name)
        for name in ("unit_cost", "supplier_id", "uom")
    )
    change_kind = (
        when(col("change_type").isin("new", "discontinued"), col("change_type"))
        .when(cost_changed & supplier_changed, "both")
        .when(cost_changed, "unit_cost")
        .when(supplier_changed, "supplier")
        .when(uom_changed, "uom")
    )
    changes = history.detect_changes(snapshots, COST_HISTORY, drop_dates).filter(
        "step > 1"
    )
    actual_changes = changes.select(
        element_at(date_array(drop_dates), col("step")).alias("drop_date"),
        "sku",
        change_kind.alias("change_kind"),
        lit(True).alias("is_real"),
    )
    declared_changes = declared.select(
        "drop_date",
        normalised_sku("sku").alias("sku"),
        "change_kind",
        lit(False).alias("is_real"),
    )
    status = (
        when(bool_and("is_real"), "undeclared")
        .when(bool_or("is_real"), "confirmed")
        .otherwise("unfounded")
    )
    return (
        union_by_name([actual_changes, declared_changes])
        .filter(isnotnull("sku") & col("change_kind").isin(*DECLARED_CHANGE_TYPES))
        .groupBy("drop_date", "sku", "change_kind")
        .agg(status.alias("status"))
    )


def count_changes_by_run(log: DataFrame) -> DataFrame:
    """Count the logged changes of the cost dimension per drop and change type."""
    return (
        history.read_change_log(log, COST_HISTORY)
        .groupBy("drop_date", "change_type")
        .agg(count("*").alias("changes"))
        .orderBy("drop_date", "change_type")
    )


def get_changed_sku_history(
    costs: DataFrame, log: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every version of the SKUs in the change log, with their product names."""
    changed_skus = history.read_change_log(log, COST_HISTORY).select("sku")
    return (
        costs.filter(~col("sku").startswith("__"))
        .join(changed_skus, "sku", "left_semi")
        .join(products.select("sku", "product_name", "category"), "sku", "left")
        .select(
            "sku",
            "product_name",
            "category",
            "cost_key",
            *COST_HISTORY.attributes,
            "effective_from",
            "effective_to",
            "is_current",
        )
        .orderBy("sku", "effective_from")
    )


def with_current_cost(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Add each product's current ``unit_cost``, null if it has none."""
    return products.join(
        costs.filter("is_current").select("sku", "unit_cost"), "sku", "left"
    )


def coverage_by_category(products: DataFrame, costs: DataFrame) -> DataFrame:
    """Count products with and without a current cost per category, most missing costs first."""
    return (
        with_current_cost(products, costs)
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            count("unit_cost").alias("products_with_current_cost"),
            count_if(isnull("unit_cost")).alias("products_missing_current_cost"),
        )
        .orderBy(desc("products_missing_current_cost"), "category")
    )


def _pack_cost_versions(costs: DataFrame) -> DataFrame:
    validity_cols = (
        "effective_from",
        "effective_to",
        "opened_by_drop",
        "closed_by_drop",
    )
    version = struct("sku", "cost_key", "unit_cost", *validity_cols)
    return history.exclude_placeholder(costs, COST_HISTORY).select(
        version.alias("version")
    )


def _build_validity_predicate(date_col: str, as_of_col: str | None) -> str:
    has_started = f"version.effective_from <= {date_col}"
    not_expired = f"{date_col} < version.effective_to"
    if as_of_col:
        has_started += f" AND coalesce(version.opened_by_drop <= {as_of_col}, true)"
        not_expired += f" OR version.closed_by_drop > {as_of_col}"
    return f"{has_started} AND ({not_expired})"


def _unpack_cost_version(df: DataFrame) -> DataFrame:
    return df.select("*", "version.cost_key", "version.unit_cost").drop("version")
