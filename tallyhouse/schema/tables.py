"""Table definitions for the four layers: staging, warehouse, mart and audit.

Fact tables are denormalised: they store natural keys and the point-in-time unit cost alongside the
surrogate keys. This is cheap in Parquet and lets most reports avoid joining the largest tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tallyhouse.schema import feeds, rules
from tallyhouse.schema.rules import Rule, in_list, not_null


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, constraints and storage settings for a table.

    Attributes:
        name: Qualified name, as ``layer.table``.
        columns: Column names and types, in storage order.
        key: Primary key columns, unique in combination and never null.
        surrogate: Surrogate key column. A key is generated for rows written without one.
        rules: Constraints that every row must satisfy.
        parents: Maps each foreign key to the table and column it references.
        clock: Audit timestamp column. Defaults to the write time if the input omits it.
        optional: Columns that a writer may omit; they are stored as null.
        dated_by: Business date column, used to filter reads to specific dates.
        monthly: Whether the table is partitioned by the month of the business date.
        append_only: Whether stored rows are immutable, which incremental mart updates rely on.
        hidden_by: Soft-delete filter, as a table and a condition. Reads exclude rows whose key
            matches a row of that table meeting the condition, so removing a key needs no rewrite.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    rules: tuple[Rule, ...] = ()
    parents: Mapping[str, tuple["Table", str]] = field(default_factory=dict)
    clock: str | None = None
    optional: tuple[str, ...] = ()
    dated_by: str | None = None
    monthly: bool = False
    append_only: bool = False
    hidden_by: tuple["Table", str] | None = None

    @property
    def layer(self) -> str:
        """The layer that the table belongs to."""
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        """The table name without the layer prefix."""
        return self.name.partition(".")[2]


# ETL metadata columns with no business meaning.
AUDIT_COLUMNS = (
    "loaded_at",
    "updated_at",
    "refreshed_at",
    "first_drop_date",
    "opened_by_drop",
    "closed_by_drop",
)

PAIR_KEY = ("sku", "warehouse_id")
_PAIR_COLUMNS = {"sku": "string", "warehouse_id": "string"}


def _define_staging_table(
    name: str, columns: Mapping[str, str], key: tuple[str, ...] = ()
) -> Table:
    return Table(
        f"staging.{name}",
        {**columns, "loaded_at": "timestamp_ntz"},
        key,
        clock="loaded_at",
    )


def _define_upload_table(
    feed: feeds.Feed, place: str = "line_no", **type_overrides: str
) -> Table:
    columns = {
        "file_id": "bigint",
        place: "int",
        **feed.fields,
        **type_overrides,
        "drop_date": "date",
    }
    return _define_staging_table(f"uploaded_{feed.name}", columns, ("file_id", place))


STAGING = {
    feeds.TRANSACTIONS: _define_staging_table(
        "transactions", feeds.TRANSACTIONS.columns
    ),
    feeds.MOVEMENTS: _define_staging_table("inv_movements", feeds.MOVEMENTS.columns),
    feeds.COSTS: _define_staging_table("cost_master", feeds.COSTS.columns),
    feeds.SNAPSHOTS: _define_staging_table(
        "inventory_snapshot", feeds.SNAPSHOTS.columns
    ),
}

UPLOADED = {
    **{feed: _define_upload_table(feed) for feed in feeds.DAILY},
    feeds.PRODUCTS: _define_upload_table(feeds.PRODUCTS, place="entry_no"),
    feeds.STORES: _define_upload_table(
        feeds.STORES, is_warehouse="boolean", open_date="date"
    ),
}

DIM_DATE = Table(
    "warehouse.dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_nz_holiday": "boolean",
    },
    key=("date_key",),
    rules=not_null("full_date"),
)

_DIMENSION_AUDIT_COLUMNS = {
    "first_drop_date": "date",
    "last_drop_date": "date",
    "updated_at": "timestamp_ntz",
}

DIM_PRODUCT = Table(
    "warehouse.dim_product",
    {
        "product_key": "bigint",
        "sku": "string",
        "product_name": "string",
        "brand": "string",
        "category": "string",
        "list_price": "decimal(10,2)",
        "is_active": "boolean",
        **_DIMENSION_AUDIT_COLUMNS,
    },
    key=("sku",),
    surrogate="product_key",
    clock="updated_at",
)

DIM_STORE = Table(
    "warehouse.dim_store",
    {
        "store_key": "bigint",
        **feeds.STORES.fields,
        "is_warehouse": "boolean",
        "open_date": "date",
        **_DIMENSION_AUDIT_COLUMNS,
    },
    key=("store_id",),
    surrogate="store_key",
    rules=(rules.KNOWN_STORE_TYPE,),
    clock="updated_at",
)

# A version is valid from effective_from (inclusive) to effective_to (exclusive). The two drop dates
# record when the warehouse received the changes that opened and closed it.
_SCD2_COLUMNS = {
    "effective_from": "date",
    "effective_to": "date",
    "is_current": "boolean",
    "opened_by_drop": "date",
    "closed_by_drop": "date",
}
_VERSION_RULES = (*not_null("effective_to", "is_current"), *rules.VERSION_RULES)

DIM_PRODUCT_COST = Table(
    "warehouse.dim_product_cost",
    {
        "cost_key": "bigint",
        "sku": "string",
        "unit_cost": "decimal(10,4)",
        "supplier_id": "string",
        "currency": "string",
        "uom": "string",
        **_SCD2_COLUMNS,
    },
    key=("sku", "effective_from"),
    surrogate="cost_key",
    rules=(*not_null("unit_cost", "supplier_id"), *_VERSION_RULES),
    optional=("opened_by_drop", "closed_by_drop"),
)

DIM_PRODUCT_HISTORY = Table(
    "warehouse.dim_product_history",
    {
        "product_version_key": "bigint",
        "sku": "string",
        "list_price": "decimal(10,2)",
        "category": "string",
        "product_name": "string",
        "brand": "string",
        **_SCD2_COLUMNS,
    },
    key=("sku", "effective_from"),
    surrogate="product_version_key",
    rules=_VERSION_RULES,
)

_DATE_AND_PRODUCT_COLUMNS = {
    "date_key": "int",
    "sku": "string",
    "product_key": "bigint",
}
_FACT_FOREIGN_KEYS = {
    "date_key": (DIM_DATE, "date_key"),
    "product_key": (DIM_PRODUCT, "product_key"),
}
_STOCK_FOREIGN_KEYS = {**_FACT_FOREIGN_KEYS, "warehouse_key": (DIM_STORE, "store_key")}
_PAIR_FOREIGN_KEYS = {
    "sku": (DIM_PRODUCT, "sku"),
    "warehouse_id": (DIM_STORE, "store_id"),
}

FACT_SALES = Table(
    "warehouse.fact_sales",
    {
        "sale_key": "bigint",
        "transaction_id": "string",
        "drop_date": "date",
        "transaction_date": "date",
        **_DATE_AND_PRODUCT_COLUMNS,
        "store_id": "string",
        "store_key": "bigint",
        "cost_key": "bigint",
        "unit_cost": "decimal(10,4)",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_amount": "decimal(20,2)",
        "is_return": "boolean",
        "is_orphan_cost": "boolean",
        "customer_id": "string",
        "payment_method": "string",
        "file_id": "bigint",
        "line_no": "int",
        "loaded_at": "timestamp_ntz",
    },
    key=("transaction_id",),
    surrogate="sale_key",
    rules=rules.SALE_RULES,
    parents={
        **_FACT_FOREIGN_KEYS,
        "store_key": (DIM_STORE, "store_key"),
        "cost_key": (DIM_PRODUCT_COST, "cost_key"),
    },
    clock="loaded_at",
    optional=("file_id", "line_no"),
    dated_by="transaction_date",
    monthly=True,
    append_only=True,
)

FACT_MOVEMENTS = Table(
    "warehouse.fact_inventory_movements",
    {
        "movement_key": "bigint",
        "movement_id": "string",
        "drop_date": "date",
        "movement_date": "date",
        **_DATE_AND_PRODUCT_COLUMNS,
        "warehouse_id": "string",
        "warehouse_key": "bigint",
        "movement_type": "string",
        "quantity": "int",
        "reference_id": "string",
        "notes": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("movement_id",),
    surrogate="movement_key",
    rules=(*not_null("movement_type", "quantity"), *rules.MOVEMENT_RULES),
    parents=_STOCK_FOREIGN_KEYS,
    clock="loaded_at",
    dated_by="movement_date",
    monthly=True,
    append_only=True,
)

BRIDGE_SNAPSHOTS = Table(
    "warehouse.bridge_inventory_snapshot",
    {
        "snapshot_key": "bigint",
        "snapshot_date": "date",
        **_DATE_AND_PRODUCT_COLUMNS,
        "warehouse_id": "string",
        "warehouse_key": "bigint",
        "snapshot_source": "string",
        "reported_qty": "int",
        "snapshot_taken_at": "timestamp_ntz",
        "drop_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    key=("snapshot_date", *PAIR_KEY, "snapshot_source"),
    surrogate="snapshot_key",
    rules=(*not_null("reported_qty"), *rules.SNAPSHOT_RULES),
    parents=_STOCK_FOREIGN_KEYS,
    clock="loaded_at",
    dated_by="snapshot_date",
    monthly=True,
    append_only=True,
)

DAILY_MARGIN = Table(
    "mart.daily_margin_summary",
    {
        "summary_date": "date",
        "region": "string",
        "store_type": "string",
        "category": "string",
        "transaction_count": "bigint",
        "units_sold": "bigint",
        "return_count": "bigint",
        "gross_revenue": "decimal(38,2)",
        "return_value": "decimal(38,2)",
        "net_revenue": "decimal(38,2)",
        "total_cost": "decimal(38,4)",
        "return_cost": "decimal(38,4)",
        "gross_margin": "decimal(38,4)",
        "margin_pct": "decimal(18,4)",
        "orphan_txn_count": "bigint",
        "orphan_value": "decimal(38,2)",
        "refreshed_at": "timestamp_ntz",
    },
    key=("summary_date", "region", "store_type", "category"),
    rules=not_null("net_revenue", "gross_margin"),
    clock="refreshed_at",
    dated_by="summary_date",
)

# Dimension attributes currently used by the margin mart: product category, store region and type.
MARGIN_LABELS = Table(
    "mart.margin_labels",
    {"member_column": "string", "member": "string", "labels": "array<string>"},
    key=("member_column", "member"),
)

RECONCILIATION_SCOPE = Table(
    "mart.dim_reconciliation_scope",
    {
        **_PAIR_COLUMNS,
        "is_in_scope": "boolean",
        "added_at": "date",
        "removed_at": "date",
        "last_movement_date": "date",
        "notes": "string",
    },
    key=PAIR_KEY,
    rules=not_null("is_in_scope", "added_at"),
    parents=_PAIR_FOREIGN_KEYS,
)

STOCK_RECONCILIATION = Table(
    "mart.stock_reconciliation",
    {
        "reconciliation_date": "date",
        **_PAIR_COLUMNS,
        "derived_qty": "bigint",
        "reported_qty": "int",
        "snapshot_source": "string",
        "abs_variance": "bigint",
        "pct_variance": "decimal(18,4)",
        "alert_flag": "boolean",
        "alert_reason": "string",
        "refreshed_at": "timestamp_ntz",
    },
    key=("reconciliation_date", *PAIR_KEY),
    rules=not_null("derived_qty", "abs_variance", "alert_flag"),
    parents=_PAIR_FOREIGN_KEYS,
    clock="refreshed_at",
    dated_by="reconciliation_date",
    monthly=True,
    hidden_by=(RECONCILIATION_SCOPE, "NOT is_in_scope"),
)

STOCK_POSITIONS = Table(
    "mart.stock_positions",
    {
        **_PAIR_COLUMNS,
        "on_hand": "bigint",
        "snapshot_date": "date",
        "snapshot_taken_at": "timestamp_ntz",
        "snapshot_source": "string",
        "reported_qty": "int",
        "derived_qty": "bigint",
        "alert_reason": "string",
    },
    key=PAIR_KEY,
    parents=_PAIR_FOREIGN_KEYS,
)

CUSTOMER_SKETCHES = Table(
    "mart.daily_customer_sketches",
    {
        "summary_date": "date",
        "region": "string",
        "sales_count": "bigint",
        "sketch": "binary",
    },
    key=("summary_date", "region"),
)

UNMATCHED_SALES = Table(
    "mart.unmatched_sales",
    {"transaction_id": "string", "first_drop": "date", "copies": "bigint"},
    key=("transaction_id",),
)

MOVED_SALES = Table(
    "mart.moved_sales", {"transaction_id": "string"}, key=("transaction_id",)
)

ALERTS = Table(
    "mart.dq_alerts",
    {**feeds.BRANCH_ALERTS.fields, "affected_rows": "bigint", "times_raised": "bigint"},
    key=("dag_run_id", "alert_type", "affected_table"),
    rules=(
        *not_null("detected_at", "alert_severity", "description"),
        rules.KNOWN_SEVERITY,
    ),
    clock="detected_at",
    optional=("resolved_at", "resolution_notes"),
)

CHANGE_LOG = Table(
    "audit.scd2_change_log",
    {
        "dimension_table": "string",
        "drop_date": "date",
        "natural_key": "string",
        "dag_run_id": "string",
        "effective_date": "date",
        "change_type": "string",
        "closed_key": "bigint",
        "new_key": "bigint",
        "old_attributes": "string",
        "new_attributes": "string",
        "notes": "string",
        "change_timestamp": "timestamp_ntz",
    },
    key=("dimension_table", "drop_date", "natural_key"),
    rules=(*not_null("change_type"), in_list("change_type", rules.CHANGE_TYPES)),
    clock="change_timestamp",
)

MERGE_LOG = Table(
    "audit.scd2_merge_log",
    {
        "dimension_table": "string",
        "drop_date": "date",
        "effective_date": "date",
        "merged": "boolean",
        "inserted_new": "bigint",
        "closed": "bigint",
        "opened": "bigint",
        "updated_t1": "bigint",
        "discontinued": "bigint",
        "unchanged": "bigint",
        "audit_logged": "bigint",
    },
    key=("dimension_table", "drop_date"),
)

RUN_LOG = Table(
    "audit.etl_run_log",
    {
        **feeds.BRANCH_RUNS.fields,
        "rows_in": "bigint",
        "rows_out": "bigint",
        "rows_changed": "bigint",
        "duration_seconds": "decimal(14,2)",
        "drop_date": "date",
    },
    key=("run_id",),
    rules=(
        *not_null("dag_id", "dag_run_id", "task_id", "started_at", "status"),
        rules.KNOWN_RUN_STATUS,
    ),
    optional=("drop_date",),
)

QUARANTINE = Table(
    "audit.quarantine",
    {
        "source": "string",
        "place": "string",
        "drop_date": "date",
        "reason": "string",
        "record": "string",
        "quarantined_at": "timestamp_ntz",
    },
    key=("source", "place"),
    clock="quarantined_at",
    optional=("drop_date",),
)

DROP_READINESS = Table(
    "audit.drop_readiness",
    {
        "drop_date": "date",
        "raw_rows": "bigint",
        "missing_feeds": "array<string>",
        "is_ready": "boolean",
    },
    key=("drop_date",),
)

RELEASED_DROPS = Table(
    "audit.released_drops",
    {"drop_date": "date", "released_at": "timestamp_ntz"},
    key=("drop_date",),
    clock="released_at",
)

# Tables populated by a full load of the feeds, in dependency order.
STAR_SCHEMA = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_PRODUCT_COST,
    CHANGE_LOG,
    FACT_SALES,
    FACT_MOVEMENTS,
    BRIDGE_SNAPSHOTS,
    DAILY_MARGIN,
    RECONCILIATION_SCOPE,
    STOCK_RECONCILIATION,
)

ALL = (
    *STAGING.values(),
    *UPLOADED.values(),
    *STAR_SCHEMA,
    DIM_PRODUCT_HISTORY,
    MARGIN_LABELS,
    STOCK_POSITIONS,
    CUSTOMER_SKETCHES,
    UNMATCHED_SALES,
    MOVED_SALES,
    ALERTS,
    MERGE_LOG,
    RUN_LOG,
    QUARANTINE,
    DROP_READINESS,
    RELEASED_DROPS,
)
