"""Schemas of the raw feeds, exactly as the source systems deliver them.

A *drop* is one day's delivery of a feed. The landing step adds two metadata columns to each row:
its ``drop_date`` and a unique ``row_id`` that follows file order.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from tallyhouse.schema import rules
from tallyhouse.schema.rules import Rule, in_list, not_null, not_zero, positive

LANDING_METADATA_COLUMNS = {"row_id": "bigint", "drop_date": "date"}


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw input feed.

    Attributes:
        name: The feed name used in reports and uploads.
        table: The name of its Parquet dataset.
        fields: The source columns and their types, in file order.
        expectations: Data quality rules for the raw rows. They are audited but not enforced.
        stamped: Whether the rows include the landing metadata columns.
    """

    name: str
    table: str
    fields: Mapping[str, str]
    expectations: tuple[Rule, ...] = ()
    stamped: bool = True

    @property
    def columns(self) -> dict[str, str]:
        """All columns of the landed dataset."""
        return {**(LANDING_METADATA_COLUMNS if self.stamped else {}), **self.fields}


TRANSACTIONS = Feed(
    "transactions",
    "pos_transactions",
    {
        "transaction_id": "string",
        "transaction_date": "string",
        "store_id": "string",
        "sku": "string",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "total_amount": "decimal(12,2)",
        "customer_id": "string",
        "payment_method": "string",
    },
    (
        *not_null("transaction_id", "transaction_date", "store_id", "sku"),
        *rules.SALE_RULES,
    ),
)

MOVEMENTS = Feed(
    "movements",
    "inv_movements",
    {
        "movement_id": "string",
        "movement_date": "string",
        "sku": "string",
        "warehouse_id": "string",
        "movement_type": "string",
        "quantity": "int",
        "reference_id": "string",
        "notes": "string",
    },
    (
        *not_null("movement_id", "movement_date", "sku", "warehouse_id"),
        *not_null("movement_type", "quantity"),
        not_zero("quantity"),
        in_list("movement_type", rules.MOVEMENT_TYPES),
    ),
)

COSTS = Feed(
    "costs",
    "cost_master",
    {
        "sku": "string",
        "supplier_id": "string",
        "unit_cost": "decimal(10,4)",
        "currency": "string",
        "uom": "string",
        "extracted_at": "timestamp_ntz",
    },
    (*not_null("sku", "supplier_id", "unit_cost"), positive("unit_cost")),
)

SNAPSHOTS = Feed(
    "snapshots",
    "inventory_snapshot",
    {
        "snapshot_date": "string",
        "sku": "string",
        "warehouse_id": "string",
        "reported_qty": "int",
        "snapshot_source": "string",
        "snapshot_taken_at": "string",
    },
    (
        *not_null("snapshot_date", "sku", "warehouse_id", "reported_qty"),
        *rules.SNAPSHOT_RULES,
    ),
)

PRODUCTS = Feed(
    "products",
    "product_catalog",
    {
        "sku": "string",
        "product_name": "string",
        "brand": "string",
        "category": "string",
        "list_price": "double",
        "supplier_id": "string",
        "active": "boolean",
    },
)

STORES = Feed(
    "stores",
    "store_master",
    {
        "store_id": "string",
        "store_name": "string",
        "region": "string",
        "store_type": "string",
        "is_warehouse": "string",
        "home_warehouse_id": "string",
        "open_date": "string",
    },
    rules.STORE_RULES,
)

DECLARED_CHANGES = Feed(
    "declared_changes", "declared_changes", {"sku": "string", "change_kind": "string"}
)

LEGACY_COSTS = Feed(
    "legacy_costs",
    "legacy_cost_history",
    {
        "cost_key": "bigint",
        "sku": "string",
        "unit_cost": "decimal(10,4)",
        "supplier_id": "string",
        "currency": "string",
        "uom": "string",
        "effective_from": "date",
        "effective_to": "date",
        "is_current": "boolean",
    },
    stamped=False,
)

UPLOADS = Feed(
    "uploads",
    "landing_files",
    {
        "file_id": "bigint",
        "drop_date": "date",
        "feed": "string",
        "file_name": "string",
        "content": "string",
    },
    stamped=False,
)

BRANCH_ALERTS = Feed(
    "branch_alerts",
    "dq_alert_log",
    {
        "alert_id": "bigint",
        "dag_run_id": "string",
        "detected_at": "timestamp_ntz",
        "alert_severity": "string",
        "alert_type": "string",
        "affected_table": "string",
        "affected_rows": "int",
        "sample_values": "string",
        "description": "string",
        "resolved_at": "timestamp_ntz",
        "resolution_notes": "string",
    },
    stamped=False,
)

BRANCH_RUNS = Feed(
    "branch_runs",
    "task_run_log",
    {
        "run_id": "bigint",
        "dag_id": "string",
        "dag_run_id": "string",
        "task_id": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "rows_in": "int",
        "rows_out": "int",
        "rows_changed": "int",
        "notes": "string",
        "error_message": "string",
    },
    stamped=False,
)

# A daily load needs all of the required feeds; stock snapshots are optional.
REQUIRED = (TRANSACTIONS, MOVEMENTS, COSTS)
DAILY = (*REQUIRED, SNAPSHOTS)
MASTER = (PRODUCTS, STORES)
ALL = (
    *DAILY,
    *MASTER,
    DECLARED_CHANGES,
    LEGACY_COSTS,
    UPLOADS,
    BRANCH_ALERTS,
    BRANCH_RUNS,
)
