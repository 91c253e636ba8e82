"""Builders for small raw feeds. All records are synthetic test data."""

import uuid
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import LandedFeeds
from tallyhouse.schema import feeds
from tallyhouse.schema.columns import to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_row_ids = count(1)


def day(number):
    """Convert a day number to a date, where day 1 is 2026-01-01."""
    return date(2026, 1, 1) + timedelta(days=number - 1)


def _make_record(drop, **fields):
    return {"row_id": next(_row_ids), "drop_date": day(drop), **fields}


def make_sale(transaction_id, drop=1, on=None, **fields):
    defaults = {
        "transaction_date": str(day(on or drop)),
        "store_id": "S1",
        "sku": "A",
        "quantity": 1,
        "unit_price": Decimal(10),
    }
    return _make_record(drop, transaction_id=transaction_id, **defaults | fields)


def make_movement(movement_id, quantity, drop=1, on=None, **fields):
    defaults = {
        "movement_date": str(day(on or drop)),
        "sku": "A",
        "warehouse_id": "W1",
        "movement_type": "adjustment",
    }
    return _make_record(
        drop, movement_id=movement_id, quantity=quantity, **defaults | fields
    )


def snapshot(reported_qty, drop=1, on=None, **fields):
    defaults = {
        "snapshot_date": str(day(on or drop)),
        "sku": "A",
        "warehouse_id": "W1",
        "snapshot_source": "ERP",
        "snapshot_taken_at": f"{day(on or drop)} 23:00:00",
    }
    return _make_record(drop, reported_qty=reported_qty, **defaults | fields)


def cost(sku, unit_cost, drop=1, **fields):
    defaults = {
        "supplier_id": "V1",
        "currency": "NZD",
        "uom": "each",
        "extracted_at": None,
    }
    amount = None if unit_cost is None else Decimal(unit_cost)
    return _make_record(drop, sku=sku, unit_cost=amount, **defaults | fields)


def product(sku, drop=1, **fields):
    return _make_record(
        drop, sku=sku, **{"category": "Tools", "list_price": 10.0} | fields
    )


def site(store_id, drop=1, **fields):
    defaults = {"region": "North", "store_type": "Physical"}
    return _make_record(drop, store_id=store_id, **defaults | fields)


def make_master_data():
    """Build master data for products A and B, store S1 and warehouse W1, all landed on day 1."""
    return {
        "products": [product("A"), product("B")],
        "stores": [site("S1"), site("W1")],
    }


def make_arrow_table(columns, records):
    def to_arrow_type(dtype):
        if dtype.startswith("decimal"):
            return pa.decimal128(
                *map(int, dtype.removeprefix("decimal(")[:-1].split(","))
            )
        return _ARROW_TYPES[dtype]

    schema = pa.schema((name, to_arrow_type(dtype)) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, schema, records):
    """Build a DataFrame with the schema of a feed or table. Missing fields are null."""
    columns = getattr(schema, "columns", schema)
    return spark.createDataFrame(
        make_arrow_table(columns, records), to_ddl(columns)
    ).coalesce(2)


def write_feeds(spark, folder, **records):
    """Append one Parquet file to each named feed. Other feeds are created empty if missing."""
    for feed in feeds.ALL:
        target = folder / f"{feed.table}.parquet"
        if feed.name in records or not target.exists():
            target.mkdir(parents=True, exist_ok=True)
            table = make_arrow_table(feed.columns, records.get(feed.name, ()))
            pq.write_table(table, target / f"{uuid.uuid4().hex}.parquet")
    return LandedFeeds(spark, str(folder))


def rows(df, *columns):
    """Collect rows as sorted tuples, or as sorted scalars if a single column is requested."""
    collected = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected
