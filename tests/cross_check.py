"""Helpers for comparing Spark results with DuckDB SQL over the same landed feeds."""

from collections import Counter
from pathlib import Path

import duckdb

from tallyhouse.schema import feeds, tables

# Surrogate key values may differ, as long as they identify the same rows on both sides.
_SURROGATE_KEYS = {
    table.surrogate: table.surrogate for table in tables.ALL if table.surrogate
} | {
    "warehouse_key": "store_key",
    "closed_cost_key": "cost_key",
    "new_cost_key": "cost_key",
}


def run_sql(folder, query):
    """Run a DuckDB query over a folder of landed feeds and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for feed in feeds.ALL:
            path = Path(folder) / f"{feed.table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed.table} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, exact_keys=False):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order.

    Set ``exact_keys`` when surrogate keys come from the input and must match by value.
    """
    assert actual.column_names == expected.column_names
    surrogates = {} if exact_keys else _SURROGATE_KEYS
    actual_rows = _count_normalised_rows(actual, surrogates)
    expected_rows = _count_normalised_rows(expected, surrogates)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def _count_normalised_rows(table, surrogates):
    """Count each distinct row, with floats rounded and surrogate keys renumbered as first seen."""

    def normalise_value(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return tuple(value) if isinstance(value, list) else value

    def sort_key(record):
        values = (
            normalise_value(v) for name, v in record.items() if name not in surrogates
        )
        return [(v is not None, v) for v in values]

    canonical_ids = {}

    def normalise_field(name, value):
        if name not in surrogates or value is None:
            return normalise_value(value)
        return canonical_ids.setdefault((surrogates[name], value), len(canonical_ids))

    records = sorted(table.to_pylist(), key=sort_key)
    return Counter(
        tuple(normalise_field(*field) for field in record.items()) for record in records
    )
