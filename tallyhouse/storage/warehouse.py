"""Parquet tables with atomic multi-table transactions.

Every write goes to a new load folder, ``<layer>/<table>/load=<id>``, and files are immutable. A
small manifest in ``_commits`` lists the loads that make up each table. A job commits by adding the
next manifest, so readers see all of its writes or none, and a failed job leaves only unreferenced
folders.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import pairwise
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trunc

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.files import Location
from tallyhouse.functions.dates import date_literal, month_start, is_in_dates, utc_now
from tallyhouse.operators.rows import filter_new_rows, never_broadcast, new_key
from tallyhouse.policy import DEFAULT_POLICY, Policy
from tallyhouse.runtime import run_in_parallel, configure_session, create_scratch_folder
from tallyhouse.schema.columns import to_ddl, create_empty_df, require_columns
from tallyhouse.schema.tables import Table

_POLICY_KEY = "policy"
_MONTH_PARTITION_COLUMN = "month_start"


@dataclass
class Manifest:
    """Metadata for one committed version of a warehouse.

    Attributes:
        number: Version number, starting at 1 for the first commit.
        loads: Load ids for each table, oldest first.
        superseded: For each load, the dates whose rows were replaced by a later load.
        marks: Progress markers that jobs commit together with their writes.
    """

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    superseded: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """A warehouse folder. Supports concurrent readers, but only one writer at a time.

    If given, ``policy`` replaces the stored policy on the next commit; otherwise that one applies.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, folder)
        self.policy = policy
        self._commits = self.root / "_commits"

    @classmethod
    def scratch(cls, spark: SparkSession, policy: Policy | None = None) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark), policy)

    def exists(self) -> bool:
        """Return whether the warehouse has any commits."""
        return self._commits.exists()

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest commit, isolated from later writes."""
        return Snapshot(self, self._latest_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit all of the block's writes on exit, or none of them if it raises."""
        manifest = self._latest_manifest()
        initial_state = asdict(manifest)
        if self.policy:
            manifest.marks[_POLICY_KEY] = self.policy.saved()
        yield Transaction(self, manifest)
        if asdict(manifest) == initial_state:
            return
        manifest.number += 1
        manifest_path = self._commits / f"{manifest.number:010d}.json"
        if not manifest_path.publish_text(json.dumps(asdict(manifest))):
            raise ConcurrentWriteError(f"another job has published {manifest_path.uri}")

    def _latest_manifest(self) -> Manifest:
        latest_path = self._commits.last_match("*.json")
        return (
            Manifest(**json.loads(latest_path.read_text()))
            if latest_path
            else Manifest()
        )


class Snapshot:
    """A consistent view of all tables. A table that was never written reads as empty."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        self.spark = warehouse.spark
        stored_policy = manifest.marks.get(_POLICY_KEY)
        self.policy = warehouse.policy or (
            Policy.restored(stored_policy) if stored_policy else DEFAULT_POLICY
        )
        self._root = warehouse.root
        self._manifest = manifest

    def loads(self, table: Table) -> list[str]:
        """Return the table's load ids. The list changes whenever the table does."""
        return list(self._manifest.loads.get(table.name, ()))

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the given business dates."""
        df = self.read_with_hidden(table, dates)
        # A table with a single load was written in full, so it has no soft-deleted rows.
        if table.hidden_by and len(self.loads(table)) > 1:
            key_table, condition = table.hidden_by
            hidden_keys_df = self.read(key_table).filter(condition)
            return filter_new_rows(df, hidden_keys_df, key_table.key).select(
                *table.columns
            )
        return df

    def read_with_hidden(
        self, table: Table, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table, including soft-deleted rows."""
        return self._scan(table, self.loads(table), dates)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced folders from older versions and failed jobs, for cleanup.

        They are not deleted automatically, because readers of older snapshots may still need them.
        Folders of a job that can still commit are excluded.
        """
        folder = self._folder(table)
        active_load_ids = set(self.loads(table))
        load_ids = (name.removeprefix("load=") for name in folder.names("load=*"))
        return [
            (folder / f"load={load_id}").uri
            for load_id in load_ids
            if load_id not in active_load_ids
            and int(load_id.partition("-")[0]) <= self._manifest.number
        ]

    def _folder(self, table: Table) -> Location:
        return self._root / table.layer / table.short_name

    def _scan(
        self,
        table: Table,
        load_ids: Sequence[str],
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        if not load_ids:
            return create_empty_df(self.spark, table.columns)
        folder = self._folder(table).uri
        partition_columns = {
            "load": "string",
            **({_MONTH_PARTITION_COLUMN: "date"} if table.monthly else {}),
        }
        df = (
            self.spark.read.schema(to_ddl({**table.columns, **partition_columns}))
            .option("basePath", folder)
            .parquet(*(f"{folder}/load={load_id}" for load_id in load_ids))
        )
        for load_id in self._manifest.superseded.keys() & set(load_ids):
            superseded_dates = [
                date.fromisoformat(day) for day in self._manifest.superseded[load_id]
            ]
            df = df.filter(
                (col("load") != load_id)
                | ~is_in_dates(table.dated_by, superseded_dates)
            )
        if dates is not None:
            df = df.filter(is_in_dates(table.dated_by, dates))
            if table.monthly:
                df = df.filter(
                    is_in_dates(
                        _MONTH_PARTITION_COLUMN, {day.replace(day=1) for day in dates}
                    )
                )
        return df.drop(*partition_columns)


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. It can be shared between threads."""

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        super().__init__(warehouse, manifest)
        self.marks = manifest.marks
        self._lock = threading.Lock()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored."""
        load_id = self._write(table, df)
        with self._lock:
            self._manifest.loads.setdefault(table.name, []).append(load_id)
        return self._scan(table, [load_id])

    def add_absent(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert rows with new keys, leaving existing rows unchanged. Expects one row per key."""
        return self.append(
            table, filter_new_rows(df, never_broadcast(self.read(table)), table.key)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored rows. ``df`` may be derived from that table."""
        if table.append_only:
            raise ValueError(f"the stored rows of {table.name} are final")
        load_id = self._write(table, df)
        with self._lock:
            for old_load_id in self.loads(table):
                self._manifest.superseded.pop(old_load_id, None)
            self._manifest.loads[table.name] = [load_id]
        return self.read(table)

    def replace_dates(
        self, table: Table, df: DataFrame, dates: Collection[date]
    ) -> None:
        """Append ``df`` and mark older rows for ``dates`` as superseded. No file is rewritten."""
        old_load_ids = self.loads(table)
        self.append(table, df)
        superseded = self._manifest.superseded
        with self._lock:
            for load_id in old_load_ids:
                superseded[load_id] = sorted(
                    {*superseded.get(load_id, ()), *map(str, dates)}
                )

    def rewrite(self, table: Table, file_bytes: int) -> None:
        """Compact a table into files of about ``file_bytes``.

        Loads are never merged across a consumer's read offset, so unread rows stay separate.
        """
        if table.surrogate:
            self.highest_key(table)
        load_ids, compacted_ids = self.loads(table), {}
        offset_keys = [
            key for key in list(self.marks) if key.endswith(_read_offset_key(table, ""))
        ]
        boundaries = {
            0,
            len(load_ids),
            *(self._seen(table, key) for key in offset_keys),
        }
        for start, end in pairwise(sorted(boundaries)):
            source_ids = load_ids[start:end]
            df = (
                self.read(table)
                if source_ids == load_ids
                else self._scan(table, source_ids)
            )
            total_bytes = sum(
                (self._folder(table) / f"load={load_id}").size()
                for load_id in source_ids
            )
            compacted_ids[source_ids[-1]] = self._write_merged(
                table, df, total_bytes / file_bytes
            )
        with self._lock:
            for old_load_id in load_ids:
                self._manifest.superseded.pop(old_load_id, None)
            self._manifest.loads[table.name] = list(compacted_ids.values())
            for key in offset_keys:
                self.marks[key] = compacted_ids.get(self.marks[key])

    def seen(self, table: Table, consumer: str) -> DataFrame:
        """Return the rows that ``consumer`` has already read through :meth:`take_unseen`."""
        return self._scan(
            table,
            self.loads(table)[: self._seen(table, _read_offset_key(table, consumer))],
        )

    def take_unseen(self, table: Table, consumer: str) -> DataFrame:
        """Return the rows written since ``consumer`` last read, and advance its read offset.

        This lets a mart update incrementally by reading only a fact table's new loads.
        """
        offset_key = _read_offset_key(table, consumer)
        load_ids = self.loads(table)
        offset = self._seen(table, offset_key)
        if load_ids:
            self.marks[offset_key] = load_ids[-1]
        return self._scan(table, load_ids[offset:])

    def highest_key(self, table: Table, at_least: int = 0) -> int:
        """Return the surrogate key high-water mark, reserving all keys up to ``at_least``."""
        marker_key = f"highest key of {table.name}"
        max_key = max(self.marks.get(marker_key, 0), at_least)
        if self.loads(table):
            max_new_key = (
                self.take_unseen(table, "key sequence")
                .agg(F.max(table.surrogate))
                .first()[0]
            )
            max_key = max(max_key, max_new_key or 0)
        self.marks[marker_key] = max_key
        return max_key

    def _seen(self, table: Table, offset_key: str) -> int:
        load_ids = self.loads(table)
        return (
            load_ids.index(self.marks[offset_key]) + 1
            if self.marks.get(offset_key) in load_ids
            else 0
        )

    def _new_load(self) -> str:
        return f"{self._manifest.number + 1}-{uuid.uuid4().hex}"

    def _write_merged(self, table: Table, df: DataFrame, num_files: float) -> str:
        """Write about ``num_files`` files. Months share no files, so are written in parallel."""
        range_columns = dict.fromkeys(filter(None, (table.dated_by, *table.key)))

        def repartition(input_df: DataFrame, fraction: float = 1) -> DataFrame:
            return input_df.repartitionByRange(
                max(ceil(num_files * fraction), 1), *range_columns
            )

        def write_month(
            month: date, min_date: date, max_date: date, row_count: int
        ) -> None:
            month_df = df.filter(
                date_column.between(date_literal(min_date), date_literal(max_date))
            )
            month_df = self._conform(
                table, repartition(month_df, row_count / total_rows)
            ).sortWithinPartitions(date_column)
            month_df.write.parquet(
                f"{self._folder(table).uri}/load={load_id}/{_MONTH_PARTITION_COLUMN}={month}"
            )

        month_stats = []
        if table.monthly:
            date_column = col(table.dated_by)
            by_month = df.groupBy(month_start(date_column))
            month_stats = by_month.agg(
                F.min(date_column), F.max(date_column), count("*")
            ).collect()
        # Use a regular write if any date is null, so that Spark names the default partition.
        if not month_stats or any(month is None for month, *_ in month_stats):
            return self._write(table, repartition(df))
        load_id = self._new_load()
        total_rows = sum(row_count for *_, row_count in month_stats)
        run_in_parallel(
            self.spark, *(partial(write_month, *stats) for stats in month_stats)
        )
        return load_id

    def _write(self, table: Table, df: DataFrame) -> str:
        load_id = self._new_load()
        df = self._conform(table, df)
        if table.monthly:
            with_month_df = df.withColumn(
                _MONTH_PARTITION_COLUMN, trunc(table.dated_by, "month")
            )
            writer = with_month_df.sortWithinPartitions(
                _MONTH_PARTITION_COLUMN, table.dated_by
            ).write.partitionBy(_MONTH_PARTITION_COLUMN)
        else:
            writer = df.write
        writer.parquet(f"{self._folder(table).uri}/load={load_id}")
        return load_id

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast to the table schema, filling in surrogate key, timestamp and optional columns."""
        if table.surrogate:
            generated_key = new_key(after=self.highest_key(table))
            existing_key_columns = (
                [table.surrogate] if table.surrogate in df.columns else []
            )
            df = df.withColumn(
                table.surrogate, coalesce(*existing_key_columns, generated_key)
            )
        defaults = dict.fromkeys(table.optional, "NULL")
        if table.clock:
            defaults[table.clock] = f"'{utc_now()}'"
        require_columns(
            df, table.columns.keys() - defaults.keys(), f"rows for {table.name}"
        )
        column_exprs = {**defaults, **{name: name for name in df.columns}}
        return df.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
        )


def _read_offset_key(table: Table, consumer: str) -> str:
    return f"{consumer} has read {table.name} up to"
