"""Spark session configuration, shared scratch storage and execution helpers."""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Self
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tallyhouse.errors import TallyhouseError
from tallyhouse.files import Location

_REQUIRED_SETTINGS = {
    # Split partitions skewed by best-selling SKUs, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate object keys, so catalog files that contain them must still parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults for sessions created by this library.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Every batch of a load uses the same hundreds of generated classes; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Spark reads a limited number of files per task, so capping rows per file also bounds rows per
# task, regardless of the compression ratio.
_SCRATCH_FILE_ROWS = 100_000

_local_scratch: str | None = None
_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the settings that the jobs require."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings without overriding any that the user has set."""
    for name, value in _REQUIRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def use_local_scratch(folder: str) -> None:
    """Name the folder that stands in for ``spark.checkpoint.dir`` if a local session lacks it."""
    global _local_scratch
    _local_scratch = folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting, and only after :func:`use_local_scratch`. Its
    folder is then removed when the application ends.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if _local_scratch is None or sc.master.partition("[")[0] != "local":
                raise TallyhouseError(
                    "set spark.checkpoint.dir to a folder that executors share"
                )
            sc.setCheckpointDir(_create_folder(spark, _local_scratch))
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared temporary folder that is deleted when the application ends."""
    return _create_folder(spark, get_shared_folder(spark))


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchTables:
    """Temporary Parquet tables for feed-sized intermediate results, in a dedicated shared folder.

    Unlike :func:`materialise` checkpoints, they are compressed and support column pruning. They
    are deleted on exit when used as a context manager, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = (
            Location(spark, get_shared_folder(spark)) / f"tables-{uuid.uuid4().hex}"
        )
        self._remove = self._folder.make_temporary_folder()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and return a DataFrame that reads from it."""
        path = (self._folder / uuid.uuid4().hex).uri
        writer = rows.write.option("maxRecordsPerFile", _SCRATCH_FILE_ROWS)
        writer.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    columns: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    records_json = lit(
        json.dumps(list(records), default=lambda value: value.isoformat())
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(records_json, f"array<struct<{fields}>>"))
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _create_folder(spark: SparkSession, parent: str) -> str:
    folder = Location(spark, parent) / f"scratch-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.uri
