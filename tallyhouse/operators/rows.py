"""Shared DataFrame helpers for deduplication, key filtering and query plan tuning."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallyhouse.runtime import materialise

_MAX_PREFIX_LENGTH = 20

ROWS_PER_TASK = 500_000

# At or below this task count, partitioning is left to Spark.
_SMALL_TASK_COUNT = 8

# Maximum number of 8-byte key hashes to broadcast. Above this, all rows are shuffled instead.
BROADCAST_HASHES = 2_000_000


def top_rows(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most
    ``limit`` rows per task. Null keys form one group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def keep_first(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order``.

    ``dropDuplicates`` would keep an arbitrary row.
    """
    return top_rows(rows, key, order, 1, "_position").drop("_position")


def keep_first_stored(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but sort and shuffle only rows with duplicate keys.

    Duplicates are detected eagerly by counting key hashes. Hash collisions are resolved afterwards
    on the full key. The input is scanned three times, so it should be read directly from storage.
    """
    hash_counts = rows.groupBy(xxhash64(*key).alias("_hash")).count()
    duplicate_hashes = materialise(hash_counts.filter("count > 1").select("_hash"))
    duplicate_count = duplicate_hashes.count()
    if duplicate_count == 0:
        return rows
    if duplicate_count > BROADCAST_HASHES:
        return keep_first(rows, key, order)
    deduplicated = keep_first(
        _join_on_key_hash(rows, key, duplicate_hashes, "left_semi"), key, order
    )
    return _join_on_key_hash(rows, key, duplicate_hashes, "left_anti").unionByName(
        deduplicated
    )


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``."""
    return rows.join(existing.select(*key), list(key), "left_anti")


def in_range_of(
    existing: DataFrame, batch: DataFrame, column: str, ranges: int = 64
) -> DataFrame:
    """Filter ``existing`` to ranges covering all of a batch's values in a string or date column.

    Values are grouped by the longest prefix that yields roughly ``ranges`` ranges or fewer. IDs and
    dates increase over time, so Parquet min/max statistics let the scan skip most of a large table.
    A late-arriving or outlier value adds one narrow range instead of everything in between.
    """
    value = col(column)
    dtype = dict(batch.dtypes)[column]
    prefixes = [
        left(value.cast("string"), lit(length)) for length in range(_MAX_PREFIX_LENGTH)
    ]
    counts = batch.agg(
        *(approx_count_distinct(candidate, 0.15) for candidate in prefixes)
    ).first()
    prefix = prefixes[
        max(length for length, count in enumerate(counts) if count <= ranges)
    ]
    value_ranges = (
        batch.filter(value.isNotNull())
        .groupBy(prefix)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    if not value_ranges:
        return existing.filter(lit(False))
    bounds = sorted(bound for _, *min_max in value_ranges for bound in min_max)
    min_value, *gap_bounds, max_value = (
        lit(str(bound)).cast(dtype) for bound in bounds
    )
    return existing.filter(
        value.between(min_value, max_value) & _is_outside_gaps(value, gap_bounds)
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``existing`` by a batch's key hashes before a join. All matching rows are kept.

    The batch is scanned twice, and its key column types must match those of ``existing``.
    """
    if batch.count() > BROADCAST_HASHES:
        return existing
    return _join_on_key_hash(
        existing, key, batch.select(xxhash64(*key).alias("_hash")), "left_semi"
    )


def find_missing_keys(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``expected`` missing from ``existing``, ignoring rows with nulls.

    Unlike an anti join, this partially aggregates both sides before its only shuffle, so duplicates
    do not inflate the shuffle.
    """
    tagged = union_by_name(
        [
            expected.withColumn("_present", lit(False)),
            existing.withColumn("_present", lit(True)),
        ]
    )
    distinct_keys = tagged.groupBy(*expected.columns).agg(
        F.max("_present").alias("_present")
    )
    return distinct_keys.filter("NOT _present").drop("_present").dropna()


def enable_skew_join(lookup: DataFrame) -> DataFrame:
    """Enable skew join optimisation for a ``lookup`` that is aggregated by the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so it would not otherwise be shuffled again.
    """
    return lookup.hint("rebalance")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a DataFrame that grows with the fact tables.

    Spark estimates a stored table's size from its files, which for sorted keys are a tiny fraction
    of the in-memory size.
    """
    return rows.hint("merge")


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by key for a step of ``estimated_rows`` rows, targeting ``ROWS_PER_TASK`` per task.

    Spark sizes tasks by compressed shuffle bytes and never exceeds the session's shuffle partition
    count. Narrow rows that are exploded or sorted several times would produce oversized tasks.
    """
    num_partitions = ceil(estimated_rows / ROWS_PER_TASK)
    if num_partitions <= _SMALL_TASK_COUNT:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def with_columns_no_pushdown(
    rows: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that are filtered on. Spark pushes a filter below a
    projection by duplicating the projection's expressions, but cannot do so through a generator.
    """
    temp_names = {name: f"_new_{name}" for name in expressions}
    packed = struct(
        *(expr.alias(temp_names[name]) for name, expr in expressions.items())
    )
    generated = rows.select("*", inline(array(packed)))
    renamed = {name: col(temp_name) for name, temp_name in temp_names.items()}
    return generated.withColumns(renamed).drop(*temp_names.values())


def new_key(after: int) -> Column:
    """Generate unique, non-consecutive surrogate keys greater than ``after``, without a shuffle.

    A recomputed task may assign different keys. Write or materialise the rows in the same stage,
    and use the keys only from that copy.
    """
    return monotonically_increasing_id() + (after + 1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_date(rows: DataFrame, column: str) -> date | None:
    """Return the latest date in a column, or None if there are no rows."""
    return rows.agg(F.max(column)).first()[0]


def get_distinct_dates(rows: DataFrame, column: str = "drop_date") -> list[date]:
    """Return a column's distinct dates, ascending. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def _is_outside_gaps(value: Column, gap_bounds: Sequence[Column]) -> Column:
    """Build a binary search predicate that checks a value is outside every gap.

    ``gap_bounds`` holds the lower and upper bound of each gap, in ascending order.
    """
    if not gap_bounds:
        return lit(True)
    mid = len(gap_bounds) // 4 * 2
    in_lower_half = (value <= gap_bounds[mid]) & _is_outside_gaps(
        value, gap_bounds[:mid]
    )
    return in_lower_half | (
        (value >= gap_bounds[mid + 1]) & _is_outside_gaps(value, gap_bounds[mid + 2 :])
    )


def _join_on_key_hash(
    rows: DataFrame, key: Sequence[Column | str], hashes: DataFrame, how: str
) -> DataFrame:
    return rows.join(broadcast(hashes), xxhash64(*key) == col("_hash"), how)
