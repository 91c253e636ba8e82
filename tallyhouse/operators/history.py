"""Slowly changing dimensions (SCD Type 2), merged from full source snapshots.

Any number of snapshots is merged in one pass, with the same result as merging them sequentially.
After a merge, the current versions equal the merged snapshot, so each snapshot only has to be
compared with the previous one. That takes one window per key, with at most one row per snapshot.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    expr,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.dates import date_array, date_literal
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.rows import new_key, union_by_name
from tallyhouse.runtime import create_local_df
from tallyhouse.schema.columns import require_columns
from tallyhouse.schema.rules import OPEN_END_DATE
from tallyhouse.schema.tables import DIM_PRODUCT_COST, DIM_PRODUCT_HISTORY, Table

# The surrogate and natural key of the placeholder that facts without a version point to.
UNKNOWN_KEY = -1
UNKNOWN_MEMBER = "__UNKNOWN__"

# Floating-point attributes closer than this count as equal.
TOLERANCE = 1e-6

# The change log action for each change type, and the log's fixed notes.
CHANGE_TYPE_TO_LOG_ACTION = {
    "new": "insert_initial",
    "type2": "type2_change",
    "type1": "type1_update",
    "discontinued": "discontinued",
}
FIRST_LOAD_NOTE = "first-load bulk insert"
NEW_NOTE = "new SKU"
DISCONTINUED_NOTE = "SKU disappeared from source"


@dataclass(frozen=True)
class HistorySpec:
    """Merge configuration for an SCD Type 2 dimension. Columns not listed here are ignored.

    Attributes:
        table: The dimension table, which defines the attribute types and the surrogate key.
        key: The natural key.
        tracked: Type 2 attributes. A change closes the current version and opens a new one.
        overwritten: Type 1 attributes. A change updates the current version in place.
        first_effective_from: The start date for versions in the initial load, backdated so that
            older facts match them. None uses the snapshot's own effective date.
        extracted_at: The timestamp column whose maximum gives a snapshot's effective date. None
            uses the drop date.
        defaults: Values for attribute columns missing from a snapshot. Nulls are not replaced.
        placeholder: The remaining attributes of the placeholder for facts without a version.
    """

    table: Table
    key: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()
    first_effective_from: date | None = None
    extracted_at: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)
    placeholder: Mapping[str, object] | None = None

    @property
    def attributes(self) -> tuple[str, ...]:
        """All Type 2 and Type 1 attributes of a version."""
        return (*self.tracked, *self.overwritten)


COST_HISTORY = HistorySpec(
    DIM_PRODUCT_COST,
    key="sku",
    tracked=("unit_cost", "supplier_id"),
    overwritten=("currency", "uom"),
    first_effective_from=date(2000, 1, 1),
    extracted_at="extracted_at",
    defaults={"currency": "NZD", "uom": "each"},
    placeholder={"unit_cost": 0, "supplier_id": UNKNOWN_MEMBER},
)

PRODUCT_HISTORY = HistorySpec(
    DIM_PRODUCT_HISTORY,
    key="sku",
    tracked=("list_price", "category"),
    overwritten=("product_name", "brand"),
)


@dataclass(frozen=True)
class SourceSnapshot:
    """Snapshot metadata: its drop date, effective date, row count and whether to merge it."""

    drop_date: date
    effective_date: date
    members: int
    merged: bool


def plan_snapshots(
    snapshots: DataFrame,
    spec: HistorySpec,
    processed: Sequence[tuple[date, date]] = (),
    effective_date: date | None = None,
    allow_out_of_order: bool = False,
) -> list[SourceSnapshot]:
    """Assign each snapshot an effective date, and mark out-of-order snapshots to be skipped.

    Args:
        snapshots: Cleaned rows with a ``drop_date``, one per key and drop.
        spec: The dimension's configuration.
        processed: The drop and effective dates of earlier merges. These drops are excluded.
        effective_date: Overrides the effective date derived from a snapshot's rows.
        allow_out_of_order: Check effective dates only, even if a later drop has been processed.
    """
    max_extract_date = (
        F.max(spec.extracted_at).cast("date")
        if spec.extracted_at
        else date_literal(None)
    )
    drop_stats = (
        snapshots.groupBy("drop_date").agg(max_extract_date, count("*")).collect()
    )
    processed_drops = dict(processed)
    last_drop = max(processed_drops, default=date.min)
    high_watermark = max(
        [spec.first_effective_from or date.min, *processed_drops.values()]
    )
    planned_snapshots = []
    for drop_date, extract_date, row_count in sorted(
        row for row in drop_stats if row[0] not in processed_drops
    ):
        snapshot_date = effective_date or extract_date or drop_date
        should_merge = snapshot_date > high_watermark and (
            allow_out_of_order or drop_date > last_drop
        )
        planned_snapshots.append(
            SourceSnapshot(drop_date, snapshot_date, row_count, should_merge)
        )
        high_watermark = max(high_watermark, snapshot_date)
    return planned_snapshots


def build_placeholder_member(spark: SparkSession, spec: HistorySpec) -> DataFrame:
    """Build the dimension row for the spec's placeholder member. It is never current."""
    member = {
        spec.table.surrogate: UNKNOWN_KEY,
        spec.key: UNKNOWN_MEMBER,
        **spec.defaults,
        **spec.placeholder,
        "effective_from": spec.first_effective_from or date.min,
        "effective_to": OPEN_END_DATE,
        "is_current": False,
    }
    return create_local_df(spark, [member], spec.table.columns)


def exclude_placeholder(dimension: DataFrame, spec: HistorySpec) -> DataFrame:
    """Filter out a dimension's placeholder member."""
    is_placeholder = (
        f"{spec.table.surrogate} = {UNKNOWN_KEY} AND {spec.key} = '{UNKNOWN_MEMBER}'"
    )
    return dimension.filter(f"NOT ({is_placeholder})")


def diff_snapshot(
    current: DataFrame, source: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Preview a merge of one snapshot, returning each key's ``old`` and ``new`` attributes.

    ``change_type`` is ``new``, ``discontinued``, ``type2``, ``type1`` or ``unchanged``.
    """
    old = current.select(spec.key, _build_attribute_struct(current, spec).alias("old"))
    new = source.select(spec.key, _build_attribute_struct(source, spec).alias("new"))
    return old.join(new, spec.key, "full").withColumn(
        "change_type", _classify_change(spec)
    )


def detect_changes(
    snapshots: DataFrame,
    spec: HistorySpec,
    drop_dates: Sequence[date],
    current: DataFrame | None = None,
) -> DataFrame:
    """Compare each snapshot with the previous one, and the first with the ``current`` versions.

    Returns:
        One row per key and ``step`` (the 1-based position in ``drop_dates``) at which the key is
        present or removed, with ``old``, ``new`` and ``change_type`` as in :func:`diff_snapshot`.
        A current version has step 0 and is identified by its ``version`` struct.
    """
    step, state = col("step"), col("state")
    drop_position = array_position(date_array(drop_dates), col("drop_date")).cast("int")
    timeline = snapshots.select(
        spec.key, drop_position.alias("step"), _build_attribute_struct(snapshots, spec)
    )
    timeline = timeline.filter(step > 0)
    if current is not None:
        version = _build_version_struct(
            col(spec.table.surrogate), col("effective_from"), "opened_by_drop"
        )
        baseline = current.select(
            spec.key,
            lit(0).alias("step"),
            _build_attribute_struct(current, spec),
            version.alias("version"),
        )
        timeline = union_by_name([timeline, baseline])

    key_window = Window.partitionBy(spec.key).orderBy(step)
    transitions = timeline.withColumns(
        {
            "before": when(
                lag(step).over(key_window) == step - 1, lag(state).over(key_window)
            ),
            "vanishes": lead(step, default=len(drop_dates) + 1).over(key_window)
            > step + 1,
        }
    )
    present_event = expr("struct(step, before AS old, state AS new)")
    removed_event = expr("struct(step + 1 AS step, state AS old, NULL AS new)")
    events = when(col("vanishes"), array(present_event, removed_event)).otherwise(
        array(present_event)
    )
    passthrough_cols = [
        name for name in timeline.columns if name not in ("step", "state")
    ]
    return transitions.select(*passthrough_cols, inline(events)).withColumn(
        "change_type", _classify_change(spec)
    )


def plan_merge(
    current: DataFrame,
    snapshots: DataFrame,
    spec: HistorySpec,
    merged: Sequence[SourceSnapshot],
    highest_key: int,
    first_load: bool,
) -> DataFrame:
    """Compute every change in a merge, each with the version that it opens or updates.

    The result contains new surrogate keys. Materialise it, then call :func:`build_versions` and
    :func:`change_log` on that copy so that both use the same keys.

    Args:
        current: The dimension's current versions.
        snapshots: Cleaned rows, one per key and drop.
        spec: The dimension's configuration.
        merged: The snapshots to merge, in order.
        highest_key: New versions get surrogate keys above this value.
        first_load: Whether the dimension has no versions at all, open or closed.
    """
    drop_dates = [snapshot.drop_date for snapshot in merged]
    effective_dates = [snapshot.effective_date for snapshot in merged]
    index = col("step") - 1
    changes = (
        detect_changes(snapshots, spec, drop_dates, current)
        .filter("change_type <> 'unchanged'")
        .withColumns(
            {
                "drop_date": get(date_array(drop_dates), index),
                "effective_date": get(date_array(effective_dates), index),
                "first_load": (index == 0) & lit(first_load),
            }
        )
    )
    backdated_start = when(col("first_load"), date_literal(spec.first_effective_from))
    new_version = _build_version_struct(
        new_key(highest_key), coalesce(backdated_start, "effective_date"), "drop_date"
    )
    starting_version = when(col("step") == 0, col("version")).when(
        col("change_type").isin("new", "type2"), new_version
    )
    key_window = Window.partitionBy(spec.key).orderBy("step")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumn("version", starting_version).withColumns(
        {
            "version": last("version", ignorenulls=True).over(cumulative_window),
            "previous_key": last("version.key", ignorenulls=True).over(
                preceding_window
            ),
            "next": lead(struct("change_type", "effective_date", "drop_date")).over(
                key_window
            ),
        }
    )


def build_versions(plan: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build the versions that replace the current ones from a merge plan.

    A version takes its attributes from its last change: the one not followed by a Type 1 update.
    """
    last_changes = plan.filter("new IS NOT NULL AND NOT next.change_type <=> 'type1'")
    return last_changes.select(
        col("version.key").alias(spec.table.surrogate),
        spec.key,
        "new.*",
        "version.effective_from",
        coalesce("next.effective_date", date_literal(OPEN_END_DATE)).alias(
            "effective_to"
        ),
        isnull("next").alias("is_current"),
        "version.opened_by_drop",
        col("next.drop_date").alias("closed_by_drop"),
    )


def change_log(plan: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build a log entry for each change in a merge plan, with old and new attributes as JSON."""
    change_type = col("change_type")

    def attributes_to_json(side: str, attributes: Sequence[str]) -> Column:
        values = struct(*(f"{side}.{name}" for name in attributes))
        return when(isnotnull(side), to_json(values, {"ignoreNullFields": "false"}))

    def build_log_payload(side: str) -> Column:
        return when(
            change_type == "type1", attributes_to_json(side, spec.overwritten)
        ).otherwise(attributes_to_json(side, spec.attributes))

    notes = (
        when(col("first_load"), FIRST_LOAD_NOTE)
        .when(change_type == "new", NEW_NOTE)
        .when(change_type == "discontinued", DISCONTINUED_NOTE)
        .when(change_type == "type2", _describe_changes(spec, spec.tracked))
        .otherwise(_describe_changes(spec, spec.overwritten))
    )
    log_actions = create_map(
        *(lit(item) for pair in CHANGE_TYPE_TO_LOG_ACTION.items() for item in pair)
    )
    return plan.filter("step > 0").select(
        lit(spec.table.name).alias("dimension_table"),
        "drop_date",
        col(spec.key).alias("natural_key"),
        "effective_date",
        log_actions[change_type].alias("change_type"),
        expr("if(old IS NULL, NULL, previous_key)").alias("closed_key"),
        expr("if(new IS NULL, NULL, version.key)").alias("new_key"),
        build_log_payload("old").alias("old_attributes"),
        build_log_payload("new").alias("new_attributes"),
        notes.alias("notes"),
    )


def read_change_log(log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Select one dimension's log entries and parse their JSON into ``old`` and ``new``."""
    schema = ", ".join(f"{name} {spec.table.columns[name]}" for name in spec.attributes)
    parsed_cols = {
        side: from_json(f"{side}_attributes", schema) for side in ("old", "new")
    }
    entries = log.filter(col("dimension_table") == spec.table.name)
    return entries.withColumns(parsed_cols).withColumnRenamed("natural_key", spec.key)


def flatten_old_new_columns(spec: HistorySpec) -> list[Column]:
    """Flatten the ``old`` and ``new`` structs into ``old_x``, ``new_x`` for each attribute."""
    return [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in spec.attributes
        for side in ("old", "new")
    ]


def count_merge_changes(
    planned_snapshots: Sequence[SourceSnapshot], log: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Count each snapshot's logged changes by type. Skipped snapshots have zero counts."""
    schema = {
        "drop_date": "date",
        "effective_date": "date",
        "members": "bigint",
        "merged": "boolean",
    }
    snapshot_metadata = create_local_df(
        log.sparkSession, map(asdict, planned_snapshots), schema
    )

    def count_entries(change_type: str) -> Column:
        return count_if(col("change_type") == CHANGE_TYPE_TO_LOG_ACTION[change_type])

    change_counts = log.groupBy("drop_date").agg(
        count_entries("new").alias("inserted_new"),
        count_entries("type2").alias("opened"),
        count_entries("type1").alias("updated_t1"),
        count_entries("discontinued").alias("discontinued"),
        count("*").alias("audit_logged"),
    )
    summary = snapshot_metadata.join(change_counts, "drop_date", "left").fillna(0)
    return summary.selectExpr(
        f"'{spec.table.name}' AS dimension_table",
        "drop_date",
        "effective_date",
        "merged",
        "inserted_new",
        "opened AS closed",
        "opened",
        "updated_t1",
        "discontinued",
        "if(merged, members - inserted_new - opened - updated_t1, 0) AS unchanged",
        "audit_logged",
    )


def attributes_differ(spec: HistorySpec, *attributes: str) -> Column:
    """Test whether ``old`` and ``new`` differ in any given attribute, using null-safe equality."""

    def build_equality_predicate(name: str) -> str:
        null_safe_equal = f"old.{name} <=> new.{name}"
        if spec.table.columns[name] in ("float", "double"):
            return f"({null_safe_equal} OR coalesce(abs(old.{name} - new.{name}) < {TOLERANCE}, false))"
        return null_safe_equal

    return ~expr(" AND ".join(map(build_equality_predicate, attributes)) or "true")


def _build_attribute_struct(df: DataFrame, spec: HistorySpec) -> Column:
    """Build a struct of a row's attributes, cast to the dimension's types with strings trimmed."""

    def conform_attribute(name: str) -> Column:
        data_type = spec.table.columns[name]
        value = col(name) if name in df.columns else lit(spec.defaults[name])
        return (
            trim_whitespace(value) if data_type == "string" else value.cast(data_type)
        ).alias(name)

    require_columns(
        df, set(spec.attributes) - set(spec.defaults), f"lists for {spec.table.name}"
    )
    return struct(*map(conform_attribute, spec.attributes)).alias("state")


def _build_version_struct(
    surrogate_key: Column, effective_from: Column, opened_by_col: str
) -> Column:
    return struct(
        surrogate_key.alias("key"),
        effective_from.alias("effective_from"),
        col(opened_by_col).alias("opened_by_drop"),
    )


def _classify_change(spec: HistorySpec) -> Column:
    return (
        when(isnull("old"), "new")
        .when(isnull("new"), "discontinued")
        .when(attributes_differ(spec, *spec.tracked), "type2")
        .when(attributes_differ(spec, *spec.overwritten), "type1")
        .otherwise("unchanged")
    )


def _describe_changes(spec: HistorySpec, attributes: Sequence[str]) -> Column:
    """Format the changed attributes as ``name: old → new``."""

    def format_change(name: str) -> Column:
        old, new = (col(f"{side}.{name}").cast("string") for side in ("old", "new"))
        return when(
            attributes_differ(spec, name), format_string(f"{name}: %s → %s", old, new)
        )

    return concat_ws("; ", *map(format_change, attributes))
