"""Checks that emulate database constraints: row-level rules, unique keys and foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.errors import ConstraintError
from tallyhouse.operators.rows import union_by_name
from tallyhouse.schema.rules import VERSION_RULES, Rule, not_null
from tallyhouse.schema.tables import Table


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row violates any rule. The result is never null."""
    return expr(" OR ".join(f"coalesce({rule.broken_when}, false)" for rule in rules))


def get_first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return the label of the first rule that a row violates, or null if all rules pass."""
    when_clauses = " ".join(
        f"WHEN {rule.broken_when} THEN '{rule.label}'" for rule in rules
    )
    return expr(f"CASE {when_clauses} END")


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, adding ``rule_name`` and ``column_name``."""
    violated_rules = array_compact(
        array(
            *(when(expr(rule.broken_when), _build_rule_struct(rule)) for rule in rules)
        )
    )
    return df.filter(violates_any_rule(rules)).select("*", inline(violated_rules))


def count_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the violations of each rule in one pass, including rules with no violations."""
    counts = (
        _build_rule_struct(rule).withField(
            "violations", count_if(expr(rule.broken_when))
        )
        for rule in rules
    )
    totals = df.agg(count("*").alias("rows_checked"), array(*counts).alias("rules"))
    return totals.select("rows_checked", inline("rules"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*key_cols).agg(count("*").alias("copies")).filter("copies > 1")


def find_orphan_foreign_keys(
    child_df: DataFrame,
    foreign_keys: Mapping[str, tuple[str, DataFrame]],
    *agg_exprs: Column,
) -> DataFrame:
    """Find foreign key values missing from their parent tables, in one pass over ``child_df``.

    Args:
        child_df: The child table's rows.
        foreign_keys: Maps each foreign key name to its child column and a DataFrame of parent keys.
        agg_exprs: Aggregates to compute over the child rows of each missing value.

    Returns:
        One row per ``link`` (the foreign key name) and ``missing_value`` (cast to string).
    """

    def build_key_struct(fk_name: str, column: str) -> Column:
        return struct(
            lit(fk_name).alias("link"),
            col(column).cast("string").alias("missing_value"),
        )

    # Group by each column in its native type, so only the distinct values are cast to string.
    fk_cols = list(dict.fromkeys(column for column, _ in foreign_keys.values()))
    key_structs = (
        when(grouping(column) == 0, build_key_struct(fk_name, column))
        for fk_name, (column, _) in foreign_keys.items()
    )
    grouped_df = child_df.groupingSets([[column] for column in fk_cols], *fk_cols).agg(
        array(*key_structs).alias("_used"), *agg_exprs
    )
    parent_keys = union_by_name(
        parent_df.select(
            build_key_struct(fk_name, parent_df.columns[0]).alias("value")
        ).select("value.*")
        for fk_name, (_, parent_df) in foreign_keys.items()
    )
    child_keys = grouped_df.select(inline(array_compact("_used")), "*").drop(
        "_used", *fk_cols
    )
    return child_keys.join(parent_keys, ["link", "missing_value"], "left_anti")


def find_history_violations(versions: DataFrame, key_col: str) -> DataFrame:
    """Validate an SCD Type 2 history, returning one row per version and violated rule.

    In addition to the row-level rules, no two versions of a key may both be current or have
    overlapping date ranges. To avoid pairwise comparison, versions are aggregated to one row per
    start date. A version overlaps another if it has the same start date, starts before an earlier
    one ends, or ends after the next one starts.
    """
    has_nonempty_range = expr("effective_from < effective_to")
    start_date_stats = versions.groupBy(key_col, "effective_from").agg(
        count_if("is_current").alias("current"),
        count_if(has_nonempty_range).alias("starting"),
        F.max(when(has_nonempty_range, col("effective_to"))).alias("last_end"),
    )
    key_window = Window.partitionBy(key_col)
    preceding_window = key_window.orderBy("effective_from").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = preceding_window.orderBy(desc("effective_from"))
    helper_cols = {
        "_current": F.sum("current").over(key_window),
        "_starting": col("starting"),
        "_earlier_end": F.max("last_end").over(preceding_window),
        "_next_start": F.min(expr("if(starting > 0, effective_from, NULL)")).over(
            following_window
        ),
    }
    window_stats = start_date_stats.withColumns(helper_cols).select(
        key_col, "effective_from", *helper_cols
    )
    cross_version_rules = (
        Rule("several_current", "is_current", "is_current AND _current > 1"),
        Rule(
            "overlap",
            "effective_from",
            "effective_from < effective_to"
            " AND (_starting > 1 OR _earlier_end > effective_from OR _next_start < effective_to)",
        ),
    )
    enriched_versions = versions.join(window_stats, [key_col, "effective_from"], "left")
    return violations(enriched_versions, (*VERSION_RULES, *cross_version_rules)).drop(
        *helper_cols
    )


def count_violations(violations_df: DataFrame) -> DataFrame:
    """Aggregate violating rows into a ``violations`` count per rule and column."""
    return violations_df.groupBy("rule_name", "column_name").agg(
        count("*").alias("violations")
    )


def count_table_violations(
    table: Table, df: DataFrame, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count violations of a table's row-level rules, unique keys and foreign keys.

    Returns:
        ``rule_name``, ``column_name`` and ``violations`` for each violated constraint.
    """
    rules = list(dict.fromkeys((*not_null(*table.key), *table.rules)))
    violation_dfs = [
        violations(df, rules).selectExpr("rule_name", "column_name", "1L AS copies")
    ]
    unique_keys = [table.key, [table.surrogate]] if table.surrogate else [table.key]
    for key_cols in unique_keys:
        label_exprs = (
            "'unique' AS rule_name",
            f"'{', '.join(key_cols)}' AS column_name",
        )
        violation_dfs.append(
            find_duplicate_keys(df, key_cols).selectExpr(*label_exprs, "copies")
        )
    if table.parents:
        foreign_keys = {
            column: (column, parent_dfs[parent_table].select(parent_col))
            for column, (parent_table, parent_col) in table.parents.items()
        }
        orphan_keys = find_orphan_foreign_keys(
            df, foreign_keys, count("*").alias("copies")
        )
        label_exprs = ("'foreign_key' AS rule_name", "link AS column_name")
        violation_dfs.append(orphan_keys.selectExpr(*label_exprs, "copies"))
    return (
        union_by_name(violation_dfs)
        .groupBy("rule_name", "column_name")
        .agg(F.sum("copies").alias("violations"))
    )


def raise_on_violations(violation_counts: DataFrame, description: str) -> None:
    """Raise ``ConstraintError`` if ``violation_counts`` (one row per violated rule) has rows."""
    messages = [
        f"{row.rule_name}({row.column_name}) in {row.violations} rows"
        for row in violation_counts.collect()
    ]
    if messages:
        raise ConstraintError(f"{description} refused: {'; '.join(sorted(messages))}")


def _build_rule_struct(rule: Rule) -> Column:
    return expr(f"struct('{rule.name}' AS rule_name, '{rule.column}' AS column_name)")
