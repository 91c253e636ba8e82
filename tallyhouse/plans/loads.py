"""Loaders for the sales and movement fact tables and the snapshot bridge table."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tallyhouse.functions.dates import date_literal, is_in_dates
from tallyhouse.operators import alerts, costs, facts
from tallyhouse.operators.constraints import get_first_violated_rule
from tallyhouse.operators.facts import RULE_BROKEN, FactSpec
from tallyhouse.operators.rows import (
    filter_new_rows,
    get_distinct_dates,
    in_range_of,
    never_broadcast,
)
from tallyhouse.plans.audit import quarantine
from tallyhouse.plans.dimensions import get_calendar_periods
from tallyhouse.runtime import ScratchTables, run_in_parallel, materialise
from tallyhouse.schema import tables
from tallyhouse.schema.tables import Table
from tallyhouse.storage import Snapshot, Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DropLoadResult:
    """Result of loading a single drop.

    Attributes:
        drop_date: Date of the drop.
        candidates: Number of cleaned rows that match the date, product and store dimensions.
        violations: Number of candidates that violate a rule of the fact table.
        accepted: False if the whole drop was rejected.
        rows_added: Number of rows inserted for keys first seen in this drop.
        orphans_added: Number of inserted sales rows with no matching cost.
    """

    drop_date: date
    candidates: int = 0
    violations: int = 0
    accepted: bool = True
    rows_added: int = 0
    orphans_added: int = 0


def load_fact(
    tx: Transaction,
    spec: FactSpec,
    raw: DataFrame,
    *,
    all_or_nothing: bool = False,
    as_of_drop: bool = False,
    known: Snapshot | None = None,
) -> list[DropLoadResult]:
    """Insert rows with new keys into a fact table. Existing rows never change; a rerun is a no-op.

    Rejected rows are quarantined, and each drop with rule violations raises an alert.

    Args:
        tx: The open transaction, with the dimensions already loaded.
        spec: The fact table to load.
        raw: Any number of complete drops from the fact's feed. They are read up to three times.
        all_or_nothing: Reject a whole drop if any of its candidate rows violates a rule.
        as_of_drop: Load each drop against the dimensions as of its drop date.
        known: An earlier snapshot whose contents are treated as available on every drop date.

    Returns:
        One result per drop that has rows after cleaning, in date order.
    """
    return FactLoader(tx, spec, raw, as_of_drop, known).store(all_or_nothing)


class FactLoader:
    """Runs :func:`load_fact` in two phases: validation on construction, then :meth:`store`.

    Sales rows look up their product and cost in a single join. If ``costs_pending`` is set, the
    cost lookup is deferred to :meth:`store` so validation can run during the cost dimension merge.
    """

    def __init__(
        self,
        tx: Transaction,
        spec: FactSpec,
        raw: DataFrame,
        as_of_drop: bool = False,
        known: Snapshot | None = None,
        costs_pending: bool = False,
    ) -> None:
        self._tx = tx
        self._spec = spec
        self._as_of_drop = as_of_drop
        self._known = known
        self._calendar = get_calendar_periods(tx)
        products = self._members(tables.DIM_PRODUCT)
        stores = self._members(tables.DIM_STORE)
        cleaned_rows = spec.clean(raw, spec.place, stored=True)
        should_assign_costs = spec.costed and not costs_pending
        if should_assign_costs:
            products = costs.with_cost_versions(products, self._cost_versions())
        rows = facts.resolve_dimension_keys(
            cleaned_rows,
            spec,
            products,
            stores,
            self._calendar,
            as_of_drop,
            ["cost_versions"],
        )
        if should_assign_costs:
            rows = facts.assign_point_in_time_costs(rows, None, as_of_drop)
        self._scratch = ScratchTables(tx.spark)
        self._screened = self._scratch.keep(rows)
        self._drops = sorted(facts.summarise_drops(self._screened).collect())

    def store(self, all_or_nothing: bool = False) -> list[DropLoadResult]:
        """Write the new fact rows, rejected rows and alerts, and return a result per drop.

        This releases the staged rows, so it can be called only once.
        """
        rejected_drops = {
            drop.drop_date for drop in self._drops if all_or_nothing and drop.violations
        }
        with self._scratch:
            if not self._drops:
                return []
            add_rows = partial(self._add_rows, rejected_drops)
            insert_counts, _ = run_in_parallel(
                self._tx.spark, add_rows, self._set_aside
            )
        results = [
            DropLoadResult(
                drop_date,
                candidates,
                violations,
                drop_date not in rejected_drops,
                *insert_counts.get(drop_date, (0, 0)),
            )
            for drop_date, candidates, violations in self._drops
        ]
        log.info(
            "%s: added %d rows (%d without a cost) from %d drops, refused %d drops",
            self._spec.table.name,
            sum(result.rows_added for result in results),
            sum(result.orphans_added for result in results),
            len(results),
            len(rejected_drops),
        )
        return results

    def _add_rows(
        self, rejected_drops: Collection[date]
    ) -> dict[date, tuple[int, int]]:
        """Append rows with new keys and return the inserted and orphan row counts per drop."""
        tx = self._tx
        spec = self._spec
        table = self._spec.table
        accepted_rows = self._screened.filter(~is_in_dates("drop_date", rejected_drops))
        if tx.loads(table):
            # Deduplication and the join against existing keys share a single shuffle by key.
            rows = facts.deduplicate_valid_rows(accepted_rows, spec)
            existing_rows = in_range_of(
                tx.read(table), accepted_rows.filter("reason IS NULL"), table.key[0]
            )
            rows = filter_new_rows(rows, never_broadcast(existing_rows), table.key)
        else:
            rows = facts.deduplicate_valid_rows(accepted_rows, spec, stored=True)
        if spec.costed and "cost_key" not in rows.columns:
            rows = facts.assign_point_in_time_costs(
                rows, self._cost_versions(), self._as_of_drop
            )
        orphan_count = count_if("is_orphan_cost") if spec.costed else lit(0)
        counts = (
            tx.append(table, rows).groupBy("drop_date").agg(count("*"), orphan_count)
        )
        return {
            drop_date: (total, orphans)
            for drop_date, total, orphans in counts.collect()
        }

    def _members(self, table: Table) -> DataFrame:
        members = self._tx.read(table)
        if self._known is None:
            return members
        max_known_key = (
            self._known.read(table).agg(F.max(table.surrogate)).first()[0] or 0
        )
        available_from = when(
            col(table.surrogate) > max_known_key, col("first_drop_date")
        )
        return members.withColumn(
            "first_drop_date", available_from.otherwise(date_literal(date.min))
        )

    def _cost_versions(self) -> DataFrame:
        table = tables.DIM_PRODUCT_COST
        versions = self._tx.read(table)
        if self._calendar:
            versions = costs.filter_costs_to_calendar(versions, self._calendar[0])
        if self._known is None:
            return versions
        merge_log = self._known.read(tables.MERGE_LOG).filter(
            col("dimension_table") == table.name
        )
        merged_dates = get_distinct_dates(merge_log)
        return versions.withColumns(
            {
                name: when(
                    is_in_dates(name, merged_dates), date_literal(date.min)
                ).otherwise(col(name))
                for name in ("opened_by_drop", "closed_by_drop")
            }
        )

    def _set_aside(self) -> None:
        """Quarantine rejected rows and raise an alert for each drop with rule violations."""
        spec, table = self._spec, self._spec.table
        rejected_rows = self._screened.filter("reason IS NOT NULL").drop(*table.parents)
        is_violation = col("reason") == RULE_BROKEN
        violated_rule = get_first_violated_rule(table.rules)
        steps = []
        if any(drop.violations for drop in self._drops):
            rejected_rows = materialise(rejected_rows)
            sample = struct(*spec.place, *table.key, violated_rule.alias("rule"))
            alert_type = alerts.make_rule_violation_alert_type(table)
            drop_alerts = alerts.build_alerts_per_drop(
                rejected_rows.filter(is_violation), alert_type, sample, spec.place
            )
            steps.append(partial(self._tx.add_absent, tables.ALERTS, drop_alerts))
        reason = when(is_violation, violated_rule).otherwise(col("reason"))
        steps.append(
            partial(
                quarantine,
                self._tx,
                spec.feed.name,
                rejected_rows,
                reason,
                spec.arrival,
            )
        )
        run_in_parallel(self._tx.spark, *steps)
