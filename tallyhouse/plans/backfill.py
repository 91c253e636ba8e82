"""Full warehouse backfill from all drops in a single batch."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import EmptyFeedError
from tallyhouse.functions.dates import date_literal
from tallyhouse.operators import facts
from tallyhouse.operators.facts import FactSpec
from tallyhouse.operators.history import COST_HISTORY
from tallyhouse.operators.rows import get_latest_date, union_by_name
from tallyhouse.plans import dimensions, histories, inspection, marts
from tallyhouse.plans.loads import DropLoadResult, FactLoader
from tallyhouse.runtime import run_in_parallel
from tallyhouse.schema import feeds
from tallyhouse.sources.landed import FeedSource, LandedFeeds
from tallyhouse.storage import Transaction, Warehouse

Result = TypeVar("Result")


def initialise(warehouse: Warehouse) -> None:
    """Seed a warehouse with the date dimension and placeholder cost, preserving existing data."""
    with warehouse.transaction() as tx:
        dimensions.load_calendar(tx)
        histories.initialise(tx, COST_HISTORY)


def backfill(warehouse: Warehouse, source: FeedSource) -> None:
    """Load every drop against the fully loaded dimensions and commit all tables atomically.

    Unlike the daily load, this rejects individual rows and never blocks a whole drop. Rerunning
    the backfill on the same feeds is a no-op.

    Raises:
        EmptyFeedError: If a required feed is empty.
        ConstraintError: If a loaded table violates a constraint.
    """
    for feed in feeds.REQUIRED:
        if source.read(feed).isEmpty():
            raise EmptyFeedError(f"there are no {feed.name} to load")

    with warehouse.transaction() as tx:
        load_facts(
            tx, source, {spec: source.read(spec.feed) for spec in facts.ALL_SPECS}
        )
        run_in_parallel(
            tx.spark,
            partial(marts.rebuild_margin, tx),
            partial(marts.refresh_reconciliation, tx),
        )
        inspection.validate(tx)


def load_facts(
    tx: Transaction,
    source: FeedSource,
    raw_by_spec: Mapping[FactSpec, DataFrame],
    all_or_nothing: bool = False,
) -> dict[FactSpec, list[DropLoadResult]]:
    """Update the required dimensions through the latest drop, then load the given fact tables.

    Args:
        tx: The open transaction.
        source: Source of the dimension feeds.
        raw_by_spec: Raw rows for each fact table to load.
        all_or_nothing: Reject a whole drop if any of its rows violates a rule.
    """

    def prepare_loaders() -> list[FactLoader]:
        _load_master_data(tx, source)
        factories = (
            partial(FactLoader, tx, *item, costs_pending=True)
            for item in raw_by_spec.items()
        )
        return run_in_parallel(tx.spark, *factories)

    steps = [prepare_loaders]
    if any(spec.costed for spec in raw_by_spec):
        steps.append(partial(histories.merge_costs, tx, source.read(feeds.COSTS)))
    loaders, *_ = run_in_parallel(tx.spark, *steps)
    results = run_in_parallel(
        tx.spark, *(partial(loader.store, all_or_nothing) for loader in loaders)
    )
    return dict(zip(raw_by_spec, results, strict=True))


def open_with_facts(
    spark: SparkSession, input_dir: str, warehouse: Warehouse | None, *specs: FactSpec
) -> Warehouse:
    """Return the warehouse to use for a job that reads stored facts.

    Uses ``warehouse`` if given, then ``input_dir`` if it is a warehouse, and otherwise a scratch
    warehouse. If ``input_dir`` contains feeds, any fact tables that have never been loaded are
    loaded from it first.
    """
    input_warehouse = Warehouse(spark, input_dir)
    if input_warehouse.exists():
        return warehouse or input_warehouse
    warehouse = warehouse or Warehouse.scratch(spark)
    source = LandedFeeds(spark, input_dir)
    with warehouse.transaction() as tx:
        if raw_by_spec := {
            spec: source.read(spec.feed) for spec in specs if not tx.loads(spec.table)
        }:
            load_facts(tx, source, raw_by_spec)
    return warehouse


def load_latest_drop(
    warehouse: Warehouse,
    input_dir: str,
    refresh_mart: Callable[[Transaction], Result],
    *specs: FactSpec,
) -> Result:
    """Load the latest drop in ``input_dir`` into the given fact tables, then refresh a mart.

    Fact tables that have never been loaded are first backfilled from the earlier drops, along with
    their mart. If ``input_dir`` is itself a warehouse, only the mart refresh runs.
    """
    source = LandedFeeds(warehouse.spark, input_dir)
    with warehouse.transaction() as tx:
        if not Warehouse(tx.spark, input_dir).exists():
            raw_by_spec = {spec: source.read(spec.feed) for spec in specs}
            latest_drop_date = get_latest_date(
                union_by_name(raw_by_spec.values()), "drop_date"
            )
            is_latest = col("drop_date") == date_literal(latest_drop_date)
            if unloaded_specs := [spec for spec in specs if not tx.loads(spec.table)]:
                load_facts(
                    tx,
                    source,
                    {
                        spec: raw_by_spec[spec].filter(~is_latest)
                        for spec in unloaded_specs
                    },
                )
                refresh_mart(tx)
            load_facts(
                tx,
                source,
                {spec: rows.filter(is_latest) for spec, rows in raw_by_spec.items()},
            )
        return refresh_mart(tx)


def load_dimensions(
    tx: Transaction, source: FeedSource, with_costs: bool = True
) -> None:
    """Update dimensions through the latest drop for streaming fact loads. Only sales need costs."""
    steps = [partial(_load_master_data, tx, source)]
    if with_costs:
        steps.append(partial(histories.merge_costs, tx, source.read(feeds.COSTS)))
    run_in_parallel(tx.spark, *steps)


def _load_master_data(tx: Transaction, source: FeedSource) -> None:
    run_in_parallel(
        tx.spark,
        partial(dimensions.upsert_products, tx, source.read(feeds.PRODUCTS)),
        partial(dimensions.upsert_stores, tx, source.read(feeds.STORES)),
        partial(dimensions.load_calendar, tx),
    )
