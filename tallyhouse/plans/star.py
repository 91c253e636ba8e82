"""Read-only view of the star schema, backed by a published warehouse or derived from raw feeds."""

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import (
    cleaning,
    dimensions,
    facts,
    history,
    margin,
    reconciliation,
    run_log,
    scope,
)
from tallyhouse.operators.history import COST_HISTORY
from tallyhouse.operators.reconciliation import StockExtent
from tallyhouse.operators.rows import enable_skew_join, union_by_name
from tallyhouse.policy import DEFAULT_CALENDAR, DEFAULT_POLICY, Policy
from tallyhouse.runtime import materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.columns import create_empty_df
from tallyhouse.schema.tables import Table
from tallyhouse.sources.landed import LandedFeeds
from tallyhouse.storage import Warehouse


def _stored_or_derived(table: Table) -> Callable[[Callable], cached_property]:
    """Create a cached property that reads ``table`` from the warehouse, if any, or derives it."""

    def decorator(derive: Callable[["Star"], DataFrame]) -> cached_property:
        @wraps(derive)
        def wrapper(star: "Star") -> DataFrame:
            return star.stored.read(table) if star.stored else derive(star)

        return cached_property(wrapper)

    return decorator


class Star:
    """The star schema tables used by reports, whether or not the feeds have been loaded.

    Given a warehouse folder, the properties return stored tables from a single published snapshot.
    Given a folder of landed feeds, they return what a backfill would store, built by the same
    operators; Spark then computes only the tables and columns that a report uses. Derived surrogate
    keys are valid only within this instance.
    """

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        warehouse = Warehouse(spark, folder)
        self.stored = warehouse.snapshot() if warehouse.exists() else None
        self._spark = spark
        self._feeds = LandedFeeds(spark, folder)
        self._policy = policy
        self._calendar = policy.calendar or DEFAULT_CALENDAR

    @_stored_or_derived(tables.DIM_DATE)
    def days(self) -> DataFrame:
        """The date dimension."""
        return dimensions.build_date_dimension(self._spark, self._calendar)

    @_stored_or_derived(tables.DIM_PRODUCT)
    def products(self) -> DataFrame:
        """The product dimension."""
        latest_products = dimensions.get_latest_products(
            self._feeds.read(feeds.PRODUCTS)
        )
        return latest_products.withColumnRenamed("row_id", "product_key")

    @_stored_or_derived(tables.DIM_STORE)
    def stores(self) -> DataFrame:
        """The store dimension."""
        latest_stores = dimensions.get_latest_stores(self._feeds.read(feeds.STORES))
        return latest_stores.withColumnRenamed("row_id", "store_key")

    @_stored_or_derived(tables.DIM_PRODUCT_COST)
    def costs(self) -> DataFrame:
        """The cost dimension, including its placeholder member."""
        versions = history.build_versions(self._cost_merge, COST_HISTORY)
        return union_by_name(
            [versions, history.build_placeholder_member(self._spark, COST_HISTORY)]
        )

    @_stored_or_derived(tables.CHANGE_LOG)
    def change_log(self) -> DataFrame:
        """The change log for the SCD Type 2 dimensions."""
        return history.change_log(self._cost_merge, COST_HISTORY)

    @_stored_or_derived(tables.MERGE_LOG)
    def merge_log(self) -> DataFrame:
        """Change counts per source snapshot for the SCD Type 2 dimensions."""
        return history.count_merge_changes(
            self._cost_deliveries, self.change_log, COST_HISTORY
        )

    @_stored_or_derived(tables.FACT_SALES)
    def uncosted_sales(self) -> DataFrame:
        """The sales fact for callers that do not need costs. Avoids computing the cost history."""
        return self._fact(facts.SALES)

    @_stored_or_derived(tables.FACT_SALES)
    def sales(self) -> DataFrame:
        """The sales fact."""
        return facts.assign_point_in_time_costs(self.uncosted_sales, self.costs)

    @_stored_or_derived(tables.FACT_MOVEMENTS)
    def movements(self) -> DataFrame:
        """The stock movement fact."""
        return self._fact(facts.MOVEMENTS)

    @_stored_or_derived(tables.BRIDGE_SNAPSHOTS)
    def snapshots(self) -> DataFrame:
        """The stock snapshot bridge table."""
        return self._fact(facts.SNAPSHOTS)

    @_stored_or_derived(tables.DAILY_MARGIN)
    def daily_margin(self) -> DataFrame:
        """The daily margin mart."""
        labelled_sales = self._fact(facts.SALES, margin.LABEL_COLUMNS)
        # The mart has no cost keys, so versions can stay lazy and run in parallel with sales.
        versions = enable_skew_join(
            history.build_versions(self._cost_plan, COST_HISTORY)
        )
        return margin.daily_margin(
            facts.assign_point_in_time_costs(labelled_sales, versions)
        )

    @_stored_or_derived(tables.RECONCILIATION_SCOPE)
    def scope(self) -> DataFrame:
        """The reconciliation scope."""
        empty_scope = create_empty_df(self._spark, tables.RECONCILIATION_SCOPE.columns)
        latest_movements = materialise(scope.get_latest_movement_dates(self.movements))
        return scope.refresh(empty_scope, latest_movements, self._policy.scope_days)

    @_stored_or_derived(tables.STOCK_RECONCILIATION)
    def reconciliation(self) -> DataFrame:
        """The stock reconciliation mart."""
        activity = self._stock_activity
        extent = self.stock_extent
        if extent.period is None:
            return create_empty_df(self._spark, tables.STOCK_RECONCILIATION.columns)
        pairs = reconciliation.get_active_pairs(
            activity, extent.last_movement_date, self._policy.scope_days
        )
        return reconciliation.reconcile(
            activity, pairs, extent.period, self._policy.thresholds
        )

    @_stored_or_derived(tables.ALERTS)
    def alerts(self) -> DataFrame:
        """The data-quality alerts. For landed feeds, these are the branch alerts."""
        return self._feeds.read(feeds.BRANCH_ALERTS)

    @_stored_or_derived(tables.RUN_LOG)
    def run_log(self) -> DataFrame:
        """The task attempts. For landed feeds, these are the branch task attempts."""
        return run_log.accepted(self._feeds.read(feeds.BRANCH_RUNS))

    def screened(self, spec: facts.FactSpec, labels: Sequence[str] = ()) -> DataFrame:
        """Clean a fact's landed feed and validate it against the dimensions."""
        cleaned = spec.clean(self._feeds.read(spec.feed), spec.place)
        calendar = [self._calendar]
        return facts.resolve_dimension_keys(
            cleaned, spec, self.products, self.stores, calendar, labels=labels
        )

    @cached_property
    def stock_events(self) -> DataFrame:
        """Stock movements and snapshots combined into one DataFrame."""
        return reconciliation.stock_events(self.movements, self.snapshots)

    @cached_property
    def stock_extent(self) -> StockExtent:
        """The date bounds of the two stock facts."""
        return reconciliation.compute_extent(self._stock_activity)

    @cached_property
    def _stock_activity(self) -> DataFrame:
        events = self.stock_events
        return (
            events
            if self.stored
            else materialise(reconciliation.aggregate_daily_activity(events))
        )

    @cached_property
    def _cost_lists(self) -> DataFrame:
        return materialise(cleaning.clean_costs(self._feeds.read(feeds.COSTS)))

    @cached_property
    def _cost_deliveries(self) -> list[history.SourceSnapshot]:
        return history.plan_snapshots(self._cost_lists, COST_HISTORY)

    @cached_property
    def _cost_merge(self) -> DataFrame:
        return materialise(self._cost_plan)

    @cached_property
    def _cost_plan(self) -> DataFrame:
        return history.plan_merge(
            create_empty_df(self._spark, tables.DIM_PRODUCT_COST.columns),
            self._cost_lists,
            COST_HISTORY,
            merged=[snapshot for snapshot in self._cost_deliveries if snapshot.merged],
            highest_key=0,
            first_load=True,
        )

    def _fact(self, spec: facts.FactSpec, labels: Sequence[str] = ()) -> DataFrame:
        return facts.deduplicate_valid_rows(self.screened(spec, labels), spec)
