"""Streaming loads for uploads, facts, the cost history and the marts.

Each job takes raw streams in which drops arrive atomically and in date order. ``trigger_interval``
is passed to :func:`~tallyhouse.streaming.runner.run_stream`.
"""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators import facts
from tallyhouse.operators.facts import FactSpec
from tallyhouse.plans import histories, marts, staging
from tallyhouse.plans.loads import load_fact
from tallyhouse.runtime import run_in_parallel
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.feeds import Feed
from tallyhouse.sources import uploads
from tallyhouse.storage import Transaction, Warehouse
from tallyhouse.streaming.runner import run_stream, multiplex_feeds, extract_feed


def ingest_uploads(
    warehouse: Warehouse, folder: str, feed: Feed, trigger_interval: str | None = None
) -> None:
    """Parse each new upload in a folder and append its rows to the feed's staging table.

    Empty and hidden files do not trigger a micro-batch. They are quarantined before the stream
    starts and, if ``trigger_interval`` is set, with each micro-batch.
    """
    spark = warehouse.spark

    def quarantine_skipped_files(tx: Transaction) -> None:
        skipped_df = uploads.list_skipped_files(spark, folder, feed)
        if not skipped_df.isEmpty():
            staging.quarantine_uploads(tx, uploads.parse(skipped_df, feed), feed)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        staging.stage_uploads(tx, batch_df, feed, append=True)
        if trigger_interval:
            quarantine_skipped_files(tx)

    with warehouse.transaction() as tx:
        quarantine_skipped_files(tx)
    uploads_df = uploads.stream_folder(spark, folder, feed)
    run_stream(
        warehouse,
        tables.UPLOADED[feed].short_name,
        uploads_df,
        process_batch,
        trigger_interval,
    )


def stream_fact(
    warehouse: Warehouse,
    spec: FactSpec,
    raw_df: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Load a fact table using the stored dimensions. A redelivered drop adds no rows."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        load_fact(tx, spec, batch_df)

    run_stream(
        warehouse, spec.table.short_name, raw_df, process_batch, trigger_interval
    )


def stream_costs(
    warehouse: Warehouse, raw_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Merge cost lists as they arrive. Lists in the same micro-batch take effect in order."""
    run_stream(
        warehouse,
        tables.DIM_PRODUCT_COST.short_name,
        raw_df,
        histories.merge_costs,
        trigger_interval,
    )


def stream_margin(
    warehouse: Warehouse, raw_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Load sales and refresh the margin mart for the affected dates in the same commit."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        load_fact(tx, facts.SALES, batch_df)
        marts.update_margin(tx)

    run_stream(
        warehouse,
        tables.DAILY_MARGIN.short_name,
        raw_df,
        process_batch,
        trigger_interval,
    )


def stream_stock(
    warehouse: Warehouse,
    movements_df: DataFrame,
    snapshots_df: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Load both stock fact tables and update stock positions. Either feed may lag the other."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        specs = (facts.MOVEMENTS, facts.SNAPSHOTS)
        load_tasks = (
            partial(load_fact, tx, spec, extract_feed(batch_df, spec.feed))
            for spec in specs
        )
        run_in_parallel(tx.spark, *load_tasks)
        marts.update_positions(tx)

    multiplexed_df = multiplex_feeds(
        {feeds.MOVEMENTS: movements_df, feeds.SNAPSHOTS: snapshots_df}
    )
    run_stream(
        warehouse,
        tables.STOCK_POSITIONS.short_name,
        multiplexed_df,
        process_batch,
        trigger_interval,
    )
