"""Streaming checks on the raw feeds: drop completeness and sales without a stock movement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators import feed_checks, matching
from tallyhouse.operators.rows import (
    filter_new_rows,
    in_range_of,
    never_broadcast,
    union_by_name,
)
from tallyhouse.runtime import materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.feeds import Feed
from tallyhouse.storage import Transaction, Warehouse
from tallyhouse.streaming.runner import run_stream, multiplex_feeds


def monitor_readiness(
    warehouse: Warehouse,
    raw_streams: Mapping[Feed, DataFrame],
    trigger_interval: str | None = None,
) -> None:
    """Track each drop's daily feeds, and release the drop exactly once when all four have arrived.

    The running counts are kept in Spark's state store, with one row per drop.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        table = tables.DROP_READINESS
        updates_df = materialise(batch_df)
        tx.replace(
            table,
            union_by_name(
                [filter_new_rows(tx.read(table), updates_df, table.key), updates_df]
            ),
        )
        tx.add_absent(tables.RELEASED_DROPS, updates_df.filter("is_ready"))

    readiness_df = feed_checks.readiness(feed_checks.rows_per_drop(raw_streams))
    run_stream(
        warehouse,
        tables.DROP_READINESS.short_name,
        readiness_df,
        process_batch,
        trigger_interval,
        output_mode="update",
    )


def monitor_unmatched_sales(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    movements_df: DataFrame,
    trigger_interval: str | None = None,
) -> None:
    """Maintain the table of sales that have no matching stock movement yet.

    Transaction ids seen in movements are stored too, because a movement may arrive any time before
    its sale, and a matched sale may be redelivered.
    """
    join_key = "transaction_id"

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        sales_df = batch_df.filter(col("feed") == feeds.TRANSACTIONS.name)
        movement_keys_df = (
            batch_df.filter(col("feed") == feeds.MOVEMENTS.name)
            .select(join_key)
            .distinct()
        )
        # Stored unmatched sales have no earlier movement, so only the batch's key range is needed.
        existing_keys_df = in_range_of(tx.read(tables.MOVED_SALES), batch_df, join_key)
        new_keys_df = filter_new_rows(
            movement_keys_df, never_broadcast(existing_keys_df), [join_key]
        )
        inserted_keys_df = tx.append(tables.MOVED_SALES, new_keys_df)
        unmatched_df = tx.read(tables.UNMATCHED_SALES)
        tx.replace(
            tables.UNMATCHED_SALES,
            matching.update_unmatched_sales(
                unmatched_df,
                sales_df,
                union_by_name([existing_keys_df, inserted_keys_df]),
            ),
        )

    multiplexed_df = multiplex_feeds(
        {
            feeds.TRANSACTIONS: transactions_df.select(join_key, "drop_date"),
            feeds.MOVEMENTS: matching.filter_sale_movements(movements_df).select(
                join_key
            ),
        }
    )
    run_stream(
        warehouse,
        tables.UNMATCHED_SALES.short_name,
        multiplexed_df,
        process_batch,
        trigger_interval,
    )
