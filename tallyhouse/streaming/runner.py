"""Run streaming queries that write to the warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.rows import union_by_name
from tallyhouse.schema.feeds import Feed
from tallyhouse.storage import Transaction, Warehouse


def run_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process each micro-batch in its own transaction until the query terminates.

    Spark replays a batch if it stops after processing it but before checkpointing it. The batch id
    is committed together with the tables, so replays are detected and skipped.

    Args:
        warehouse: Warehouse that stores the tables and the stream's checkpoint.
        checkpoint_name: Name of the checkpoint. A later call with the same name resumes from it.
        stream_df: The streaming input.
        process_batch: Function that processes one micro-batch.
        trigger_interval: An interval such as ``"1 minute"`` to keep the query running. By default
            the job processes the available data and then returns.
        output_mode: Spark output mode, for streaming aggregations.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        # Losing the checkpoint resets batch ids but also changes the query id, so key on that too.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marker_key = f"last batch of {checkpoint_name} {query_id}"
        with warehouse.transaction() as tx:
            if batch_id > tx.marks.get(marker_key, -1):
                process_batch(tx, batch_df)
                tx.marks[marker_key] = batch_id
            else:
                # A streaming aggregation commits its state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", (warehouse.root / "_streams" / checkpoint_name).uri
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def multiplex_feeds(streams: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union several feeds into one stream, tagged by feed, so a single writer can handle them."""
    return union_by_name(
        df.withColumn("feed", lit(feed.name)) for feed, df in streams.items()
    )


def extract_feed(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a micro-batch of a :func:`multiplex_feeds` stream."""
    return batch_df.filter(col("feed") == feed.name).select(*feed.columns)
