"""Staging of raw rows and uploads, and the quality gate each drop must pass before loading."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from tallyhouse.errors import EmptyFeedError
from tallyhouse.operators import alerts, feed_checks
from tallyhouse.plans.audit import LANDED_ROW_KEY, quarantine
from tallyhouse.runtime import run_in_parallel, materialise
from tallyhouse.schema import feeds, tables
from tallyhouse.schema.feeds import Feed
from tallyhouse.sources import uploads
from tallyhouse.sources.extracts import FILE_NAMES, ExtractFiles
from tallyhouse.storage import Transaction


def reload_staging(
    tx: Transaction, raw_feeds: Mapping[Feed, DataFrame]
) -> dict[Feed, DataFrame]:
    """Overwrite each feed's staging table with its raw rows, and return the staged DataFrames."""
    writes = (
        partial(tx.replace, tables.STAGING[feed], df) for feed, df in raw_feeds.items()
    )
    return dict(zip(raw_feeds, run_in_parallel(tx.spark, *writes), strict=True))


def check_drops(
    tx: Transaction, raw_feeds: Mapping[Feed, DataFrame], enforce: bool = False
) -> DataFrame:
    """Run the quality gate on each drop, and raise orphan SKU alerts for those that pass.

    Args:
        tx: The open transaction.
        raw_feeds: The four daily feeds.
        enforce: Raise ``EmptyFeedError`` if any drop fails.

    Returns:
        One row per drop, as returned by :func:`~tallyhouse.operators.feed_checks.quality_gate`.
    """
    orphans = materialise(
        feed_checks.orphan_skus(raw_feeds[feeds.TRANSACTIONS], raw_feeds[feeds.COSTS])
    )
    gate_results = materialise(
        feed_checks.quality_gate(feed_checks.rows_per_drop(raw_feeds), orphans)
    )
    if enforce and (
        failed_drop := gate_results.filter("NOT passed").orderBy("drop_date").first()
    ):
        raise EmptyFeedError(
            f"the drop of {failed_drop.drop_date} has no {failed_drop.first_empty}"
        )
    raise_orphan_sku_alerts(tx, orphans, gate_results.filter("passed"))
    return gate_results


def raise_orphan_sku_alerts(
    tx: Transaction, orphans: DataFrame, drops: DataFrame
) -> None:
    """Raise one warning for each drop in ``drops`` that has orphan SKUs."""
    orphan_alerts = alerts.build_alerts_per_drop(
        orphans, alerts.ORPHAN_SKUS, col("sku"), order=["sku"]
    )
    tx.add_absent(tables.ALERTS, orphan_alerts.join(drops, "drop_date", "left_semi"))


def quarantine_malformed(tx: Transaction, files: ExtractFiles) -> None:
    """Quarantine malformed extract records, and raise an alert per drop and extract."""
    targets = {
        **tables.STAGING,
        feeds.PRODUCTS: tables.DIM_PRODUCT,
        feeds.STORES: tables.DIM_STORE,
    }

    def quarantine_feed_records(feed: Feed) -> None:
        parsed = files.parse(feed).select(*LANDED_ROW_KEY, "problem", "text")
        malformed = materialise(parsed.filter("problem IS NOT NULL"))
        if not malformed.isEmpty():
            quarantine(tx, FILE_NAMES[feed], malformed, col("problem"))
            alert_type = alerts.malformed_records(targets[feed])
            sample = struct("row_id", "problem")
            tx.add_absent(
                tables.ALERTS,
                alerts.build_alerts_per_drop(malformed, alert_type, sample, ["row_id"]),
            )

    run_in_parallel(
        tx.spark, *(partial(quarantine_feed_records, feed) for feed in targets)
    )


def stage_uploads(
    tx: Transaction, files: DataFrame, feed: Feed, append: bool = False
) -> DataFrame:
    """Parse and stage a feed's uploads, quarantining malformed lines and rejected files.

    Args:
        tx: The open transaction.
        files: Uploaded files, as described in :mod:`tallyhouse.sources.uploads`.
        feed: The feed whose uploads are read.
        append: Append to the staging table instead of overwriting it.

    Returns:
        The rows staged from these files.
    """
    # Parse once for both tables. Only the quarantine table needs the raw line text.
    rejected_text = when(isnotnull("problem"), col("text"))
    parsed = materialise(uploads.parse(files, feed).withColumn("text", rejected_text))
    write = tx.append if append else tx.replace
    staged, _ = run_in_parallel(
        tx.spark,
        partial(write, tables.UPLOADED[feed], parsed.filter("problem IS NULL")),
        partial(quarantine_uploads, tx, parsed, feed),
    )
    return staged


def quarantine_uploads(tx: Transaction, parsed: DataFrame, feed: Feed) -> None:
    """Quarantine malformed lines and rejected files from parsed uploads."""
    key_columns = tables.UPLOADED[feed].key
    rejected = parsed.filter("problem IS NOT NULL")
    quarantine_rows = rejected.select(
        *key_columns, "drop_date", "file_name", "problem", "text"
    )
    quarantine(tx, feed.name, quarantine_rows, col("problem"), key_columns)
