"""Clean the four daily feeds. Each drop is cleaned independently.

Every feed goes through the same steps in order: normalise, deduplicate by key (keeping the first
row), remove incomplete rows, remove invalid rows. Deduplication precedes validation, so a bad first
row masks a valid later one in the same drop; corrections must arrive in a later drop.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, struct

from tallyhouse.functions.dates import month_start, parse_date
from tallyhouse.functions.numbers import REVENUE_TYPE, sum_where
from tallyhouse.functions.text import normalised_sku
from tallyhouse.operators.rows import (
    with_columns_no_pushdown,
    keep_first,
    keep_first_stored,
    union_by_name,
)
from tallyhouse.schema import feeds
from tallyhouse.schema.feeds import Feed

FILE_ORDER = ("row_id",)


@dataclass(frozen=True)
class CleaningSpec:
    """The cleaning rules for one feed.

    Attributes:
        required: Columns that must be non-null after normalisation.
        key: The deduplication key within a drop, if any.
        date_text: The string column to parse as a date, if any.
        invalid_when: SQL predicate matching rows to reject even though they are complete.
    """

    required: tuple[str, ...]
    key: str | None = None
    date_text: str | None = None
    invalid_when: str = "false"

    def normal_forms(self) -> dict[str, Column]:
        """Return the column expressions that normalise SKUs and parse date strings."""
        date_exprs = (
            {self.date_text: parse_date(col(self.date_text))} if self.date_text else {}
        )
        return {"sku": normalised_sku("sku"), **date_exprs}

    def is_complete(self) -> Column:
        """Return a predicate checking that a normalised row has no null required columns."""
        return expr(" AND ".join(f"{column} IS NOT NULL" for column in self.required))

    def complete_rows(
        self, raw: DataFrame, order: Sequence[str] = FILE_ORDER, stored: bool = False
    ) -> DataFrame:
        """Normalise, deduplicate and remove incomplete rows, without applying ``invalid_when``.

        Set ``stored`` if ``raw`` is materialised and cheap to rescan, to shuffle only duplicates.
        """
        normalised_cols = self.normal_forms()
        if not self.key:
            df = with_columns_no_pushdown(raw, normalised_cols)
        elif stored:
            dedup_key = (normalised_cols.get(self.key, self.key), "drop_date")
            df = with_columns_no_pushdown(
                keep_first_stored(raw, dedup_key, order), normalised_cols
            )
        else:
            df = keep_first(
                raw.withColumns(normalised_cols), (self.key, "drop_date"), order
            )
        return df.filter(self.is_complete())


CLEANING_SPECS = {
    feeds.TRANSACTIONS: CleaningSpec(
        required=("transaction_id", "transaction_date", "store_id", "sku"),
        key="transaction_id",
        date_text="transaction_date",
    ),
    feeds.MOVEMENTS: CleaningSpec(
        required=(
            "movement_id",
            "movement_date",
            "sku",
            "warehouse_id",
            "movement_type",
            "quantity",
        ),
        key="movement_id",
        date_text="movement_date",
    ),
    feeds.COSTS: CleaningSpec(
        required=("sku", "supplier_id", "unit_cost"),
        key="sku",
        invalid_when="unit_cost <= 0",
    ),
    feeds.SNAPSHOTS: CleaningSpec(
        required=("snapshot_date", "sku", "warehouse_id", "reported_qty"),
        date_text="snapshot_date",
    ),
}


def clean_transactions(
    raw: DataFrame, order: Sequence[str] = FILE_ORDER, stored: bool = False
) -> DataFrame:
    """Clean sales, recompute the point-of-sale (POS) total and flag returns.

    Args:
        raw: Rows of the transactions feed.
        order: The columns that define row order within a drop.
        stored: See :meth:`CleaningSpec.complete_rows`.
    """
    sales = CLEANING_SPECS[feeds.TRANSACTIONS].complete_rows(raw, order, stored)
    return sales.withColumns(
        {
            "total_amount": expr("CAST(quantity * unit_price AS decimal(20,2))"),
            "is_return": expr("coalesce(quantity < 0, false)"),
        }
    )


def compare_pos_totals(raw: DataFrame) -> DataFrame:
    """Summarise discrepancies between POS totals and recomputed totals by store and month."""
    difference = expr("total_amount - quantity * unit_price")
    return (
        CLEANING_SPECS[feeds.TRANSACTIONS]
        .complete_rows(raw)
        .groupBy("store_id", month_start("transaction_date"))
        .agg(
            count(difference).alias("rows_checked"),
            count_if(difference != 0).alias("wrong_totals"),
            sum_where(difference > 0, difference)
            .cast(REVENUE_TYPE)
            .alias("overstated"),
            sum_where(difference < 0, -difference)
            .cast(REVENUE_TYPE)
            .alias("understated"),
        )
    )


def clean_movements(
    raw: DataFrame, order: Sequence[str] = FILE_ORDER, stored: bool = False
) -> DataFrame:
    """Clean stock movements. Sign errors are kept so that the load can reject them explicitly."""
    return CLEANING_SPECS[feeds.MOVEMENTS].complete_rows(raw, order, stored)


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Clean stock snapshots, keeping duplicates and zero or negative quantities."""
    return CLEANING_SPECS[feeds.SNAPSHOTS].complete_rows(raw)


def get_complete_costs(raw: DataFrame) -> DataFrame:
    """Deduplicate each cost list by SKU and keep complete rows, including non-positive costs."""
    return CLEANING_SPECS[feeds.COSTS].complete_rows(raw)


def split_costs(complete_costs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete cost rows into valid (positive cost) and invalid rows."""
    is_invalid = expr(CLEANING_SPECS[feeds.COSTS].invalid_when)
    return complete_costs.filter(~is_invalid), complete_costs.filter(is_invalid)


def clean_costs(raw: DataFrame) -> DataFrame:
    """Deduplicate each cost list by SKU and keep complete rows with a positive cost."""
    valid_costs, _ = split_costs(get_complete_costs(raw))
    return valid_costs


def count_removed_rows_by_step(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows removed by each cleaning step, per feed and drop."""
    key_outcomes = union_by_name(
        _summarise_key_outcomes(raw, CLEANING_SPECS[feed]).withColumn(
            "feed", lit(feed.name)
        )
        for feed, raw in raw_feeds.items()
    )
    return key_outcomes.groupBy("feed", "drop_date").agg(
        F.sum("copies").alias("rows_in"),
        F.sum(col("copies") - 1).alias("duplicates"),
        expr("count_if(NOT complete)").alias("incomplete"),
        expr("count_if(complete AND invalid)").alias("bad_costs"),
        expr("count_if(complete AND NOT invalid)").alias("rows_out"),
    )


def _summarise_key_outcomes(raw: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Return the row count and the first row's validation flags for each key and drop."""
    normalised_df = raw.withColumns(spec.normal_forms())
    validation_flags = struct(
        spec.is_complete().alias("complete"), expr(spec.invalid_when).alias("invalid")
    )
    if spec.key:
        key_outcomes = normalised_df.groupBy(spec.key, "drop_date").agg(
            count("*").alias("copies"),
            min_by(validation_flags, "row_id").alias("state"),
        )
    else:
        key_outcomes = normalised_df.select(
            "drop_date", lit(1).alias("copies"), validation_flags.alias("state")
        )
    return key_outcomes.select("drop_date", "copies", "state.*")
