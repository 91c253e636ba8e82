"""Tests for the query plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse import Star, replay_quarantine
from tallyhouse.operators import cleaning, constraints, costs, facts
from tallyhouse.operators.rows import (
    in_range_of,
    keep_first_stored,
    never_broadcast,
    top_rows,
)
from tallyhouse.plans.dimensions import upsert_products
from tallyhouse.plans.loads import load_fact
from tallyhouse.plans.staging import stage_uploads
from tallyhouse.policy import DEFAULT_CALENDAR
from tallyhouse.queries.cleaning import load_reject_report
from tallyhouse.queries.margin import category_margin_leaderboard
from tallyhouse.queries.quality import source_consistency_check
from tallyhouse.queries.reconciliation import reconciliation_daily_summary
from tallyhouse.queries.stock import stock_on_hand
from tallyhouse.schema import feeds, tables
from tests.builders import (
    cost,
    day,
    make_df,
    write_feeds,
    product,
    rows,
    make_sale,
    site,
)

ROW_COUNT = 6000
SKUS = [f"K{i}" for i in range(200)]


@pytest.fixture
def like_a_cluster(settings):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE size thresholds."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


def write_skewed_feed(
    spark, folder, feed_name, make_record, make_hot_record, **other_feeds
):
    """Write a feed as eight files, with every third record built by ``make_hot_record``."""
    write_feeds(spark, folder, **other_feeds)
    for file_index in range(8):
        records = [
            (make_record if i % 3 else make_hot_record)(i)
            for i in range(file_index, ROW_COUNT, 8)
        ]
        source = write_feeds(spark, folder, **{feed_name: records})
    return source


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_product_and_cost_joins_split_skewed_sku_partition(
    spark, tmp_path, like_a_cluster, final_plan
):
    source = write_skewed_feed(
        spark,
        tmp_path,
        "transactions",
        lambda i: make_sale(f"T{i}", sku=SKUS[i % 200], quantity=i + 1),
        lambda i: make_sale(f"T{i}", sku=SKUS[0], quantity=i + 1),
        products=map(product, SKUS),
        costs=(cost(sku, 1) for sku in SKUS),
        stores=[site("S1")],
    )
    star = Star(spark, source.folder)

    for joined_df, key_column in (
        (star.screened(facts.SALES), "product_key"),
        (star.sales, "cost_key"),
    ):
        # Spark measures skew in compressed bytes, so the rows must keep their distinct ids.
        sales = joined_df.select(
            spark_partition_id(), "transaction_id", key_column
        ).collect()
        assert len(sales) == ROW_COUNT
        assert (
            max(Counter(partition_id for partition_id, _, _ in sales).values())
            < ROW_COUNT / 6
        )

    plan_lines = final_plan(
        category_margin_leaderboard(spark, source.folder)
    ).splitlines()
    (cost_join,) = (
        line for line in plan_lines if "Join" in line and "effective_to" in line
    )
    assert "skew=true" in cost_join

    cleaned_df = cleaning.clean_transactions(source.read(feeds.TRANSACTIONS))
    dimensions = (
        costs.with_cost_versions(star.products, star.costs),
        star.stores,
        [DEFAULT_CALENDAR],
    )
    resolved_df = facts.resolve_dimension_keys(
        cleaned_df, facts.SALES, *dimensions, labels=["cost_versions"]
    )
    plan_lines = final_plan(
        facts.assign_point_in_time_costs(resolved_df, None)
    ).splitlines()
    assert not any("Join" in line and "effective_to" in line for line in plan_lines)
    assert any(
        re.search(r"Join\(skew=true\) \[sku#\d+\], \[_member", line)
        for line in plan_lines
    )


def test_history_validation_splits_skewed_partition(
    spark, tmp_path, like_a_cluster, final_plan
):
    def make_version(sku, cost_key):
        validity = {
            "effective_from": day(1),
            "effective_to": day(2 + cost_key),
            "is_current": False,
        }
        return cost(sku, 1, cost_key=cost_key, **validity)

    source = write_skewed_feed(
        spark,
        tmp_path,
        "legacy_costs",
        lambda i: make_version(f"K{i}", i),
        lambda i: make_version("HOT", i),
    )
    violations_df = constraints.find_history_violations(
        source.read(feeds.LEGACY_COSTS), "sku"
    )

    assert "skew=true" in final_plan(violations_df)


def test_date_densification_avoids_calendar_join_and_python_udfs(
    spark, data_dir, final_plan
):
    plan = final_plan(reconciliation_daily_summary(spark, str(data_dir / "sf0.001")))
    assert "Generate explode(sequence" in plan
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_report_prunes_unused_columns(spark, data_dir, settings, final_plan):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(stock_on_hand(spark, str(data_dir / "sf0.001")))
    read_schemas = " ".join(re.findall(r"ReadSchema: \S+", plan))
    assert (
        "quantity" in read_schemas
        and "notes" not in read_schemas
        and "reference_id" not in read_schemas
    )


def test_raw_feed_checks_scan_each_feed_once(spark, data_dir, settings, final_plan):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    folder = str(data_dir / "sf0.001")

    consistency_plan = final_plan(source_consistency_check(spark, folder))
    rejects_plan = final_plan(load_reject_report(spark, folder))

    assert [
        consistency_plan.count(f"{feed.table}.parquet") for feed in feeds.DAILY
    ] == [1] * 4
    assert (
        "FileScan" not in rejects_plan
        and len(re.findall(r"\bExchange ", rejects_plan)) <= 9
    )


@pytest.mark.parametrize(("hashes", "joined"), [(2, 1), (1, 50)])
def test_replay_shuffles_only_stored_keys_matching_quarantined_rows(
    spark, stocked, monkeypatch, hashes, joined
):
    sales = [make_sale(f"T{i:02}") for i in range(0, 100, 2)]
    quarantined_sales = [make_sale("T00", 2, sku="NEW"), make_sale("T99", 2, sku="NEW")]
    with stocked.transaction() as tx:
        load_fact(
            tx,
            facts.SALES,
            make_df(spark, feeds.TRANSACTIONS, sales + quarantined_sales),
        )
        upsert_products(tx, make_df(spark, feeds.PRODUCTS, [product("NEW", 3)]))
    row_counts = []

    def spy_never_broadcast(stored_df):
        row_counts.append(stored_df.count())
        return never_broadcast(stored_df)

    monkeypatch.setattr(
        "tallyhouse.operators.rows.BROADCAST_HASHES", hashes, raising=False
    )
    # Bypass key range pruning, which skips nothing when many quarantined rows span the whole history.
    monkeypatch.setattr(
        "tallyhouse.plans.replay.in_range_of", lambda stored_df, *_: stored_df
    )
    monkeypatch.setattr("tallyhouse.plans.replay.never_broadcast", spy_never_broadcast)

    assert rows(replay_quarantine(stocked), "outcome") == ["already_loaded", "loaded"]
    assert stocked.read(tables.FACT_SALES).count() == 51
    assert sum(row_counts) == joined


@pytest.mark.parametrize("prefixes", ["", "c", "ace", "bcdeg\u00e9"])
def test_key_ranges_include_bounds_and_exclude_gaps(spark, prefixes):
    def make_keys_df(letters, digits):
        records = ({"key": letter + digit} for letter in letters for digit in digits)
        return make_df(spark, {"key": "string"}, records)

    stored_df = make_keys_df("abcdefg\u00e9", "0123456")
    batch_df = make_keys_df(prefixes, "1235")

    in_range_df = in_range_of(stored_df, batch_df, "key", ranges=len(prefixes) + 1)

    assert rows(in_range_df) == rows(make_keys_df(prefixes, "12345"))


@pytest.mark.parametrize(("hashes", "ranked"), [(1, [2, 2]), (0, [52, 51])])
def test_load_sorts_and_shuffles_only_rows_with_duplicate_ids(
    spark, stocked, monkeypatch, hashes, ranked
):
    originals = [make_sale(f"T{i}") for i in range(50)]
    duplicates = [make_sale("T1", quantity=2), make_sale("T2", 2, quantity=3)]
    row_counts = []

    def spy_top_rows(candidates_df, key, *args):
        if "transaction_id" in key:
            row_counts.append(candidates_df.count())
        return top_rows(candidates_df, key, *args)

    monkeypatch.setattr(
        "tallyhouse.operators.rows.BROADCAST_HASHES", hashes, raising=False
    )
    monkeypatch.setattr("tallyhouse.operators.rows.top_rows", spy_top_rows)
    with stocked.transaction() as tx:
        load_fact(
            tx, facts.SALES, make_df(spark, feeds.TRANSACTIONS, duplicates + originals)
        )

    assert rows(tx.read(tables.FACT_SALES), "quantity") == [1] * 50
    assert len(set(rows(tx.read(tables.FACT_SALES), "sale_key"))) == 50
    assert row_counts == ranked


def test_stored_cost_list_cleaning_matches_default_cleaning(spark):
    sku_variants = ["A", " a", "a\u3000", "B", None, None, " ", "~c", "~C\t", "D"]
    records = [
        cost(sku, unit_cost, drop)
        for drop in (1, 2)
        for unit_cost, sku in enumerate(sku_variants)
    ]
    raw_df = make_df(spark, feeds.COSTS, reversed(records))

    cleaned_df = cleaning.CLEANING_SPECS[feeds.COSTS].complete_rows(raw_df, stored=True)

    assert rows(cleaned_df) == rows(cleaning.get_complete_costs(raw_df))
    assert set(rows(cleaned_df, "sku", "unit_cost")) == {
        ("A", 0),
        ("B", 3),
        ("~C", 7),
        ("D", 9),
    }


def test_deduplication_handles_hash_collisions(spark):
    # Spark's hash functions skip nulls, so the first two keys collide.
    keys = [
        ("x", None),
        (None, "x"),
        ("x", None),
        (None, None),
        (None, None),
        ("y", "y"),
    ]
    records = (
        {"a": a, "b": b, "place": position} for position, (a, b) in enumerate(keys)
    )
    df = make_df(spark, {"a": "string", "b": "string", "place": "int"}, records)

    assert rows(keep_first_stored(df, ["a", "b"], ["place"]), "place") == [0, 1, 3, 5]
