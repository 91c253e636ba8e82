import random
from collections import Counter

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, sort_array

from tallyhouse.llm.arrays import to_code_points, shingles
from tallyhouse.llm.banding import find_shared_buckets
from tallyhouse.llm.frames import stored, sample_training_documents
from tallyhouse.llm.ranges import Ranges
from tallyhouse.llm.union_find import find_connected_components
from tallyhouse.runtime import get_shared_folder
from tests.builders import rows
from tests.llm.corpus import smallest_reachable, table, windows


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(st.lists(st.text("ab\0é😀", max_size=9), min_size=1, max_size=6))
def test_shingle_hashes_match_iff_shingles_match(texts):
    hashed = [
        set(hashes) for hashes in shingles(to_code_points(pa.array(texts)), 3).each()
    ]
    unhashed = [windows(text, 3) for text in texts]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)),
        *((300, 300), (301, 302), (302, 301), (301, 302)),
    ]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})

    result = find_connected_components(
        table(spark, schema, edges, clashing=False), links_per_task
    )

    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert rows(result) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_finds_buckets_shared_by_multiple_handles_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    keys = np.random.default_rng(1).integers(-150, 150, (90, 3)) << 55
    keys[::3, 0] = 1

    def get_band_keys(batch):
        handles = np.unique(batch["handle"].to_numpy())
        return handles, keys[handles]

    handles_df = spark.range(120, numPartitions=3).select(
        (col("id") % 90).alias("handle")
    )
    result = find_shared_buckets(handles_df, get_band_keys, keys.size)

    bucket_sizes = Counter(key for row in keys.tolist() for key in set(row))
    expected = (
        [key for key in sorted(set(row)) if bucket_sizes[key] > 1]
        for row in keys.tolist()
    )
    assert rows(result, "handle", sort_array("buckets")) == [
        (handle, buckets) for handle, buckets in enumerate(expected) if buckets
    ]


def test_ranges_are_balanced_ordered_and_independent_of_partitioning(spark):
    keys_df = spark.range(4000).select((col("id") * col("id") - 99).alias("key"))
    ranges = Ranges.of(keys_df, "key", 5)

    range_ids = [range_id for _, range_id in rows(keys_df, "key", ranges.number("key"))]
    assert ranges == Ranges.of(keys_df.repartition(3), "key", 5)
    assert range_ids == sorted(range_ids) and set(range_ids) == set(range(5))
    assert max(Counter(range_ids).values()) < 1300


def test_training_sample_is_bounded_and_deterministic(spark):
    ids_df = spark.range(500).toDF("doc_id")
    sample = rows(sample_training_documents(ids_df, 1.0, 20), "doc_id")
    assert len(sample) == 20
    assert sample == rows(
        sample_training_documents(ids_df.repartition(3), 0.5, 20), "doc_id"
    )


def test_stored_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in stored(spark.range(3)).inputFiles())
