import random
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import array, col, lit, octet_length

from tallyhouse.llm.arrays import SpanHasher
from tallyhouse.llm.crowds import split_skewed_buckets
from tallyhouse.llm.frames import stored
from tallyhouse.llm.linking import SimilarityLinker
from tallyhouse.llm.near_dedup import word_shingles
from tests.builders import rows
from tests.llm.corpus import (
    documents,
    generate_text,
    cluster_similar_sets,
    replace_words,
    windows,
)


def make_shingler(words):
    return partial(word_shingles, words=words, hasher=SpanHasher())


def make_nodes(spark, texts):
    return documents(spark, texts).select(col("doc_id").alias("node"), "text")


def test_splitting_skewed_bucket_preserves_all_similar_pairs(spark):
    rng = random.Random(4)
    common_words = [f"core{i}" for i in range(20)]
    word_sets = [
        {
            *common_words[: rng.randint(12, 20)],
            *(f"w{rng.randrange(90)}" for _ in range(n_extra)),
        }
        for n_extra in [0, 1, 2, 3, 4, 6] * 25
    ]
    nodes_df = make_nodes(spark, [" ".join(sorted(word_set)) for word_set in word_sets])
    members_df = nodes_df.select(
        lit(1).alias("bucket"), "node", col("node").alias("root")
    )

    result = split_skewed_buckets(
        members_df.union(members_df), nodes_df.union(nodes_df), make_shingler(1), 80
    )

    sub_buckets = [set() for _ in word_sets]
    for node, sub_bucket in rows(result, "node", "part"):
        sub_buckets[node].add(sub_bucket)
    margins = {
        (a, b): 100 * len(word_sets[a] & word_sets[b])
        - 80 * len(word_sets[a] | word_sets[b])
        for a, b in combinations(range(len(word_sets)), 2)
    }
    assert 0 in margins.values()
    assert all(
        sub_buckets[a] & sub_buckets[b]
        for (a, b), margin in margins.items()
        if margin >= 0
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark):
    passage = generate_text("passage", 90)
    texts = [f"{passage} {generate_text(seed, 40)}" for seed in range(600)]
    texts = [replace_words(text, (110,)) for text in texts[:20]] + texts
    single_bucket_cols = {
        "bytes": octet_length("text"),
        "buckets": array(lit(1).cast("long")),
    }
    row_counts = []

    def store_and_count(cells_df):
        cells_df = stored(cells_df)
        row_counts.append(cells_df.count())
        return cells_df

    linker = SimilarityLinker(make_shingler(5), 80, block_rows=4)
    roots_df = linker.roots(
        stored(make_nodes(spark, texts).withColumns(single_bucket_cols)),
        store_and_count,
    )

    clusters = cluster_similar_sets(
        {i: windows(text.split(), 5) for i, text in enumerate(texts)}, 80
    )
    assert rows(roots_df) == [pair for pair in clusters.items() if pair[0] != pair[1]]
    assert roots_df.count() == 20
    # Comparing all pairs of blocks would replicate each text to 155 cells.
    assert sum(row_counts) < 3 * len(texts)
