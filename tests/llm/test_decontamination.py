import random
import re

import pytest
from pyspark.sql.functions import col, count, count_if, xxhash64

from tallyhouse.llm.decontamination import (
    SpacedSeeds,
    find_overlaps,
    flag_contaminated,
    apply_bloom_filter,
)
from tests.builders import rows
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    replace_words,
    table,
)


def find_contamination_brute_force(texts, items):
    """Find overlaps by checking every window at every alignment of each text and benchmark item."""

    def tokenise(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    overlaps = set()
    for doc_id, words in enumerate(map(tokenise, texts)):
        for item_id, item in enumerate(map(tokenise, items)):
            width, max_errors = (13, 2) if len(item) >= 13 else (len(item), 0)
            for shift in range(-len(item), len(words)) if len(item) >= 7 else ():
                start = max(shift, 0)
                matches = [
                    a == b
                    for a, b in zip(words[start : start + 60], item[start - shift :])
                ]
                offsets = range(len(matches) - width + 1)
                if hits := [
                    i
                    for i in offsets
                    if sum(matches[i : i + width]) >= width - max_errors
                ]:
                    lo, hi = hits[0], hits[-1] + width
                    overlaps.add(
                        (doc_id, item_id, start + lo, start + hi, sum(matches[lo:hi]))
                    )
    return sorted(overlaps)


@pytest.mark.parametrize("broadcast_seeds", [0, 10_000])
def test_overlaps_match_brute_force(spark, broadcast_seeds):
    rng = random.Random(3)
    items = [
        generate_text(length, length, "fr") for length in (5, 7, 12, 13, 14, 30, 45)
    ]
    texts = [
        None,
        "",
        "…",
        generate_text("clean", 200, "fr"),
        f"{generate_text('long', 6000)} {items[5]}",
    ]
    for seed in range(120):
        item = rng.choice(items)
        length = len(item.split())
        mutated = replace_words(
            item, rng.sample(range(length), rng.randint(0, length // 4))
        )
        passage = " ".join(
            mutated.split()[rng.choice((0, 0, 3)) : length - rng.choice((0, 4))]
        )
        prefix, suffix = (
            generate_text(seed + offset, rng.choice((0, 9))) for offset in (0, 1000)
        )
        texts.append(
            f"{prefix} {passage.title().replace(' ', rng.choice((' ', ', ')))} {suffix}"
        )
    items += [None, ""]

    result = find_overlaps(
        documents(spark, texts),
        table(spark, BENCHMARK_SCHEMA, enumerate(items)),
        broadcast_seeds=broadcast_seeds,
    )

    expected = find_contamination_brute_force(texts, items)
    assert rows(result) == expected
    assert 30 < len(expected) < 100


def test_every_input_row_gets_a_contamination_flag(spark):
    with_id = generate_text("named", 20)
    null_id = generate_text("nameless", 15)
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(8, with_id), (8, with_id), (7, with_id), (None, null_id)],
    )
    records = [
        (1, replace_words(with_id, (3, 9))),
        *[(2, null_id)] * 2,
        (3, None),
        (None, with_id),
    ]

    assert rows(
        flag_contaminated(table(spark, DOCUMENT_SCHEMA, records), benchmark_df)
    ) == [
        (None, False, [], 0),
        (1, True, [7, 8], 18),
        *[(2, True, [], 15)] * 2,
        (3, False, [], 0),
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [generate_text(1, 20)]), ([generate_text(1, 20)], [])]
)
def test_empty_input_returns_no_overlaps(spark, texts, items):
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    assert find_overlaps(documents(spark, texts), benchmark_df).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(1_000_000).withColumn("seed", xxhash64("id"))
    build_df = spark.range(200_000).select(xxhash64("id").alias("seed"))

    counts = (
        apply_bloom_filter(probe_df, build_df)
        .agg(count_if(col("id") < 200_000), count("*"))
        .first()
    )

    assert counts[0] == 200_000 and counts[1] < 200_050


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        SpacedSeeds(masks=("#######",))
