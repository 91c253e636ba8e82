import random
import re

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tallyhouse.llm.near_dedup import estimate_jaccard, find_near_duplicates, sketch
from tests.builders import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    cluster_similar_sets,
    replace_words,
    table,
    windows,
)


def deduplicate_brute_force(texts, percent):
    words = (
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    )
    shingle_sets = {
        doc_id: windows(doc_words, 5) for doc_id, doc_words in enumerate(words)
    }
    clusters = cluster_similar_sets(shingle_sets, percent)
    return [
        (i, len(shingle_sets[i]), clusters[i], clusters[i] == i) for i in shingle_sets
    ]


def build_sketches(sets):
    return sketch(
        RaggedArray(np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]))
    )


@pytest.mark.parametrize(("percent", "block_rows"), [(85, 3), (80, 256)])
def test_clusters_match_brute_force(spark, percent, block_rows):
    rng = random.Random(1)
    long_text = generate_text("long", 40_000)
    source_words = generate_text("drifting", 400).split()
    texts = [
        *(generate_text(seed, 30) for seed in range(30)),
        # Variants straddle the threshold, so comparing to a pivot cannot resolve their buckets.
        *(
            replace_words(
                generate_text(seed, 140), rng.sample(range(140), rng.randint(1, 3))
            )
            for seed in "abc"
            for _ in range(30)
        ),
        *(" ".join(source_words[start : start + 100]) for start in range(0, 300, 7)),
        *(long_text, long_text + " end", long_text[: len(long_text) // 2]),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            " \t\n",
            "one two",
            "ONE\ttwo ",
            "one two three",
            "É",
            "é",
        ),
        "one\u00a0two",
    ]
    rng.shuffle(texts)

    result = find_near_duplicates(
        documents(spark, texts), percent=percent, block_rows=block_rows
    )

    assert rows(result) == deduplicate_brute_force(texts, percent)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    records = [
        *((1, make_text("a", 24)), (2, make_text("a", 21))),
        *((3, make_text("b", 23)), (4, make_text("b", 20))),
        *((5, "same"), (5, "same"), (6, "same"), (None, "same")),
    ]
    assert rows(
        find_near_duplicates(table(spark, DOCUMENT_SCHEMA, records), percent=85)
    ) == [
        (None, 1, None, True),
        *((1, 20, 1, True), (2, 17, 1, False), (3, 19, 3, True), (4, 16, 4, True)),
        *((5, 1, 5, True), (5, 1, 5, True), (6, 1, 5, False)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 0b0001_1010101010_1 << 49
    (registers,) = build_sketches([np.array([min_hash, min_hash << 1], np.uint64)])
    assert registers[0] == (3 + 1) << 10 | 0b1010101010
    assert not registers[1:].any()


def test_jaccard_estimates_are_accurate_and_corrected_for_collisions():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, (200, 5000), np.uint64)
    registers = build_sketches(
        [*hashes, np.concatenate([hashes[0, :4000], hashes[1, :1000]])]
    )

    estimate, _ = estimate_jaccard(registers, np.full(201, 5000))

    disjoint_pairs = np.triu_indices(200, 1)
    uncorrected = (registers[disjoint_pairs[0]] == registers[disjoint_pairs[1]]).mean()
    assert estimate[0, 200] == pytest.approx(4000 / 6000, abs=0.08)
    assert abs(estimate[disjoint_pairs].mean()) < uncorrected / 5
