"""Builders for small synthetic corpora, and brute-force reference implementations."""

import random
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "at bucket cell count cuts digest handle host ids item kept lines node path root row score seed"
    " shape shard template tokens"
).split()

# Syllables for four synthetic languages, two per language family.
SYLLABLES = {
    "en": "th er an ing sh wh st nd ea ly".split(),
    "de": "th er an ung sch ach st nd ü keit".split(),
    "fr": "que la os ment eau é oi ç re ta".split(),
    "es": "que la os ción ado ñ ue ll re ta".split(),
}


def table(spark, schema, records, clashing=True):
    """Build a DataFrame from tuples, by default adding columns to test for name collisions."""
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        data = data.append_column(name, pa.array(["extra"] * len(data), pa.string()))
    return spark.createDataFrame(data).coalesce(3)


def documents(spark, texts):
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def generate_text(seed, words, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text, positions):
    """Replace the words at the given positions with out-of-vocabulary tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{position}y{sum(positions)}"
    return " ".join(words)


def windows(sequence, width):
    """Return the distinct shingles of length ``width``.

    A shorter sequence is treated as a single shingle, and an empty sequence has none.
    """
    starts = range(max(len(sequence) - width + 1, 1) if sequence else 0)
    return {tuple(sequence[start : start + width]) for start in starts}


def smallest_reachable(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_similar_sets(sets, percent):
    """Cluster sets by all-pairs Jaccard similarity and map each key to its cluster's minimum."""
    edges = (
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(sets.items(), 2)
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    )
    return smallest_reachable(sets, edges)
