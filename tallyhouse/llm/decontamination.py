"""Detect benchmark contamination in training documents using spaced seeds in pure Spark SQL.

A seed is the hash of the tokens that a mask selects from a span of text; positions that the mask
ignores may differ. Seeds are generated at every position on both sides and used as the join key.
Each hit gives a candidate alignment of an item with a document, which is verified token by token.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.frames import stored
from tallyhouse.operators.rows import with_columns_no_pushdown, never_broadcast

# Maximum benchmark seeds to broadcast (about 200 MB in memory). Larger sets use a shuffle join.
MAX_BROADCAST_SEEDS = 4_000_000

# The pre-shuffle Bloom filter has 2^22 64-bit words, regardless of benchmark size.
_BLOOM_WORD_BITS = 22
_BLOOM_NUM_HASHES = 4


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for matching ``window`` consecutive tokens with up to ``substitutions`` mismatches.

    In a mask, ``#`` is a token that must match and ``-`` is a wildcard. Masks are rejected unless
    they are lossless: wherever the substitutions fall in a window, some mask must avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.steps
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask finds a window with substitutions at {mismatches}"
                )

    @property
    def steps(self) -> list[list[int]]:
        """The offsets of the tokens that must match, for each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


def flag_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Flag documents that overlap the benchmark, passing ``options`` to ``find_overlaps``.

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids`` and the ``matched_tokens`` of the
    best overlap for each input row. Rows with a null ID cannot be traced and are reported as clean.
    """
    overlaps_df = (
        find_overlaps(documents_df, benchmark_df, **options)
        .groupBy("doc_id")
        .agg(
            collect_set("item_id").alias("items"),
            F.max("matched_tokens").alias("matched"),
        )
    )
    return (
        documents_df.select("doc_id")
        .join(overlaps_df, "doc_id", "left")
        .select(
            "doc_id",
            col("matched").isNotNull().alias("contaminated"),
            coalesce(sort_array("items"), array()).alias("item_ids"),
            coalesce("matched", lit(0)).alias("matched_tokens"),
        )
    )


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find where documents (``doc_id``, ``text``) overlap benchmark items (``item_id``, ``text``).

    Tokens are lowercased runs of letters and digits. Every overlap as defined by ``seeds`` is
    found. Items shorter than the window must match exactly and in full. Items shorter than every
    mask (7 tokens by default) are ignored, since such phrases are too common. Returns one row per
    item-document alignment: ``doc_id``, ``item_id``, the document span covered by matching windows
    (zero-based ``first_token``, exclusive ``end_token``), and the ``matched_tokens`` in that span.

    Null or empty texts and documents with a null ID never match. Items with a null ID are matched
    normally. Duplicate rows are reported once. Texts are never truncated, extra columns are
    ignored, and the result is empty if either input is empty.
    """
    tokenized_df = benchmark_df.select(
        "item_id", _tokenize().alias("tokens")
    ).distinct()
    items_df = stored(tokenized_df.withColumn("item", monotonically_increasing_id()))
    item_seeds_df = _generate_seeds(items_df, "item", seeds).withColumnRenamed(
        "at", "item_at"
    )
    estimated_seed_count = items_df.agg(
        coalesce(F.sum(size("tokens")), lit(0))
    ).first()[0] * len(seeds.masks)

    texts_df = documents_df.select("doc_id", "text")
    doc_seeds_df = _generate_seeds(
        texts_df.withColumn("tokens", _tokenize()), "doc_id", seeds
    )
    if estimated_seed_count <= broadcast_seeds:
        hits_df = doc_seeds_df.join(broadcast(item_seeds_df), "seed")
    else:
        hits_df = apply_bloom_filter(doc_seeds_df, item_seeds_df).join(
            never_broadcast(item_seeds_df), "seed"
        )
    shift = (col("at") - col("item_at")).alias("shift")
    alignments_df = stored(hits_df.select("doc_id", "item", shift).distinct())

    # Re-tokenize only documents with a hit, once each, and pass only the aligned span downstream.
    candidates_df = texts_df.join(alignments_df, "doc_id", "left_semi")
    sized_alignments_df = alignments_df.join(
        items_df.select("item", size("tokens").alias("length")), "item"
    )
    start = greatest("shift", lit(0))
    span = F.slice("tokens", start + 1, col("shift") + col("length") - start)
    spans_df = (
        with_columns_no_pushdown(candidates_df, {"tokens": _tokenize()})
        .join(sized_alignments_df, "doc_id")
        .select("doc_id", "item", "shift", start.alias("start"), span.alias("stretch"))
    )
    return _verify_overlaps(spans_df.join(items_df, "item"), seeds).distinct()


def apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep ``probe_df`` rows whose ``seed`` is in ``build_df``, plus a few false positives.

    Corpus seeds are many times larger than the text and rarely match, so they are filtered without
    being shuffled. The Bloom filter is a table of at most 2^22 words, which can always be
    broadcast. A seed's high bits select the word, and its low bits the bit positions within it.
    """
    word_index = shiftrightunsigned("seed", 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        f"int(shiftright(seed, {6 * i}) & 63)" for i in range(_BLOOM_NUM_HASHES)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = build_df.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask) == bitmask
    )
    return probe_df.join(broadcast(bloom_df), might_contain).drop("word", "bits")


def _tokenize() -> Column:
    tokens = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return array_remove(tokens, "")


def _generate_seeds(df: DataFrame, id_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Generate a ``seed`` for each mask at each position (``at``) in ``tokens``."""
    # Hash tokens before exploding positions to avoid rehashing them for every position.
    hashed_df = with_columns_no_pushdown(
        df.select(id_col, "tokens"),
        {"tokens": transform("tokens", lambda token: xxhash64(token))},
    )
    max_start = size("tokens") - min(len(mask) for mask in seeds.masks)
    positions = explode(when(max_start >= 0, sequence(lit(0), max_start))).alias("at")

    def compute_seed(mask_index: int, offsets: list[int]) -> Column:
        selected_tokens = (col("tokens")[col("at") + offset] for offset in offsets)
        in_bounds = col("at") + offsets[-1] < size("tokens")
        return when(in_bounds, xxhash64(lit(mask_index), *selected_tokens))

    seed_hashes = array(
        *(compute_seed(i, offsets) for i, offsets in enumerate(seeds.steps))
    )
    return hashed_df.select(id_col, "tokens", positions).select(
        id_col, "at", explode(seed_hashes).alias("seed")
    )


def _verify_overlaps(aligned_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Compare each document span (``stretch``) with the item's ``tokens`` over a sliding window."""
    item_span = F.slice("tokens", col("start") - col("shift") + 1, size("stretch"))
    window_size = least(size("tokens"), lit(seeds.window))
    max_mismatches = when(window_size == seeds.window, seeds.substitutions).otherwise(0)

    def count_matches(offset: Column, length: Column) -> Column:
        return size(array_remove(F.slice("same", offset + 1, length), False))

    max_start = size("same") - window_size
    matching_windows = F.filter(
        when(max_start >= 0, sequence(lit(0), max_start)),
        lambda offset: count_matches(offset, window_size)
        >= window_size - max_mismatches,
    )
    compared_df = with_columns_no_pushdown(
        aligned_df, {"same": zip_with("stretch", item_span, lambda a, b: a == b)}
    )
    verified_df = with_columns_no_pushdown(
        compared_df, {"windows": matching_windows}
    ).filter(size("windows") > 0)
    match_start = array_min("windows")
    match_end = array_max("windows") + window_size
    return verified_df.select(
        "doc_id",
        "item_id",
        (col("start") + match_start).alias("first_token"),
        (col("start") + match_end).alias("end_token"),
        count_matches(match_start, match_end - match_start).alias("matched_tokens"),
    )
