"""Remove exact and near-duplicate lines from a corpus.

Each line gets a MinHash signature over its character shingles. Lines that match in an LSH band are
compared exactly, union-find merges the verified pairs into connected components, and one line is
kept per component. Exact duplicates are always found. With the default 24 bands of 7 rows, recall
is 99.6% for pairs with a Jaccard similarity of 0.8, and 99.99% at 0.85.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray, to_code_points, shingles, split_batch
from tallyhouse.llm.banding import (
    EMPTY_BIN_HASH,
    LshBands,
    compute_minhash_signatures,
    find_shared_buckets,
)
from tallyhouse.llm.frames import stored, sanitize_text
from tallyhouse.llm.linking import SimilarityLinker
from tallyhouse.operators.rows import never_broadcast, enable_skew_join

# The two halves of the 128-bit content hash that identifies exact duplicate lines.
_CONTENT_HASH_COLUMNS = ["handle", "check"]


def remove_duplicate_lines(documents: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from ``documents``, passing ``options`` to ``find_duplicate_lines``.

    All rows and columns are preserved, ``text`` is rewritten, and ``lines_removed`` is added or
    replaced. Null texts and texts with no lines to remove are unchanged. A text becomes empty if
    all of its lines are removed.
    """
    duplicates = find_duplicate_lines(documents, **options)
    removals = stored(
        duplicates.groupBy("doc_id").agg(collect_set("line_no").alias("cuts"))
    )
    packed = documents.select("doc_id", struct("*").alias("row"))
    joined = packed.join(never_broadcast(removals), "doc_id", "left")
    with_lines = joined.withColumn(
        "lines", when(col("cuts").isNotNull(), split("row.text", "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "cuts")
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    updated_row = col("row").withField("text", coalesce(deduped_text, "row.text"))
    output_row = updated_row.withField(
        "lines_removed", coalesce(array_size("cuts"), lit(0))
    )
    return with_lines.select(output_row.alias("row")).select("row.*")


def find_duplicate_lines(
    documents: DataFrame,
    *,
    percent: int = 80,
    characters: int = 5,
    bands: int = 24,
    band_rows: int = 7,
    block_rows: int = 256,
) -> DataFrame:
    """Find the lines in ``documents`` (``doc_id``, ``text``) that duplicate an earlier line.

    Lines are split on line feeds and numbered from 0. Two lines are similar if the Jaccard
    similarity of their shingle sets is at least ``percent`` percent. A shingle is ``characters``
    code points long; a shorter line is a single shingle. In each connected component of similar
    lines, the first by ``doc_id`` and line number is kept. The rest are returned as ``doc_id``,
    ``line_no``, ``kept_doc_id`` and ``kept_line_no``.

    Blank lines, null texts and rows with a null id are skipped. Duplicate rows with the same id
    count as one document. Lines are never truncated, other columns are ignored, and empty input
    returns an empty result. ``block_rows`` limits how many lines a task compares at once and does
    not affect the result.
    """
    lines = _explode_lines(documents)
    locations = stored(lines.drop("text"))
    shingler = partial(character_shingles, characters=characters)
    band_key_fn = partial(
        _compute_band_keys,
        shingler=shingler,
        bands=LshBands(bands * band_rows, band_rows),
    )
    hashed_lines = lines.select("handle", "text")
    buckets = stored(
        find_shared_buckets(hashed_lines, band_key_fn, locations.count() * bands)
    )

    # Deduplicate on text rather than the join key, so Spark can split a frequent line's skewed key.
    texts = hashed_lines.join(buckets, "handle", "left_semi").select("text").distinct()
    with_sizes = texts.select(
        "text", octet_length("text").alias("bytes"), *_hash_content()
    )
    nodes = with_sizes.join(buckets, "handle").withColumn(
        "node", monotonically_increasing_id()
    )
    candidates = stored(nodes)
    roots = SimilarityLinker(shingler, percent, block_rows).roots(candidates)
    return _locate_duplicates(
        locations, candidates.select("node", *_CONTENT_HASH_COLUMNS), roots
    )


def character_shingles(texts: pa.Array, characters: int) -> RaggedArray:
    """Hash every shingle of ``characters`` consecutive code points in each text."""
    return shingles(to_code_points(texts), characters)


def _hash_content() -> list[Column]:
    return [xxhash64("text").alias("handle"), xxhash64(lit(1), "text").alias("check")]


def _explode_lines(documents: DataFrame) -> DataFrame:
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text("text")
    )
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return lines.filter(btrim("text", lit(" \t\r\f\v")) != "").select(
        "*", *_hash_content()
    )


def _compute_band_keys(
    batch: pa.RecordBatch, shingler, bands: LshBands
) -> tuple[np.ndarray, np.ndarray]:
    handles, first_indices = np.unique(batch["handle"].to_numpy(), return_index=True)
    signatures = [
        compute_minhash_signatures(shingler(chunk["text"]), bands.bins)
        for chunk in split_batch(batch.take(first_indices))
    ]
    return handles, bands.keys(np.concatenate(signatures), empty=EMPTY_BIN_HASH)


def _locate_duplicates(
    locations: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the location of each duplicate line and of the first line in its component."""
    components = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    # A line with no shared bucket is grouped only with its exact duplicates.
    is_unmatched = col("root").isNull()
    members = locations.join(
        enable_skew_join(components), _CONTENT_HASH_COLUMNS, "left"
    ).select(
        coalesce("root", "handle").alias("handle"),
        when(is_unmatched, col("check")).otherwise(0).alias("check"),
        struct("doc_id", "line_no").alias("place"),
    )
    groups = members.groupBy(_CONTENT_HASH_COLUMNS).agg(
        F.min("place").alias("kept"), count("*").alias("lines")
    )
    duplicates = members.join(
        enable_skew_join(groups.filter("lines > 1")), _CONTENT_HASH_COLUMNS
    ).filter("place != kept")
    return duplicates.selectExpr(
        "place.*", "kept.doc_id AS kept_doc_id", "kept.line_no AS kept_line_no"
    )
