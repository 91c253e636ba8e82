"""Near-duplicate document detection with HyperMinHash (Yu and Weber, 2017).

A document's sketch has 256 16-bit registers, each holding the leading-zero count of a bin's minimum
hash and the 10 bits that follow. Documents that match in any of 36 LSH bands of 7 registers are
candidates. Their Jaccard similarity is estimated from the sketches and corrected for register
collisions, and only those that may reach the threshold have their texts fetched and compared.

The false negative rate of banding is about 1 in 5,000 at a similarity of 0.8, 1 in a million at
0.85, and 1 in ten billion at 0.9. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, when, xxhash64
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    RaggedArray,
    SpanHasher,
    distinct,
    iter_batch_rows,
    to_byte_sequences,
    shingles,
    split_batch,
    rows_to_batches,
    find_word_spans,
)
from tallyhouse.llm.banding import (
    EMPTY_BIN_HASH,
    LshBands,
    compute_minhash_signatures,
    find_shared_buckets,
)
from tallyhouse.llm.frames import stored, sanitize_text
from tallyhouse.llm.linking import SimilarityLinker, partition_by_cell
from tallyhouse.operators.rows import enable_skew_join

NUM_REGISTERS = 256
MANTISSA_BITS = 10
BAND_ROWS = 7

# Number of hash bits remaining after bin selection.
_VALUE_BITS = 48

# A candidate is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "sketch": pa.binary(),
    }
)
_MEMBER_SCHEMA = pa.schema({"cell": pa.int64(), "node": pa.int64(), "root": pa.int64()})


def find_near_duplicates(
    documents: DataFrame, *, percent: int = 80, words: int = 5, block_rows: int = 256
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. Two documents are similar
    if the Jaccard similarity of their shingle sets is at least ``percent`` percent. A shingle is
    ``words`` words long; a shorter text is a single shingle. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether ``doc_id`` equals ``component_id``).

    Null texts, texts without words and rows with a null id are never linked and are always kept.
    Duplicate rows with the same id count as one document and get the same result. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.
    ``block_rows`` limits how many texts a task compares at once and does not affect the result.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text("text"))
    shingler = partial(word_shingles, words=words, hasher=SpanHasher())
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketches = stored(
        texts.mapInArrow(partial(_compute_sketches, shingler=shingler), schema)
    )

    # Collapse documents with identical shingle sets into one node, keyed by their smallest id.
    linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    nodes = stored(
        sketches.filter(linkable).groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    candidates = stored(_find_candidates(texts, sketches, nodes))
    roots = SimilarityLinker(shingler, percent, block_rows).roots(
        candidates, partial(_screened, candidates=candidates, threshold=percent / 100)
    )

    node_roots = enable_skew_join(nodes.join(roots, "node", "left"))
    component_id = when(linkable, coalesce("root", "node")).otherwise(col("doc_id"))
    return sketches.join(node_roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def word_shingles(texts: pa.Array, words: int, hasher: SpanHasher) -> RaggedArray:
    """Hash every shingle of ``words`` consecutive words in each text."""
    text_bytes, offsets = to_byte_sequences(pc.ascii_lower(texts))
    starts, ends = find_word_spans(
        (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D)), offsets
    )
    hasher.load(text_bytes)
    return shingles(
        RaggedArray(hasher.hashes(starts.values, ends), starts.offsets), words
    )


def sketch(hashes: RaggedArray) -> np.ndarray:
    """Compute each set's registers: leading zeros plus one, then the mantissa. Empty bins are 0."""
    signatures = compute_minhash_signatures(hashes, NUM_REGISTERS)
    fraction, exponent = np.frexp(
        (signatures >> np.uint64(64 - _VALUE_BITS) | np.uint64(1)).astype(float)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS - exponent + 1) << MANTISSA_BITS | mantissa
    return np.where(signatures == EMPTY_BIN_HASH, 0, registers).astype(np.uint16)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates from sketches, and the number of bins used for each.

    Two unrelated sets collide in a register if their minimum hashes have the same leading-zero
    count, with a probability that depends on their ``sizes``, and their mantissas also match by
    chance. The expected number of collisions is subtracted from the match count.
    """
    empty = (registers == 0).astype(np.float32)
    both_empty = empty @ empty.T
    matches = np.stack(
        [(registers == row).sum(axis=1, dtype=np.int16) for row in registers]
    )
    survival_probs = np.exp(
        sizes[:, None] * np.log1p(-(0.5 ** np.arange(_VALUE_BITS + 1)) / NUM_REGISTERS)
    )
    leading_zero_probs = np.diff(survival_probs, axis=1)
    collisions = (
        NUM_REGISTERS
        * (leading_zero_probs @ leading_zero_probs.T)
        / (1 << MANTISSA_BITS)
    )
    used_bins = NUM_REGISTERS - both_empty
    return (matches - both_empty - collisions) / used_bins, used_bins


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingler
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            hashes = shingler(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            shingle_sets = map(distinct, hashes.each())
            for doc_id, shingle_set, registers in zip(
                doc_ids, shingle_sets, sketch(hashes)
            ):
                yield doc_id, len(shingle_set), xxh3_128_digest(
                    shingle_set
                ), registers.tobytes()

    return rows_to_batches(iter_rows(), _SKETCH_SCHEMA, 4096)


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Apply LSH banding and return each node that shares a bucket, with its sketch and text."""
    bands = LshBands(NUM_REGISTERS, BAND_ROWS)

    def compute_band_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        handles, first_indices = np.unique(
            batch["handle"].to_numpy(), return_index=True
        )
        registers = to_byte_sequences(batch["sketch"].take(first_indices)).values.view(
            np.uint16
        )
        return handles, bands.keys(registers.reshape(-1, NUM_REGISTERS), empty=0)

    keyed_sketches = sketches.filter("n_shingles > 0").withColumn(
        "handle", xxhash64("digest")
    )
    buckets = find_shared_buckets(
        keyed_sketches.select("handle", "sketch"),
        compute_band_keys,
        nodes.count() * bands.count,
    )
    candidates = nodes.join(buckets, xxhash64("digest") == col("handle")).select(
        "node", "buckets"
    )
    node = col("doc_id").alias("node")
    return candidates.join(sketches.select(node, "n_shingles", "sketch"), "node").join(
        texts.select(node, "text", octet_length("text").alias("bytes")), "node"
    )


def _screened(cells: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    """Prefilter cells by sketch, keeping members that may match a member with a different root."""

    def filter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, cell_rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            cell_ids, nodes, roots, sizes, sketches = zip(*cell_rows)
            registers = np.frombuffer(b"".join(sketches), np.uint16).reshape(
                -1, NUM_REGISTERS
            )
            estimate, used_bins = estimate_jaccard(registers, np.array(sizes))
            tolerance = _STANDARD_ERRORS * np.sqrt(
                threshold * (1 - threshold) / used_bins
            )
            may_match = (estimate >= threshold - tolerance) & np.not_equal.outer(
                roots, roots
            )
            yield from compress(zip(cell_ids, nodes, roots), may_match.any(axis=1))

    cell_sketches = partition_by_cell(
        cells, candidates.select("node", "n_shingles", "sketch")
    )
    return cell_sketches.select(
        "cell", "node", "root", "n_shingles", "sketch"
    ).mapInArrow(
        lambda batches: rows_to_batches(
            filter_members(batches), _MEMBER_SCHEMA, 10_000
        ),
        "cell long, node long, root long",
    )
