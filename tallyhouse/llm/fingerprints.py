"""Document fingerprinting with a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph (non-empty line) is hashed to a vector of 256 32-bit components, and a text's
fingerprint is the sum of these vectors modulo 2^32. Fingerprints are therefore independent of
paragraph order and can be updated incrementally: inserting or deleting a paragraph takes one
addition or subtraction. Line terminators (LF or CRLF) are not hashed.

The upper 16 bits of each component are uniformly random, giving 4,096 bits to distinguish
multisets. The lower 16 bits are +1 or -1 and sum to a random projection of the multiset, which is
used to estimate the similarity of two texts.
"""

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import iter_batch_rows, split_batch
from tallyhouse.llm.frames import sanitize_text

FINGERPRINT_DIMENSIONS = 256

_FINGERPRINT_DTYPE = np.dtype("<u4")
_COMPARISON_SCHEMA = pa.schema(
    {
        "fingerprint": pa.string(),
        "revised_fingerprint": pa.string(),
        "revised_likeness": pa.float64(),
        "other_likeness": pa.float64(),
    }
)


def fingerprint(text: Column | str) -> Column:
    """Compute a text's base64-encoded fingerprint. Null and empty texts map to the zero vector."""
    return _apply_string_udf(
        lambda text: _encode_fingerprint(
            _sum_paragraph_vectors(_count_paragraphs(text))
        ),
        pa.string(),
        text,
    )


def update_fingerprint(
    old_fingerprint: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Apply deleted and inserted paragraphs to a fingerprint. Nulls are treated as empty text."""

    def update(old_fingerprint: str, deleted: str, inserted: str) -> str:
        return _encode_fingerprint(
            _decode_fingerprint(old_fingerprint)
            + _compute_fingerprint_delta(
                _count_paragraphs(deleted), _count_paragraphs(inserted)
            )
        )

    return _apply_string_udf(update, pa.string(), old_fingerprint, deleted, inserted)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two texts share from their fingerprints.

    Identical fingerprints score exactly 1, including those of empty texts. Null represents an
    empty text. Otherwise the standard error is about 0.04, regardless of text length.
    """
    return _apply_string_udf(
        lambda a, b: _tanimoto_similarity(
            _decode_fingerprint(a), _decode_fingerprint(b)
        ),
        pa.float64(),
        left,
        right,
    )


def compare_revisions(df: DataFrame) -> DataFrame:
    """Compare each row's ``text`` with its ``revised`` and ``other`` texts in a single pass.

    Replaces the three text columns with ``fingerprint``, ``revised_fingerprint`` and the similarity
    scores ``revised_likeness`` and ``other_likeness``. The revised fingerprint is computed by
    hashing only deleted and inserted paragraphs. Nulls are treated as empty text, texts are never
    truncated, and duplicate rows get identical results. Other columns are preserved unless an
    output column has the same name.
    """
    text_cols = ["text", "revised", "other"]
    input_df = df.drop(*_COMPARISON_SCHEMA.names).withColumns(
        {name: sanitize_text(name) for name in text_cols}
    )

    def compare_row(text: str, revised: str, other: str) -> tuple:
        paragraph_counts = _count_paragraphs(text)
        vector = _sum_paragraph_vectors(paragraph_counts)
        revised_vector = vector + _compute_fingerprint_delta(
            paragraph_counts, _count_paragraphs(revised)
        )
        other_vector = _sum_paragraph_vectors(_count_paragraphs(other))
        return (
            _encode_fingerprint(vector),
            _encode_fingerprint(revised_vector),
            _tanimoto_similarity(vector, revised_vector),
            _tanimoto_similarity(vector, other_vector),
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, 1 << 20)
        ):
            results = [
                compare_row(*row) for row in iter_batch_rows([chunk.select(text_cols)])
            ]
            chunk = chunk.drop_columns(text_cols)
            for field, values in zip(_COMPARISON_SCHEMA, zip(*results)):
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield chunk

    schema = StructType(
        [*input_df.drop(*text_cols).schema, *from_arrow_schema(_COMPARISON_SCHEMA)]
    )
    return input_df.mapInArrow(compare_batches, schema)


def _apply_string_udf(
    func: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` to string columns as a batched Arrow UDF, treating nulls as empty strings."""

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.array([func(*row) for row in iter_batch_rows([batch])], return_type)

    sanitized_cols = (coalesce(make_valid_utf8(column), lit("")) for column in columns)
    return arrow_udf(apply, from_arrow_type(return_type))(*sanitized_cols)


def _count_paragraphs(text: str) -> Counter:
    return Counter(filter(None, text.replace("\r\n", "\n").split("\n")))


def _sum_paragraph_vectors(counts: Mapping[str, int]) -> np.ndarray:
    """Sum paragraph hash vectors, weighted by their counts. Counts may be negative."""
    total = np.zeros(FINGERPRINT_DIMENSIONS, _FINGERPRINT_DTYPE)
    entries = iter(counts.items())
    while chunk := list(islice(entries, 4096)):
        digests = b"".join(
            shake_128(text.encode()).digest(4 * FINGERPRINT_DIMENSIONS)
            for text, _ in chunk
        )
        bits = np.frombuffer(digests, _FINGERPRINT_DTYPE).reshape(
            -1, FINGERPRINT_DIMENSIONS
        )
        vectors = (bits & np.uint32(0xFFFF0002)) - np.uint32(1)
        total += (
            np.array([count for _, count in chunk]).astype(_FINGERPRINT_DTYPE) @ vectors
        )
    return total


def _compute_fingerprint_delta(deleted: Counter, inserted: Counter) -> np.ndarray:
    net_counts = {
        text: inserted[text] - deleted[text]
        for text in inserted.keys() | deleted.keys()
    }
    return _sum_paragraph_vectors(
        {text: count for text, count in net_counts.items() if count}
    )


def _tanimoto_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Tanimoto coefficient of two projections (Jaccard similarity for sets)."""
    if np.array_equal(left, right):
        return 1.0
    left = left.astype(np.int16).astype(float)
    right = right.astype(np.int16).astype(float)
    dot_product = left @ right
    return float(
        max(dot_product, 0) / max(left @ left + right @ right - dot_product, 1)
    )


def _encode_fingerprint(vector: np.ndarray) -> str:
    return b64encode(vector.tobytes()).decode()


def _decode_fingerprint(encoded: str) -> np.ndarray:
    return np.frombuffer(
        b64decode(encoded) or bytes(4 * FINGERPRINT_DIMENSIONS), _FINGERPRINT_DTYPE
    )
