"""NumPy representations of text for vectorised hashing of many texts at once."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk, sized so that the 64-bit working arrays fit in the CPU cache.
CHUNK_BYTES = 128 << 10

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Padding for sequences shorter than a shingle. Outside the Unicode code point range.
_PADDING = 0x110000


class RaggedArray(NamedTuple):
    """Sequences stored contiguously: sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self, stride: int = 1) -> np.ndarray:
        """Return each value's sequence index, multiplied by ``stride``."""
        return np.repeat(np.arange(len(self.offsets) - 1) * stride, self.lengths)

    def one(self, index: int) -> np.ndarray:
        """Return the sequence at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the sequences."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into a contiguous array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` offsets of each run of equal values."""
    return pairwise([*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[mark_run_starts(sorted_values)]


def split_batch(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    # Add 64 bytes of overhead per row to also bound the number of rows in a chunk.
    starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 64)[:-1]
    return (
        batch.slice(start, end - start) for start, end in runs(starts // chunk_bytes)
    )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows into Arrow batches of at most ``batch_size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def iter_batch_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows from Arrow batches, converting ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def to_byte_sequences(strings: pa.Array) -> RaggedArray:
    """Return a byte view of a string or binary array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_binary_array(sequences: RaggedArray) -> pa.Array:
    """Wrap byte sequences in an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(sequences.offsets), pa.py_buffer(sequences.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(sequences.offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = to_byte_sequences(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def to_letter_code_points(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercase code points, zeroing all but letters and combining marks."""
    code_points, offsets = to_code_points(texts)
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points, minlength=1)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return RaggedArray(lowercase_lookup[code_points], offsets)


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and end offsets of contiguous ``in_word`` runs within each sequence."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, offsets)), ends


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Compute an order-sensitive, element-wise hash of arrays with the same shape."""
    first, *rest = arrays
    combined = first.astype(np.uint64)
    for array in rest:
        combined *= _HASH_BASE
        combined += array
    return mix64(combined)


class SpanHasher:
    """Polynomial rolling hash over arbitrary spans of a symbol array, using prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Precompute prefix sums over ``symbols`` for subsequent calls to ``hashes``."""
        if len(symbols) > len(self._powers):
            capacity = len(symbols) * 5 // 4
            inverse = np.uint64(pow(int(_MIX_MULTIPLIERS[0]), -1, 1 << 64))
            self._powers = np.cumprod(np.full(capacity, _MIX_MULTIPLIERS[0]))
            self._inverses = np.cumprod(np.full(capacity, inverse))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(symbols, np.uint64(1), out=terms)
        terms *= self._powers[: len(symbols)]
        np.cumsum(terms, out=terms)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the symbols in each span."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def shingles(sequences: RaggedArray, width: int) -> RaggedArray:
    """Hash each ``width``-symbol shingle. Short sequences pad to one; empty ones produce none."""
    lengths = sequences.lengths
    is_nonempty = lengths > 0
    pad_lengths = np.maximum(width - lengths, 0) * is_nonempty
    symbols = sequences.values
    if pad_lengths.any():
        symbols = np.insert(
            symbols, np.repeat(sequences.offsets[1:], pad_lengths), _PADDING
        )
    symbols, lengths = symbols.astype(np.uint64, copy=False), lengths + pad_lengths
    num_windows = max(len(symbols) - width + 1, 0)
    is_valid_start = np.ones(len(symbols), bool)
    is_valid_start[np.cumsum(lengths)[is_nonempty, None] - np.arange(1, width)] = False
    hashes = combine_hashes(
        symbols[offset : offset + num_windows] for offset in range(width)
    )
    return RaggedArray(
        hashes[is_valid_start[:num_windows]],
        lengths_to_offsets((lengths - width + 1) * is_nonempty),
    )
