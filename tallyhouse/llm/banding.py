"""One-permutation MinHash signatures and candidate search by locality-sensitive hashing (LSH)."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from tallyhouse.llm.arrays import (
    RaggedArray,
    combine_hashes,
    mix64,
    to_byte_sequences,
    mark_run_starts,
    runs,
)

EMPTY_BIN_HASH = np.iinfo(np.uint64).max

# Target average number of distinct band keys per shard, regardless of corpus size.
_KEYS_PER_SHARD = 250_000

# Maps a batch to its distinct handles (item ids) and one row of band keys per handle.
BandKeyFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def compute_minhash_signatures(hashes: RaggedArray, num_bins: int) -> np.ndarray:
    """Assign each set's hashes to bins by their low 16 bits and keep the minimum per bin."""
    signatures = np.full((len(hashes.lengths), num_bins), EMPTY_BIN_HASH, np.uint64)
    flat_indices = hashes.values.view(np.int64) & 0xFFFF
    flat_indices *= num_bins
    flat_indices >>= 16
    flat_indices += hashes.owners(num_bins)
    np.minimum.at(signatures.reshape(-1), flat_indices, hashes.values)
    return signatures


class LshBands:
    """Splits signatures of ``num_bins`` values into LSH bands of ``rows`` values."""

    def __init__(self, num_bins: int, rows: int) -> None:
        self.bins = num_bins
        self.rows = rows
        self.count = num_bins // rows
        sort_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        self._detours = (sort_keys.argsort(axis=0) - np.arange(num_bins)).astype(
            np.int16
        )

    def keys(self, signatures: np.ndarray, empty: int) -> np.ndarray:
        """Hash each band together with its index into a 64-bit key."""
        values = self._densified(signatures, empty)[:, : self.count * self.rows]
        band_indices = np.broadcast_to(np.arange(self.count), (len(values), self.count))
        return combine_hashes([band_indices, *np.hsplit(values, self.rows)]).view(
            np.int64
        )

    def _densified(self, signatures: np.ndarray, empty: int) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its fixed probe sequence.

        Without densification, all small sets would collide on their empty bins (Shrivastava, 2017).
        """
        flat_signatures = signatures.reshape(-1)
        densified = flat_signatures.copy()
        empty_indices = np.flatnonzero(flat_signatures == empty)
        bins = empty_indices % self.bins
        for probe_offsets in self._detours:
            if not len(empty_indices):
                break
            densified[empty_indices] = probed = flat_signatures[
                empty_indices + probe_offsets[bins]
            ]
            still_empty = np.flatnonzero(probed == empty)
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return densified.reshape(signatures.shape)


def find_shared_buckets(
    df: DataFrame, band_key_fn: BandKeyFunction, expected_keys: int
) -> DataFrame:
    """Return each ``handle`` with the ``buckets`` (band keys) it shares with another handle.

    Nearly all buckets hold one handle, and one row per bucket would be several times the size of
    the text, so entries are shuffled as packed arrays, sharded by key range. Each batch sends one
    representative per bucket to that bucket's shard. Other members are known collisions and are
    routed separately, which avoids task skew even if a bucket holds a third of all handles.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, ceil(expected_keys / _KEYS_PER_SHARD), 2)
    shard_width = np.uint64((1 << 64) // num_shards + 1)

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            handles, keys = band_key_fn(batch)
            if not len(handles):
                continue
            entries = np.column_stack(
                [keys.reshape(-1), np.repeat(handles, keys.shape[1])]
            )
            representatives, collisions = _find_bucket_collisions(entries)
            shard_ids = (representatives[:, 0].view(np.uint64) // shard_width).view(
                np.int64
            )
            entries_by_shard = {
                int(shard_ids[start]): representatives[start:end]
                for start, end in runs(shard_ids)
            }
            entries_by_shard[-1 - int(handles.sum()) % num_shards] = collisions
            packed = [
                shard_entries.tobytes() for shard_entries in entries_by_shard.values()
            ]
            yield pa.record_batch({"shard": list(entries_by_shard), "entries": packed})

    packed_df = df.mapInArrow(pack_by_shard, "shard long, entries binary")
    partitioned_df = packed_df.repartition("shard").sortWithinPartitions("shard")
    collisions_df = partitioned_df.mapInArrow(
        _merge_bucket_shards, "bucket long, handle long"
    )
    return collisions_df.groupBy("handle").agg(collect_set("bucket").alias("buckets"))


def _find_bucket_collisions(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one (bucket, handle) row per bucket, and all rows of buckets with multiple handles."""
    entries = entries.take(np.argsort(np.ascontiguousarray(entries[:, 0])), axis=0)
    is_bucket_start = mark_run_starts(entries[:, 0])
    bucket_indices = np.cumsum(is_bucket_start)
    has_collision = np.zeros(len(entries) + 1, bool)
    has_collision[bucket_indices[mark_run_starts(entries[:, 1]) & ~is_bucket_start]] = (
        True
    )
    return entries.compress(is_bucket_start, axis=0), entries.compress(
        has_collision[bucket_indices], axis=0
    )


def _merge_bucket_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find bucket collisions in batches sorted by shard. Negative shards hold known collisions."""
    current_shard, representatives = None, None
    for batch in batches:
        shard_ids, (packed, offsets) = batch["shard"].to_numpy(), to_byte_sequences(
            batch["entries"]
        )
        for start, end in runs(shard_ids):
            entries = np.frombuffer(
                packed[offsets[start] : offsets[end]], np.int64
            ).reshape(-1, 2)
            if shard_ids[start] >= 0:
                if shard_ids[start] == current_shard:
                    entries = np.concatenate([representatives, entries])
                current_shard, (representatives, entries) = shard_ids[
                    start
                ], _find_bucket_collisions(entries)
            yield pa.record_batch({"bucket": entries[:, 0], "handle": entries[:, 1]})
