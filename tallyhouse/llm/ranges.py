"""Deterministic range partitioning, with boundaries that depend only on the data.

Spark's range partitioner resamples its boundaries in every job, so two runs can partition the same
rows differently.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, from_json, get, lit, when

from tallyhouse.llm.frames import draw

# Together these cap the sample collected to compute the boundaries at about a million keys.
MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Ranges:
    """Consecutive ranges of an integer key. ``ends`` holds the largest key present in each."""

    ends: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, n_ranges: int) -> "Ranges":
        """Split the keys of ``df`` into about ``n_ranges`` ranges with balanced row counts."""
        count, max_key = df.agg(F.count(key), F.max(key)).first()
        if not count:
            return cls((0,))
        n_ranges = min(n_ranges, MAX_RANGES)
        sample = df.filter(draw(key) < n_ranges * _SAMPLES_PER_RANGE / count).select(
            key
        )
        keys = sorted({max_key, *sample.dropna().distinct().toArrow()[key].to_pylist()})
        ends = {keys[(len(keys) * i - 1) // n_ranges] for i in range(1, n_ranges + 1)}
        return cls(tuple(sorted(ends)))

    def __len__(self) -> int:
        return len(self.ends)

    def end(self, index: Column) -> Column:
        """Return the inclusive upper bound of the range at ``index``."""
        return get(from_json(lit(json.dumps(self.ends)), "array<long>"), index)

    def number(self, key: str) -> Column:
        """Find a key's zero-based range index by binary search. Null keys map to range 0."""
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(len(self).bit_length())))
        )

        def advance(index: Column, step: Column) -> Column:
            return when(self.end(index + step - 1) < col(key), index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance)
