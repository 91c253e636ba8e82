"""Build connected components of similar texts from MinHash buckets without enumerating all pairs.

The result is identical to verifying every pair in every bucket. Work is divided into *cells*: small
sets of texts that are compared pairwise within one task.

1. Pick a pivot for each bucket and pair every other member with it in a cell. This connects a
   cluster of near-duplicates of any size with one comparison per duplicate.
2. Split skewed buckets, which still hold many unlinked texts, by their rare shingles. This prunes
   texts that only share a template or a passage, at linear cost.
3. Divide buckets that span multiple components into blocks, and form a cell from each pair of
   blocks. Blocks of a bucket's largest component need not be compared with each other.

Each cell returns a spanning forest, so it never emits more edges than it has members. The number of
comparisons is quadratic only for unlinked texts that share even their rarest shingles.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    distinct,
    mark_run_starts,
    split_batch,
    rows_to_batches,
)
from tallyhouse.llm.crowds import Shingler, split_skewed_buckets
from tallyhouse.llm.frames import stored
from tallyhouse.llm.union_find import find_connected_components, build_union_find_forest
from tallyhouse.operators.rows import enable_skew_join

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})

# Number of shingle columns of a cell's incidence matrix to multiply at a time.
_MATRIX_CHUNK_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityLinker:
    """Links texts whose sets of ``shingles`` have a Jaccard similarity of ``percent`` or more.

    A block holds about ``block_rows`` texts, or fewer if they exceed ``block_bytes``. Together
    these bound task memory. A bucket is skewed if more than ``crowd_blocks`` blocks fall outside
    its largest component. None of these three settings affects the result.
    """

    shingles: Shingler
    percent: int
    block_rows: int = 256
    block_bytes: int = 1 << 20
    crowd_blocks: int = 32

    def roots(
        self,
        candidates: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

        ``candidates`` is a materialized DataFrame of ``node``, ``text``, its size in ``bytes`` and
        ``buckets``. ``prefilter`` may drop cell members (``cell``, ``node``, ``root``) before they
        are joined with their texts.
        """
        texts = candidates.select("node", "text")

        def find_edges(cells: DataFrame) -> DataFrame:
            cell_texts = partition_by_cell(
                prefilter(cells) if prefilter else cells, texts
            )
            verify = partial(
                _verify_candidates, shingles=self.shingles, percent=self.percent
            )
            return cell_texts.mapInArrow(verify, "node long, root long")

        pivot_pairs = stored(self._followers(candidates))
        pivot_components = find_connected_components(
            find_edges(_build_pivot_cells(pivot_pairs))
        )
        members = pivot_pairs.join(pivot_components, "node", "left").select(
            "bucket", "node", coalesce("root", "node").alias("root"), "weight"
        )
        block_edges = find_edges(self._block_cells(self._uncrowded(members, texts)))
        return find_connected_components(pivot_components.union(block_edges))

    def _followers(self, candidates: DataFrame) -> DataFrame:
        """Pair each bucket's members with its pivot, the member with the most shared buckets."""
        weight = greatest("bytes", lit(self.block_bytes // self.block_rows))
        members = candidates.select(
            "node",
            least(weight, lit(self.block_bytes)).alias("weight"),
            size("buckets").alias("degree"),
            explode("buckets").alias("bucket"),
        )
        pivot = F.max(struct("degree", "node"))["node"].alias("pivot")
        pivots = enable_skew_join(members.groupBy("bucket").agg(pivot))
        return members.drop("degree").join(pivots, "bucket").filter("node != pivot")

    def _uncrowded(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Replace each skewed bucket with its sub-buckets if that lowers the comparison cost."""
        skewed = stored(
            self._layouts(members).filter(col("side_blocks") > self.crowd_blocks)
        )
        if skewed.isEmpty():
            return members
        skewed_members = members.join(skewed, "bucket", "left_semi")
        sub_buckets = stored(
            split_skewed_buckets(skewed_members, texts, self.shingles, self.percent)
        )
        costs = (
            self._layouts(sub_buckets, "part")
            .groupBy("bucket")
            .agg(F.sum("cost").alias("in_parts"))
        )
        to_split = stored(
            skewed.join(costs, "bucket", "left").filter("coalesce(in_parts, 0) < cost")
        )
        rebucketed = sub_buckets.join(to_split, "bucket", "left_semi").withColumn(
            "bucket", col("part")
        )
        return members.join(to_split, "bucket", "left_anti").unionByName(
            rebucketed.drop("part")
        )

    def _layouts(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute block counts and cost (total cell weight) for each bucket with multiple roots."""
        components = members.groupBy("bucket", *extra_keys, "root").agg(
            F.sum("weight").alias("weight")
        )
        buckets = components.groupBy("bucket", *extra_keys).agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "root")).alias("largest"),
        )
        main_weight = col("largest.weight")
        side_weight = col("total") - col("largest.weight")
        main_blocks = ceil(main_weight / self.block_bytes)
        side_blocks = ceil(side_weight / self.block_bytes)
        other_blocks = main_blocks + side_blocks - 1
        return buckets.filter(side_weight > 0).select(
            "bucket",
            col("largest.root").alias("main"),
            main_blocks.alias("main_blocks"),
            side_blocks.alias("side_blocks"),
            (
                main_weight.cast("double") * side_blocks
                + side_weight.cast("double") * other_blocks
            ).alias("cost"),
        )

    def _block_cells(self, members: DataFrame) -> DataFrame:
        """Build cells that cover every pair of a bucket's members with different roots."""
        # Blocks of the largest component are numbered down from -1, the rest up from 0.
        in_main = col("root") == col("main")
        node_hash = xxhash64("node")
        block = when(in_main, -1 - pmod(node_hash, "main_blocks")).otherwise(
            pmod(node_hash, "side_blocks")
        )
        min_partner_block = when(in_main, 0).otherwise(-col("main_blocks"))
        block_pairs = members.join(
            enable_skew_join(self._layouts(members)), "bucket"
        ).select(
            "bucket",
            "node",
            "root",
            block.alias("block"),
            explode(sequence(min_partner_block, col("side_blocks") - 1)).alias(
                "partner"
            ),
        )
        cell = xxhash64(
            "bucket", least("block", "partner"), greatest("block", "partner")
        )
        return block_pairs.filter("block != partner").select(
            cell.alias("cell"), "node", "root"
        )


def partition_by_cell(cells: DataFrame, node_attributes: DataFrame) -> DataFrame:
    """Join cell members with their node attributes, then repartition and sort by cell."""
    return (
        cells.join(node_attributes, "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _build_pivot_cells(pivot_pairs: DataFrame) -> DataFrame:
    pairs = pivot_pairs.select("pivot", "node").distinct()
    cell = xxhash64("pivot", "node")
    member = explode(array("pivot", "node"))
    return pairs.select(cell.alias("cell"), member.alias("node")).withColumn(
        "root", col("node")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], shingles, percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            shingle_sets = map(distinct, shingles(chunk["text"]).each())
            yield from zip(
                chunk["cell"].to_pylist(), chunk["root"].to_pylist(), shingle_sets
            )

    def iter_edges() -> Iterator[tuple]:
        for _, cell_rows in groupby(iter_members(), itemgetter(0)):
            _, roots, shingle_sets = zip(*cell_rows)
            yield from _find_cell_edges(roots, shingle_sets, percent)

    return rows_to_batches(iter_edges(), _EDGE_SCHEMA, 10_000)


def _find_cell_edges(
    roots: Sequence[int], shingle_sets: Sequence[np.ndarray], percent: int
) -> list[tuple]:
    if len(shingle_sets) == 2:
        union = len(distinct(np.concatenate(shingle_sets)))
        intersection = len(shingle_sets[0]) + len(shingle_sets[1]) - union
        return [tuple(roots)] if 100 * intersection >= percent * union else []
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    roots = np.array(roots)
    intersection = _compute_intersection_sizes(shingle_sets, sizes)
    is_similar = 100 * intersection >= percent * (sizes[:, None] + sizes - intersection)
    left, right = np.nonzero(is_similar & (roots[:, None] < roots))
    return (
        list(zip(*build_union_find_forest(roots[left], roots[right])))
        if len(left)
        else []
    )


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) as an incidence matrix product."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_run_start = mark_run_starts(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = columns[-1] + 1 if len(columns) else 0
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, width, _MATRIX_CHUNK_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_CHUNK_COLUMNS])
        incidence = np.zeros(
            (len(sets), min(_MATRIX_CHUNK_COLUMNS, width - offset)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - offset] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
