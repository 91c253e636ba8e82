"""Split skewed buckets by prefix filtering on rare shingles, preserving all similar pairs.

Texts that share a template or passage land in the same bucket, even though few are similar.
Rank each text's shingles by descending document frequency. If two texts share k shingles, the
rarest of these has a rank of at least k in both. Similar texts therefore share one of their rarest
shingles, while texts that only share a template do not (Bayardo et al., 2007; Xiao et al., 2008).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, desc, row_number, xxhash64

from tallyhouse.llm.arrays import RaggedArray, distinct, split_batch
from tallyhouse.llm.frames import stored
from tallyhouse.operators.rows import enable_skew_join

Shingler = Callable[[pa.Array], RaggedArray]


def split_skewed_buckets(
    members_df: DataFrame, texts_df: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Assign the rows of ``members_df`` (``bucket``, ``node``, ``root``) to sub-buckets.

    Returns one row per member and sub-bucket (``part``); a member may belong to none. Two members
    of a bucket are guaranteed to share a sub-bucket if their roots differ and their texts in
    ``texts_df`` (``node``, ``text``) have a Jaccard similarity of at least ``percent``.
    """
    members_df = stored(members_df.distinct())
    member_texts_df = texts_df.join(members_df, "node", "left_semi").dropDuplicates(
        ["node"]
    )
    prefixes_df = stored(
        members_df.join(
            _get_prefix_shingles(member_texts_df, shingles, percent), "node"
        )
    )
    groups_df = prefixes_df.groupBy("bucket", "shingle").agg(
        (bool_or("if_smaller") & (F.min("root") < F.max("root"))).alias("may_link"),
        bit_xor(xxhash64("bucket", "node")).alias("part"),
    )
    # The sub-bucket ID hashes its members, so shingles shared by the same texts get the same ID.
    min_shingle = F.min("shingle").alias("shingle")
    sub_buckets_df = (
        groups_df.filter("may_link").groupBy("bucket", "part").agg(min_shingle)
    )
    return prefixes_df.join(sub_buckets_df, ["bucket", "shingle"]).select(
        *members_df.columns, "part"
    )


def _get_prefix_shingles(
    texts_df: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``node`` shares with a similar text.

    The smaller text of a pair shares a larger fraction of its shingles, so it only needs the
    shorter prefix flagged by ``if_smaller``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            shingle_sets = [
                distinct(hashes) for hashes in shingles(chunk["text"]).each()
            ]
            sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
            columns = {
                "node": np.repeat(chunk["node"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }
            yield pa.record_batch(columns)

    shingles_df = texts_df.mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    )
    # Drop shingles unique to one text: they would rank last and can never match.
    counts_df = shingles_df.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked_df = shingles_df.join(enable_skew_join(counts_df), "shingle").withColumn(
        "rank", row_number().over(frequency_window).cast("long")
    )
    rank, size = col("rank"), col("size")
    in_short_prefix = ((100 + percent) * rank >= 2 * percent * size).alias("if_smaller")
    return ranked_df.filter(100 * rank >= percent * size).select(
        "node", "shingle", in_short_prefix
    )
