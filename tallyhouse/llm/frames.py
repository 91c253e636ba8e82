"""Shared DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.runtime import configure_session, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<name>.parquet`` from a corpus directory."""
    return configure_session(spark).read.parquet(
        f"{corpus_dir.rstrip('/')}/{name}.parquet"
    )


def stored(df: DataFrame) -> DataFrame:
    """Write ``rows`` to a table under ``spark.checkpoint.dir`` and read them from there.

    The table outlives any executor, so the shuffle files that led to it are freed at once. Unlike
    a checkpoint it is compressed, can be read by column, and tells the planner its size.
    """
    spark = configure_session(df.sparkSession)
    path = f"{create_scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, for use in Python tasks."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def draw(*columns: str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit("draw"), *columns), 11) / float(1 << 53)


def sample_training_documents(
    df: DataFrame, fraction: Column | float, max_docs: int
) -> DataFrame:
    """Sample approximately ``fraction`` of the documents for training, capped at ``max_docs``.

    Sampling depends only on ``doc_id``, and only ID hashes are sorted to enforce the cap.
    """
    sampled_df = df.filter(draw("doc_id") < fraction)
    lowest_draws = (
        sampled_df.select(draw("doc_id").alias("draw"))
        .orderBy("draw")
        .take(max_docs + 1)
    )
    return (
        sampled_df.filter(draw("doc_id") < lowest_draws[max_docs].draw)
        if len(lowest_draws) > max_docs
        else sampled_df
    )
