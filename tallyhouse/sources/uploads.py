"""Readers for branch uploads: many small files, each read into a single row.

An uploads DataFrame has ``file_id``, ``drop_date``, ``feed``, ``file_name`` and ``content``
columns, whether it comes from the landing table, a folder or a stream.
"""

import re
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substring_index,
    timestamp_millis,
    to_date,
    when,
    xxhash64,
)

from tallyhouse.files import Location
from tallyhouse.operators.dimensions import cast_store_columns
from tallyhouse.operators.rows import enable_skew_join, union_by_name
from tallyhouse.runtime import create_local_df, materialise, configure_session
from tallyhouse.schema import feeds
from tallyhouse.schema.feeds import Feed
from tallyhouse.schema.tables import UPLOADED
from tallyhouse.sources import csv_text, json_text

HIDDEN_FILE = "hidden_file"

# Names that Spark ignores as metadata. An underscore-prefixed name containing "=" is a partition.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)


def read_folder(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a folder recursively as uploads of ``feed``, including :func:`list_skipped_files`.

    A top-level file named like ``1042.csv`` (``.json`` for a catalog) uses that number as its
    ``file_id``; other files use a hash of their path. ``drop_date`` is the modification date.
    """
    files_df = configure_session(spark).read.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return union_by_name(
        [_as_uploads(files_df, folder, feed), list_skipped_files(spark, folder, feed)]
    )


def stream_folder(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Stream new files as uploads, like :func:`read_folder` but without the files Spark skips."""
    files_df = configure_session(spark).readStream.text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return _as_uploads(files_df, folder, feed)


def list_skipped_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Return the files that Spark's readers skip as empty uploads, so they can be rejected.

    These are zero-byte files and ``hidden`` files, where the name of the file or of a parent folder
    starts with a dot or an underscore. Rename a hidden file to have it read.
    """

    def is_skipped(path: str, size: int) -> bool:
        return not size or any(map(_HIDDEN_NAME_PATTERN.fullmatch, path.split("/")))

    skipped_files = (
        file._asdict() for file in Location(spark, folder).files(is_skipped)
    )
    skipped_df = create_local_df(
        spark, skipped_files, {"path": "string", "size": "bigint", "modified": "bigint"}
    )
    full_path = concat(lit(f"{folder}/"), "path")
    return skipped_df.select(
        *_build_upload_metadata(
            split("path", "/"), full_path, timestamp_millis("modified"), feed
        ),
        substring_index("path", "/", -1).alias("file_name"),
        lit("").alias("content"),
        (col("size") > 0).alias("hidden"),
    )


def parse(uploads_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's uploads. Rows with a ``problem`` keep the invalid input in ``text``."""
    files_df = uploads_df.filter(col("feed") == feed.name).drop("feed")
    parsed_df = _get_reader(feed).parse_files(files_df, feed)
    if "hidden" in parsed_df.columns:
        problem = when(col("hidden"), HIDDEN_FILE).otherwise(col("problem"))
        parsed_df = parsed_df.withColumn("problem", problem)
    return cast_store_columns(parsed_df) if feed is feeds.STORES else parsed_df


def audit(uploads_df: DataFrame) -> DataFrame:
    """Report each upload's status, valid and malformed record counts, and any file it duplicates.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    content = col("content")
    feed_name = col("feed")
    record_counts = (
        when(feed_name == feed.name, _get_reader(feed).count_records(content, feed))
        for feed in UPLOADED
    )
    digest = when(~csv_text.is_empty(content), sha2(content, 256)).alias("digest")
    files_df = materialise(
        uploads_df.select(
            "file_id", "feed", digest, coalesce(*record_counts).alias("records")
        )
    )
    originals_df = (
        files_df.groupBy("feed", "digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    status = (
        when(~feed_name.isin(*(feed.name for feed in UPLOADED)), "unknown_feed")
        .when(isnull("digest"), "empty")
        .when(isnull("records"), "refused")
        .otherwise("ok")
    )
    return files_df.join(
        enable_skew_join(originals_df), ["feed", "digest"], "left"
    ).select(
        "file_id",
        "feed",
        status.alias("status"),
        expr("coalesce(records.good, 0L)").alias("good_records"),
        expr("coalesce(records.total - records.good, 0L)").alias("malformed_records"),
        nullif("original", "file_id").alias("copy_of"),
    )


def _get_reader(feed: Feed) -> ModuleType:
    return json_text if feed is feeds.PRODUCTS else csv_text


def _as_uploads(files_df: DataFrame, folder: str, feed: Feed) -> DataFrame:
    path = col("_metadata.file_path")
    path_parts = split(regexp_replace(path, r"\A[^/]*+(//[^/]*+)?/", ""), "/")
    relative_parts = F.slice(
        path_parts,
        Location(files_df.sparkSession, folder).depth() + 1,
        F.size(path_parts),
    )
    metadata_columns = _build_upload_metadata(
        relative_parts, path, col("_metadata.file_modification_time"), feed
    )
    file_name = col("_metadata.file_name").alias("file_name")
    return files_df.select(*metadata_columns, file_name, col("value").alias("content"))


def _build_upload_metadata(
    relative_parts: Column, path: Column, modified_at: Column, feed: Feed
) -> list[Column]:
    """Build upload metadata columns. ``relative_parts`` is the path below the upload folder."""
    file_id_pattern = (
        rf"\A(0|-?[1-9]\d*)\.{'json' if feed is feeds.PRODUCTS else 'csv'}\z"
    )
    parsed_id = regexp_extract(
        array_join(relative_parts, "/"), file_id_pattern, 1
    ).try_cast("bigint")
    return [
        coalesce(parsed_id, xxhash64(path)).alias("file_id"),
        to_date(modified_at).alias("drop_date"),
        lit(feed.name).alias("feed"),
    ]
