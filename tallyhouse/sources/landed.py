"""Readers for feeds landed as Parquet, one dataset per feed."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Location
from tallyhouse.runtime import configure_session
from tallyhouse.schema.columns import to_ddl
from tallyhouse.schema.feeds import Feed


class FeedSource(Protocol):
    """Interface through which jobs read raw feeds."""

    def read(self, feed: Feed) -> DataFrame:
        """Return all delivered rows of a feed, with its declared columns."""


class LandedFeeds:
    """A landing folder that stores each feed as a ``<table>.parquet`` file or folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, feed: Feed) -> str:
        """Return the path to a feed's dataset."""
        return f"{self.folder}/{feed.table}.parquet"

    def has(self, feed: Feed) -> bool:
        """Return whether a feed's dataset exists."""
        return Location(self.spark, self.path(feed)).exists()

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed with its declared schema."""
        return self.spark.read.schema(to_ddl(feed.columns)).parquet(self.path(feed))

    def read_each(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Read several feeds and return their DataFrames, keyed by feed."""
        return {feed: self.read(feed) for feed in feeds}

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed. Each drop must land atomically, as one file or one renamed folder."""
        reader = self.spark.readStream.schema(to_ddl(feed.columns))
        return reader.parquet(self.path(feed), recursiveFileLookup=True)
