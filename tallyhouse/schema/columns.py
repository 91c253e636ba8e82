"""Helpers for column definitions, which map column names to Spark SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingColumnsError


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_label: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing from ``df``."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{dataset_label} lack the columns: {', '.join(missing)}"
        )
