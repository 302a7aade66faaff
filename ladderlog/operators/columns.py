"""Projections and filters by column name."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring any that are missing from `df`."""
    existing_columns = set(df.columns)
    return df.select(*(name for name in columns if name in existing_columns))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns (all columns by default).

    Unlike `dropna`, this is pushed down to the Parquet scan and gives the optimizer not-null
    constraints.
    """
    for name in columns or df.columns:
        df = df.where(F.isnotnull(name))
    return df


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns with an empty name, such as an exported pandas index."""
    return df.drop("")
