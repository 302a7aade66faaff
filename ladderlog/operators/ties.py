"""Tie-breaking rules for deduplicating a team's standings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DESCENDING_COLUMNS = ["updated_at", "total"]
_ASCENDING_COLUMNS = [
    "event_total",
    "last_rank",
    "rank",
    "rank_sort",
    "entry_name",
    "player_name",
]


def standing_order(df: DataFrame) -> list[Column]:
    """Return the sort order: `updated_at` and `total` descending, the rest ascending, nulls last.

    Only columns present in `df` are used, so a job that needs no names never reads them.
    """
    columns = set(df.columns)
    return [
        *(F.desc_nulls_last(name) for name in _DESCENDING_COLUMNS if name in columns),
        *(F.asc_nulls_last(name) for name in _ASCENDING_COLUMNS if name in columns),
    ]


def standing_sort_key(df: DataFrame) -> Column:
    """Encode `standing_order` over numeric columns as a struct whose maximum ranks first."""
    columns = set(df.columns)
    return F.struct(
        *(name for name in _DESCENDING_COLUMNS if name in columns),
        *(
            F.bitwise_not(name).alias(name)
            for name in _ASCENDING_COLUMNS
            if name in columns
        ),
    )
