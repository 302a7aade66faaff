"""Change detection between two versions of a keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.skew import repartition_by_row_count, get_rows_per_task

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "kept"


def compare_tables(old_df: DataFrame, new_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key in either table, with its `change` type and `old` and `new` structs.

    `old_df` is counted to size the partitions, so it should be stored or materialized.
    """
    value_struct = F.struct(*(name for name in new_df.columns if name not in keys))
    combined = old_df.select(*keys, value_struct.alias("old")).unionByName(
        new_df.select(*keys, value_struct.alias("new")), allowMissingColumns=True
    )
    row_count = 2 * old_df.count()
    if row_count > get_rows_per_task(old_df.sparkSession):
        # Range partitioning keeps adjacent keys together, which compresses much better.
        combined = repartition_by_row_count(combined, keys, row_count, in_ranges=True)
    aggregates = (
        F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")
    )
    pairs = combined.groupBy(*keys).agg(*aggregates)
    change_type = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.col("new").isNull(), DELETED)
        .when(F.col("old").eqNullSafe(F.col("new")), UNCHANGED)
        .otherwise(UPDATED)
    )
    return pairs.withColumn("change", change_type)


def with_change_type(
    old_df: DataFrame, new_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Mark each row of `new_df` as inserted, updated or unchanged relative to `old_df`."""
    current_rows = compare_tables(old_df, new_df, keys).filter(F.col("new").isNotNull())
    return current_rows.select(*keys, "new.*", "change")
