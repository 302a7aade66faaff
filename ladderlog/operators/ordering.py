"""Ordered operations within groups: top-N, row numbers, ranks, running aggregates and streaks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName
from ladderlog.operators.skew import (
    MergeableAggregate,
    apply_by_group_size,
    salted_join,
    sum_aggregate,
)
from ladderlog.workspace import materialize

SortOrder = list[ColumnOrName]
# `with_preceding_aggregates` with `group` bound: takes a DataFrame, an order and named aggregates.
PrecedingAggregator = Callable[..., DataFrame]


def top_per_group(
    rows: DataFrame, group: list[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their row number in `position`.

    Spark also applies the limit before the shuffle, so skewed groups are reduced map-side.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = rows.withColumn("position", position).filter(F.col("position") <= count)
    return top_rows.withColumn("position", F.col("position").cast("long"))


def first_per_group(rows: DataFrame, group: list[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1).drop("position")


def with_row_numbers(
    rows: DataFrame, group: list[str], **orders: SortOrder
) -> DataFrame:
    """Add a 1-based row number within each group for each named sort order, handling skew.

    The sort orders must have no ties. `rows` is scanned more than once.
    """

    def number_by_window(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group)
        return small_groups.withColumns(
            {
                name: F.row_number().over(window.orderBy(*order)).cast("long")
                for name, order in orders.items()
            }
        )

    def number_by_slice(large_groups: DataFrame) -> DataFrame:
        for name, order in orders.items():
            large_groups = _aggregate_preceding_by_slice(
                large_groups, group, order, {name: sum_aggregate(F.lit(1))}
            )
            large_groups = large_groups.withColumn(name, F.zeroifnull(name) + 1)
        return large_groups

    return apply_by_group_size(
        rows, group, small=number_by_window, large=number_by_slice
    )


def with_preceding_aggregates(
    rows: DataFrame, group: list[str], order: SortOrder, **folds: MergeableAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the first row.

    Ties are ordered arbitrarily. `rows` is scanned more than once.
    """
    return apply_by_group_size(
        rows,
        group,
        small=lambda df: _aggregate_preceding_by_window(df, group, order, folds),
        large=lambda df: _aggregate_preceding_by_slice(df, group, order, folds),
    )


def apply_ordered_by_group(
    rows: DataFrame,
    group: list[str],
    transform: Callable[[DataFrame, PrecedingAggregator], DataFrame],
) -> DataFrame:
    """Apply a per-group `transform` that reads preceding rows only via a `PrecedingAggregator`.

    Small groups need one shuffle for all steps. Large groups are range-partitioned at each step.
    """

    def make_aggregator(strategy: Callable) -> PrecedingAggregator:
        return lambda df, order, **folds: strategy(df, group, order, folds)

    return apply_by_group_size(
        rows,
        group,
        small=lambda df: transform(df, make_aggregator(_aggregate_preceding_by_window)),
        large=lambda df: transform(df, make_aggregator(_aggregate_preceding_by_slice)),
    )


def _aggregate_preceding_by_window(
    rows: DataFrame,
    group: list[str],
    order: SortOrder,
    folds: dict[str, MergeableAggregate],
) -> DataFrame:
    window = _preceding_rows_window(group, order)
    return rows.withColumns(
        {name: agg.of_rows().over(window) for name, agg in folds.items()}
    )


def _preceding_rows_window(group: list[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding_by_slice(
    rows: DataFrame,
    group: list[str],
    order: SortOrder,
    folds: dict[str, MergeableAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition (slice), then merge in preceding slices."""
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_slices = _preceding_rows_window(group, ["_slice"])
    prefix_struct = F.struct(
        *(
            agg.of_parts().over(preceding_slices).alias(name)
            for name, agg in folds.items()
        )
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per slice remains.
    prefix_aggregates = (
        partitioned.groupBy(*group, "_slice")
        .agg(
            prefix_struct.alias("_carried"),
            F.count("_slice").over(preceding_slices).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
    )
    slice_window = _preceding_rows_window([*group, "_slice"], order)
    return partitioned.join(
        F.broadcast(prefix_aggregates), [*group, "_slice"], "left"
    ).select(
        *rows.columns,
        *(
            agg.combine(
                F.col("_carried")[name], agg.of_rows().over(slice_window)
            ).alias(name)
            for name, agg in folds.items()
        ),
    )


def with_rank_counts(rows: DataFrame, group: list[str], score_col: str) -> DataFrame:
    """Add counts of the rows in the same group with a `lower`, `equal` and `higher` score.

    `equal` includes the row itself. Scores must not be null. `rows` is scanned more than once.
    """
    return apply_by_group_size(
        rows,
        group,
        small=lambda df: df.withColumns(_rank_counts(group, score_col, F.lit(1))),
        large=lambda df: with_rank_counts_by_histogram(df, group, score_col),
    )


def with_rank_counts_by_histogram(
    rows: DataFrame,
    group: list[str],
    score_col: str,
    spread_by: ColumnOrName = "league_entry",
) -> DataFrame:
    """Compute `with_rank_counts` from a score histogram, for groups known to be large.

    The window processes one row per distinct score, and scores have low cardinality regardless of
    the number of teams.
    """
    histogram = rows.groupBy(*group, score_col).count()
    counts = histogram.withColumns(_rank_counts(group, score_col, F.col("count"))).drop(
        "count"
    )
    return salted_join(rows, counts, [*group, score_col], spread_by=spread_by)


def _rank_counts(group: list[str], score_col: str, weight: Column) -> dict[str, Column]:
    def sum_weights_between(start: int, end: int) -> Column:
        window = Window.partitionBy(*group).orderBy(score_col).rangeBetween(start, end)
        return F.sum(weight).over(window)

    equal = sum_weights_between(Window.currentRow, Window.currentRow)
    cumulative = sum_weights_between(Window.unboundedPreceding, Window.currentRow)
    total = sum_weights_between(Window.unboundedPreceding, Window.unboundedFollowing)
    return {"lower": cumulative - equal, "equal": equal, "higher": total - cumulative}


def streak_key(group: list[str], step: str) -> Column:
    """Return a gaps-and-islands key identifying each run of consecutive `step` values in a group."""
    return F.col(step) - F.row_number().over(Window.partitionBy(*group).orderBy(step))
