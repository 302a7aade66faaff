"""Skew-aware joins, aggregations and repartitioning.

Most leagues have a handful of teams, but an open league can hold a third of all rows. A window or
an unsalted join keyed on league, snapshot or league gameweek would send all of those to one task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName

# Approximate row count above which a group is split across multiple tasks.
LARGE_GROUP_SETTING = "spark.ladderlog.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 50_000
# The keys of large groups are broadcast; this limit keeps the broadcast to a few megabytes.
MAX_LISTED_GROUPS = 100_000
# Target number of rows for one task to sort or aggregate.
TASK_ROWS_SETTING = "spark.ladderlog.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

_SAMPLE_ROWS_PER_ESTIMATE = 200
_SALT_BUCKETS = 1_024
_TEAM_BLOCK_BITS = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed in two phases: partial aggregation, then a merge."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    def of_rows(self) -> Column:
        return self.aggregate(self.value)

    def of_parts(self) -> Column:
        return self.aggregate(self.of_rows())


def max_aggregate(column: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(column, F.max, F.greatest)


def lowest(column: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(column, F.min, F.least)


def sum_aggregate(column: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: list[str], row_count: int, *, in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys`, deriving the number of partitions from the estimated `row_count`.

    Adaptive query execution only coalesces partitions, and sizes them by compressed bytes, which
    greatly underestimates the in-memory size of rows this narrow.

    `in_ranges` keeps rows with the same first key in as few partitions as can hold them.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= 1:
        return df.repartition(*(keys[:1] if in_ranges else keys))
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def with_group_aggregates(
    df: DataFrame,
    group: list[str],
    *,
    source: DataFrame | None = None,
    spread_by: ColumnOrName | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window aggregate but salted to handle skew.

    By default the salt is derived from the team id, so `df` should have few rows per team. Adjacent
    ids share a salt, so a small league tends to stay in one bucket while a large one spans many.

    Aggregates are computed over `source` if given. Groups missing from `source` get null, but any
    group it contains must include every team that the group has in `df`.
    """
    if spread_by is None:
        spread_by = F.shiftright("league_entry", _TEAM_BLOCK_BITS)
    salt = F.pmod(F.xxhash64(spread_by), F.lit(_SALT_BUCKETS))
    group_window = Window.partitionBy(*group)
    aggregated = (
        (df if source is None else source)
        .groupBy(*group, salt.alias("_salt"))
        .agg(
            *(
                agg.of_parts().over(group_window).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    joined = df.withColumn("_salt", salt).join(aggregated, [*group, "_salt"], "left")
    return joined.select(*df.columns, *aggregates)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName = "league_entry",
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of `df` in proportion to its size.

    Only the lookup rows of hot keys are replicated. Detecting those keys triggers a Spark job, so
    `df` should be stored or materialized. If there are too many to broadcast, every unlisted key
    gets as many salt buckets as the smallest listed one.
    """
    hot_keys, _ = _find_large_groups(df, join_keys)
    if hot_keys.num_rows:
        default_tasks = (
            pc.min(hot_keys["_tasks"]).as_py()
            if hot_keys.num_rows == MAX_LISTED_GROUPS
            else 1
        )
        df, lookup = (
            _with_task_counts(side, hot_keys, join_keys, default_tasks)
            for side in (df, lookup)
        )
        # The input partition id distributes even identical rows and is stable across task retries.
        row_salt = F.pmod(
            F.xxhash64(spread_by, F.spark_partition_id()), F.col("_tasks")
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1))
        df = df.withColumn("_salt", row_salt).drop("_tasks")
        lookup = lookup.withColumn("_salt", exploded_salts).drop("_tasks")
        join_keys = [*join_keys, "_salt"]
    joined = df.join(lookup, join_keys, how)
    return joined.select(*df.columns, *joined.drop(*df.columns).columns).drop("_salt")


def apply_by_group_size(
    df: DataFrame,
    group: list[str],
    *,
    small: Transform,
    large: Transform,
    in_ranges: bool = False,
) -> DataFrame:
    """Apply `small` to groups that fit in one task and the equivalent `large` to the rest.

    The input to `small` is already partitioned by group, so it needs no additional shuffle.

    Estimating group sizes triggers a Spark job, so `df` should be stored or materialized. If there
    are too many large groups to broadcast their keys, `large` is applied to every group.
    """
    hot_keys, row_count = _find_large_groups(df, group)
    if hot_keys.num_rows == 0:
        return small(
            repartition_by_row_count(df, group, row_count, in_ranges=in_ranges)
        )
    if hot_keys.num_rows == MAX_LISTED_GROUPS:
        return large(df)
    annotated = _with_task_counts(df, hot_keys, group)
    is_small = F.col("_tasks") == 1
    small_groups = annotated.filter(is_small).drop("_tasks")
    return small(
        repartition_by_row_count(small_groups, group, row_count, in_ranges=in_ranges)
    ).unionByName(large(annotated.filter(~is_small).drop("_tasks")))


def apply_by_group_size_clustered(
    df: DataFrame, group: list[str], *, small: Transform, large: Transform
) -> DataFrame:
    """Run `apply_by_group_size`, clustering the result by the first group column.

    Each task holds few values of that column, so a write partitioned by it needs no extra shuffle.
    """

    def apply_and_rebalance(large_groups: DataFrame) -> DataFrame:
        return large(large_groups).hint("rebalance", group[0])

    return apply_by_group_size(
        df, group, small=small, large=apply_and_rebalance, in_ranges=True
    )


def apply_with_single_shuffle(
    df: DataFrame, group: list[str], transform: Transform
) -> DataFrame:
    """Apply a `transform` whose steps all operate within a group, shuffling small groups once.

    Large groups still shuffle at every step, so that each step can reduce them map-side first.
    """
    return apply_by_group_size(df, group, small=transform, large=transform)


def _find_large_groups(df: DataFrame, group: list[str]) -> tuple[pa.Table, int]:
    """Return the largest oversized groups' keys and required `_tasks`, plus the total row count.

    Sizes are estimated from a sample. They affect only the execution strategy, never the result.
    """
    threshold = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_ESTIMATE / threshold)
    task_count = F.ceil(F.count("*") / (fraction * threshold)).alias("_tasks")
    sample = df.select(*group).sample(fraction, seed=0)
    sizes = sample.groupingSets([group, []], *group).agg(
        task_count, (F.grouping_id() > 0).alias("_all")
    )
    large_groups = sizes.filter(F.col("_tasks") > 1).orderBy(
        F.desc("_all"), F.desc("_tasks")
    )
    # The first row, if any, is the grand total across all groups.
    estimates = large_groups.limit(1 + MAX_LISTED_GROUPS).toArrow().drop_columns("_all")
    if estimates.num_rows == 0:
        return estimates, 0
    return estimates.slice(1), estimates["_tasks"][0].as_py() * threshold


def _with_task_counts(
    df: DataFrame, hot: pa.Table, keys: list[str], default_tasks: int = 1
) -> DataFrame:
    task_counts = df.sparkSession.createDataFrame(hot).toDF(
        *(f"_hot_{key}" for key in keys), "_tasks"
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    joined = df.join(F.broadcast(task_counts), join_condition, "left")
    return joined.select(
        *df.columns, F.coalesce("_tasks", F.lit(default_tasks)).alias("_tasks")
    )
