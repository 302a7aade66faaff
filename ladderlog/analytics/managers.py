"""Cross-league manager analytics. Managers have no id, so they are matched by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.names import manager_key
from ladderlog.operators.columns import filter_not_null
from ladderlog.operators.components import connected_components
from ladderlog.operators.ordering import with_rank_counts_by_histogram
from ladderlog.operators.skew import (
    repartition_by_row_count,
    lowest,
    sum_aggregate,
    with_group_aggregates,
)
from ladderlog.reports.dashboard import aggregate_progress_totals
from ladderlog.schemas import LEAGUE_KEY, TEAM_KEY
from ladderlog.workspace import materialize


def _select_manager_teams(rosters: DataFrame) -> DataFrame:
    return filter_not_null(
        rosters.select(manager_key(), *LEAGUE_KEY, "id").toDF("manager", *TEAM_KEY),
        "manager",
    )


def manager_leaderboard(rosters: DataFrame, table: DataFrame) -> DataFrame:
    """Rank managers by progress points summed across all their teams."""
    points_cols = ["progress_points", "best_points"]
    teams = (
        filter_not_null(_select_manager_teams(rosters))
        .distinct()
        .join(aggregate_progress_totals(table), TEAM_KEY, "left")
    )
    managers = materialize(
        teams.groupBy("manager").agg(
            F.count("*").alias("teams"),
            F.count_distinct("league_id").alias("leagues"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in points_cols),
        )
    )
    ranked = with_rank_counts_by_histogram(
        managers, [], "progress_points", spread_by="manager"
    )
    return ranked.select(*managers.columns, (F.col("higher") + 1).alias("place"))


def similar_manager_names(rosters: DataFrame) -> DataFrame:
    """Find all pairs of manager names with a Levenshtein distance of 1.

    Uses single-character deletion variants to avoid a cross join. Two names differ by a
    substitution iff deleting the same position from both gives the same string, and by an insertion
    iff deleting a position from one gives the other. Both are equi-joins matching only true pairs.
    """
    managers = materialize(
        _select_manager_teams(rosters)
        .groupBy("manager")
        .agg(F.count_distinct("league_id").alias("leagues"))
    )
    name = F.col("manager")
    position = F.col("at")
    manager_struct = F.struct("manager", "leagues")
    deletion_variant = F.concat(
        F.left(name, position - 1), F.substr(name, position + 1)
    )
    variants = managers.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(name)))
    ).select(
        F.xxhash64(deletion_variant).alias("text"), "at", manager_struct.alias("one")
    )
    original_names = managers.select(
        F.xxhash64(name).alias("text"), manager_struct.alias("other")
    )

    (variant_count,) = managers.agg(F.zeroifnull(F.sum(F.length(name)))).first()

    def join_variants(other_df: DataFrame, join_keys: list[str]) -> DataFrame:
        # Force a sort-merge join: Spark estimates one variant per name and would broadcast them.
        left, right = (
            repartition_by_row_count(df, join_keys, variant_count)
            for df in (variants, other_df)
        )
        return left.join(right.hint("merge"), join_keys)

    substitutions = join_variants(
        variants.withColumnRenamed("one", "other"), ["text", "at"]
    )
    insertions = join_variants(original_names, ["text"])
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    pairs = (
        substitutions.filter(F.col("one") < F.col("other"))
        .unionByName(insertions)
        .select(
            first["manager"].alias("manager_a"),
            second["manager"].alias("manager_b"),
            first["leagues"].alias("leagues_a"),
            second["leagues"].alias("leagues_b"),
        )
    )
    # The join keys are hashes, so check the actual names to rule out collisions.
    return pairs.distinct().filter(F.levenshtein("manager_a", "manager_b", 1) == 1)


def league_networks(rosters: DataFrame) -> DataFrame:
    """Group leagues into connected components linked by shared managers.

    Each league gets an edge to its manager's lowest league id rather than to all of that manager's
    leagues, so the edge count is linear instead of quadratic for very common names.
    """
    memberships = (
        _select_manager_teams(rosters).select("manager", *LEAGUE_KEY).distinct()
    )
    edges = with_group_aggregates(
        memberships, ["manager"], spread_by="league_id", hub=lowest("league_id")
    )
    components = connected_components(edges.select("league_id", "hub")).toDF(
        *LEAGUE_KEY, "network_id"
    )
    leagues = (
        rosters.select(*LEAGUE_KEY)
        .distinct()
        .join(components, LEAGUE_KEY, "left")
        .withColumn("network_id", F.coalesce("network_id", "league_id"))
    )
    return with_group_aggregates(
        leagues,
        ["network_id"],
        spread_by="league_id",
        network_leagues=sum_aggregate(F.lit(1)),
    )
