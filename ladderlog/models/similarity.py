"""Approximate nearest neighbour search for teams in other leagues with similar weekly scores.

Profiles are partitioned by two-level k-means: first into regions, then within each region into
cells of a fixed target size. At both levels a query probes its nearest partition and any others
whose boundary is within its search radius, so queries near a boundary cost more.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.models.vectors import (
    NEIGHBOUR_SCHEMA,
    OTHER_TEAM_KEY,
    find_nearest_teams,
    select_partitions_to_probe,
)
from ladderlog.operators.calendar import Calendar
from ladderlog.operators.gameweeks import filter_scored, collect_season_series
from ladderlog.operators.ordering import top_per_group
from ladderlog.schemas import LEAGUE_KEY, TEAM_KEY
from ladderlog.workspace import materialize

# A region with more queries or candidates than this is split into multiple tiles.
_TILE_TEAMS = 20_000
_FALLBACK_REGION = -1


def similar_teams(
    table: DataFrame, calendar: Calendar, count: int = 5, min_gameweeks: int = 10
) -> DataFrame:
    """Find each team's `count` nearest neighbours in other leagues, by score profile.

    Only teams with at least `min_gameweeks` scores are included.
    """
    return nearest_profiles(build_score_profiles(table, calendar, min_gameweeks), count)


def build_score_profiles(
    table: DataFrame, calendar: Calendar, min_gameweeks: int
) -> DataFrame:
    """Build each team's vector of deviations from the gameweek mean, with 0 for missing scores."""
    scores = filter_scored(table)
    # One row per gameweek, so small enough to broadcast.
    gameweek_means = scores.groupBy("gameweek_no").agg(
        F.avg("event_total").alias("mean_points")
    )
    deviations = scores.join(F.broadcast(gameweek_means), "gameweek_no").withColumn(
        "edge", F.col("event_total") - F.col("mean_points")
    )
    return (
        collect_season_series(deviations, calendar, profile="edge")
        .where(F.array_size(F.array_compact("profile")) >= min_gameweeks)
        .withColumn("profile", F.transform("profile", F.zeroifnull))
    )


def nearest_profiles(profiles: DataFrame, count: int) -> DataFrame:
    """Find approximate nearest neighbours (about 90% recall) with exact Euclidean `distance`."""
    queries = materialize(_with_regions(materialize(profiles)))
    candidates = _members(queries, count)
    probes = queries.select(
        *TEAM_KEY,
        "profile",
        F.explode(F.array_append("regions", _FALLBACK_REGION)).alias("region"),
    )
    return _keep_nearest(_search_regions(probes, candidates, count), count)


def _keep_nearest(tile_results: DataFrame, count: int) -> DataFrame:
    """Merge the per-tile neighbour lists into each team's `count` nearest neighbours.

    These all lie in the `count` lists with the closest first entries, so only those are exploded.
    """
    top_lists = top_per_group(
        tile_results, TEAM_KEY, [F.col("nearest")[0]["distance"]], count
    )
    pairs = top_lists.select(*TEAM_KEY, F.inline("nearest"))
    nearest = top_per_group(pairs, TEAM_KEY, ["distance", *OTHER_TEAM_KEY], count)
    return nearest.select(*TEAM_KEY, "position", *OTHER_TEAM_KEY, "distance")


def _with_regions(profiles: DataFrame) -> DataFrame:
    """Add the `regions` to probe for each team, starting with its own."""
    team_count = profiles.count()
    if team_count == 0:
        return profiles.withColumn("regions", F.array(F.lit(0)))

    # Shuffling a team to a region costs as much as thousands of distance computations, so keep the
    # region count low. The centroids are broadcast and take 4 MB for ten billion teams.
    k_means = KMeans(
        k=2 + math.isqrt(team_count) // 8, initMode="random", maxIter=6, seed=1
    )
    model = k_means.fit(profiles.select(array_to_vector("profile").alias("features")))
    centroids = profiles.sparkSession.sparkContext.broadcast(
        np.array(model.clusterCenters())
    )

    @F.pandas_udf("array<int>")
    def select_regions(profile: pd.Series) -> pd.Series:
        team_indices, region_ids = select_partitions_to_probe(
            np.stack(profile), centroids.value
        )
        return pd.Series(
            np.split(region_ids, np.flatnonzero(np.diff(team_indices)) + 1)
        )

    return profiles.withColumn("regions", select_regions("profile"))


def _members(queries: DataFrame, count: int) -> DataFrame:
    """Select the candidate teams and assign each to one `region`.

    Any `2 * count` teams with at most `count` per league include `count` eligible neighbours for
    any query. Duplicate profiles are capped at that many without affecting the distances. A set of
    the same size forms the fallback region, which every query probes to get enough neighbours.
    """

    def limit_per_league(teams: DataFrame, group_keys: list[str]) -> DataFrame:
        return top_per_group(teams, [*group_keys, *LEAGUE_KEY], TEAM_KEY, count).drop(
            "position"
        )

    assigned = queries.select(*TEAM_KEY, "profile", F.col("regions")[0].alias("region"))
    capped = top_per_group(
        limit_per_league(assigned, ["profile"]), ["profile"], TEAM_KEY, 2 * count
    )
    candidates = materialize(capped.drop("position"))
    fallback_teams = (
        limit_per_league(candidates.select(*TEAM_KEY), [])
        .orderBy(*TEAM_KEY)
        .limit(2 * count)
    )
    fallback_lookup = F.broadcast(
        fallback_teams.withColumn("reserve", F.lit(_FALLBACK_REGION))
    )
    return candidates.join(fallback_lookup, TEAM_KEY, "left").select(
        *TEAM_KEY, "profile", F.coalesce("reserve", "region").alias("region")
    )


def _search_regions(probes: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Run the neighbour search per region, in tiles whose size is bounded regardless of skew.

    Probes are hash-partitioned across a region's tile `rows` and candidates across its `columns`,
    so each pair falls in exactly one tile. The table of grid dimensions has one row per region.
    """

    def count_buckets(teams: DataFrame, output_col: str) -> DataFrame:
        return teams.groupBy("region").agg(
            F.ceil(F.count("*") / _TILE_TEAMS).alias(output_col)
        )

    grid_sizes = count_buckets(probes, "rows").join(
        count_buckets(candidates, "columns"), "region"
    )
    grid = F.broadcast(materialize(grid_sizes))

    def group_by_tile(
        teams: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            teams.join(grid, "region")
            .withColumn(hashed_axis, F.pmod(F.xxhash64(*TEAM_KEY), F.col(hashed_axis)))
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)),
            )
            .select(
                *(
                    F.col(name).alias(name)
                    for name in [*TEAM_KEY, "profile", *grid.columns]
                )
            )
            .groupBy(*grid.columns)
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return find_nearest_teams(tile_queries, tile_candidates, count)

    tiles = group_by_tile(probes, "rows", "columns").cogroup(
        group_by_tile(candidates, "columns", "rows")
    )
    return tiles.applyInArrow(search_tile, NEIGHBOUR_SCHEMA)
