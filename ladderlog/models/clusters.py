"""Cluster teams by scoring level, consistency and frequency of rank changes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.functions.labels import BLANK
from ladderlog.operators.gameweeks import filter_scored, repartition_and_group_by_team
from ladderlog.schemas import TEAM_KEY
from ladderlog.workspace import materialize

_FEATURE_COLUMNS = ["median_points", "spread_points", "move_share"]


def cluster_teams(
    table: DataFrame, n_clusters: int = 5, min_gameweeks: int = 10
) -> DataFrame:
    """Return each team's features and its k-means `cluster`, fitted on standardised features.

    Teams with fewer than `min_gameweeks` scored gameweeks are excluded. Median and interquartile
    range are used so that a single erroneous score does not create its own cluster.
    """
    quartiles = F.percentile("event_total", [0.25, 0.5, 0.75])
    teams = materialize(
        repartition_and_group_by_team(filter_scored(table))
        .agg(
            F.count("*").alias("gameweeks"),
            quartiles[1].alias("median_points"),
            (quartiles[2] - quartiles[0]).alias("spread_points"),
            F.avg((F.col("progress") != BLANK).cast("double")).alias("move_share"),
        )
        .filter(F.col("gameweeks") >= min_gameweeks)
        .withColumn("traits", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    if teams.isEmpty():
        return teams.select(*TEAM_KEY, *_FEATURE_COLUMNS, F.lit(0).alias("cluster"))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(teams).transform(teams)
    model = KMeans(
        k=n_clusters, predictionCol="cluster", maxIter=30, tol=0.01, seed=1
    ).fit(scaled)
    return model.transform(scaled).select(*TEAM_KEY, *_FEATURE_COLUMNS, "cluster")
