"""NumPy kernels that the nearest neighbour search runs on executors."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ladderlog.schemas import TEAM_KEY

OTHER_TEAM_KEY = ["other_league_id", "other_league_entry"]
NEIGHBOUR_SCHEMA = (
    "league_id bigint, league_entry bigint, "
    "nearest array<struct<other_league_id bigint, other_league_entry bigint, distance double>>"
)

# Approximate number of distances computed per block, chosen to fit in the CPU cache.
_BLOCK_SIZE = 100_000
_MIN_BLOCK_POINTS = 16
_TEAMS_PER_CELL = 200
_KMEANS_ITERATIONS = 4
# A neighbour at distance r lies about r / sqrt(dimensions) away along any one direction, and up to
# sqrt(2 log k) times that along one of k directions. The search radius is this fraction of the
# latter; partitions whose boundary is within it are probed.
_SEARCH_RADIUS_FACTOR = 0.75


def to_profile_matrix(teams: pa.Table) -> np.ndarray:
    """Convert the `profile` column of a non-empty table to a matrix with one row per team."""
    return (
        teams["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(teams.num_rows, -1)
    )


def find_nearest_indices(
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
    groups: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the indices of each query's `count` nearest candidates in order, padded with -1.

    If `groups` gives the query and candidate group ids, candidates in a query's group are excluded.
    """
    half_sq_norms = (candidates**2).sum(axis=1) / 2
    block_rows = max(_MIN_BLOCK_POINTS, _BLOCK_SIZE // len(candidates))
    nearest = np.empty((len(queries), count), dtype=np.int32)
    for start in range(0, len(queries), block_rows):
        block = slice(start, start + block_rows)
        # Equals -0.5 * squared distance, up to a term that is constant across candidates.
        similarity = queries[block] @ candidates.T
        similarity -= half_sq_norms
        if groups is not None:
            similarity[groups[0][block, None] == groups[1]] = -np.inf
        row_indices = np.arange(len(similarity))
        # For a small `count`, repeated argmax is several times faster than argpartition.
        for rank in range(count):
            best = similarity.argmax(axis=1)
            nearest[block, rank] = np.where(
                similarity[row_indices, best] > -np.inf, best, -1
            )
            similarity[row_indices, best] = -np.inf
    return nearest


def select_partitions_to_probe(
    queries: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of query indices and partitions to probe, ordered by query.

    Each query's nearest partition comes first, followed by the others within its search radius.
    The hyperplane bisecting a partition's centroid and the query's nearest centroid gives a lower
    bound on the distance to that partition's members. The distance to the nearest centroid is used
    to estimate the distance to the query's neighbours.
    """
    pairs, sq_norms = [], (centroids**2).sum(axis=1)

    def compute_squared_distances(block: np.ndarray) -> np.ndarray:
        return np.maximum(
            (block**2).sum(axis=1)[:, None] - 2 * block @ centroids.T + sq_norms, 0
        )

    block_rows = max(_MIN_BLOCK_POINTS, _BLOCK_SIZE // len(centroids))
    for start in range(0, len(queries), block_rows):
        sq_distances = compute_squared_distances(queries[start : start + block_rows])
        nearest = sq_distances.argmin(axis=1)
        min_sq_distances = sq_distances.min(axis=1, keepdims=True)
        radius = _SEARCH_RADIUS_FACTOR * np.sqrt(
            2 * np.log1p(len(centroids)) * min_sq_distances / queries.shape[1]
        )
        centroid_distances = np.sqrt(compute_squared_distances(centroids[nearest]))
        query_indices, partition_ids = np.nonzero(
            sq_distances - min_sq_distances <= 2 * centroid_distances * radius
        )
        order = np.lexsort((partition_ids != nearest[query_indices], query_indices))
        pairs.append(np.stack([start + query_indices[order], partition_ids[order]]))
    return tuple(np.concatenate(pairs, axis=1))


def find_nearest_in_cells(
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
    groups: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate `find_nearest_indices` by probing only nearby cells, and also return distances."""
    centroids, cell_ids = _fit_kmeans_cells(candidates)
    nearest = np.full((len(queries), count), -1)
    distances = np.full((len(queries), count), np.inf)

    def update_nearest(
        query_indices: np.ndarray, candidate_indices: np.ndarray
    ) -> None:
        query_groups = groups[0][query_indices]
        candidate_groups = groups[1][candidate_indices]
        local_indices = find_nearest_indices(
            queries[query_indices],
            candidates[candidate_indices],
            count,
            (query_groups, candidate_groups),
        )
        global_indices = np.where(
            local_indices >= 0, candidate_indices[local_indices], -1
        )
        pair_distances = np.linalg.norm(
            queries[query_indices, None] - candidates[global_indices], axis=2
        )
        pair_distances = np.hstack(
            [
                distances[query_indices],
                np.where(local_indices >= 0, pair_distances, np.inf),
            ]
        )
        best = pair_distances.argsort(axis=1, kind="stable")[:, :count]
        nearest[query_indices] = np.take_along_axis(
            np.hstack([nearest[query_indices], global_indices]), best, axis=1
        )
        distances[query_indices] = np.take_along_axis(pair_distances, best, axis=1)

    probe_queries, probe_cells = select_partitions_to_probe(queries, centroids)
    for cell in np.unique(probe_cells):
        update_nearest(
            probe_queries[probe_cells == cell], np.flatnonzero(cell_ids == cell)
        )
    # The probed cells may be dominated by a query's own group. Fall back to an exhaustive search
    # for queries with too few neighbours.
    incomplete = np.flatnonzero(nearest[:, -1] < 0)
    nearest[incomplete], distances[incomplete] = -1, np.inf
    update_nearest(incomplete, np.arange(len(candidates)))
    return nearest, distances


def _fit_kmeans_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means cells of about `_TEAMS_PER_CELL` points and return centroids and assignments."""
    centroids = points[::_TEAMS_PER_CELL]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = find_nearest_indices(points, centroids, 1)[:, 0]
        _, cell_ids, sizes = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        sums = np.column_stack(
            [np.bincount(cell_ids, weights=values) for values in points.T]
        )
        centroids = sums / sizes[:, None]
    return centroids, cell_ids


def find_nearest_teams(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Find each query team's `count` nearest candidates in other leagues, with exact distances."""
    query_indices = candidate_indices = np.empty(0, dtype=int)
    pair_distances = np.empty(0)
    if queries.num_rows and candidates.num_rows:
        # Sort so that the cells are deterministic regardless of row order after the shuffle.
        candidates = candidates.sort_by([(name, "ascending") for name in TEAM_KEY])
        query_vectors = to_profile_matrix(queries)
        candidate_vectors = to_profile_matrix(candidates)
        query_leagues = queries["league_id"].to_numpy()
        candidate_leagues = candidates["league_id"].to_numpy()
        nearest, distances = find_nearest_in_cells(
            query_vectors, candidate_vectors, count, (query_leagues, candidate_leagues)
        )
        query_indices, ranks = np.nonzero(nearest >= 0)
        candidate_indices, pair_distances = (
            nearest[query_indices, ranks],
            distances[query_indices, ranks],
        )
    neighbour_ids = [
        candidates[name].to_numpy()[candidate_indices] for name in TEAM_KEY
    ]
    neighbours = pa.StructArray.from_arrays(
        [*neighbour_ids, pair_distances], [*OTHER_TEAM_KEY, "distance"]
    )
    matched_indices, offsets = np.unique(query_indices, return_index=True)
    neighbour_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(query_indices)), neighbours
    )
    return (
        queries.select(TEAM_KEY)
        .take(matched_indices)
        .append_column("nearest", neighbour_lists)
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
