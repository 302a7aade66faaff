"""Approximate nearest neighbour search using LSH collision counting.

Vectors are sorted along each of several random projections. A query defines a window around its
own value on every projection and widens all windows iteratively, which simulates rehashing at a
larger radius. Exact distances are computed for vectors that fall into enough windows. See Huang et
al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (VLDB 2015).

Vectors are hash-partitioned into shards by id, so duplicate embeddings do not cause skew. Queries
are partitioned into blocks, and each block is paired with every shard. Neither side is broadcast.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.ordering import top_per_group

# Minimum radius growth factor per iteration. The radius is capped at the current k-th distance.
_MIN_GROWTH = 1.25
# Floating-point error allowed between projections of identical vectors, relative to their norm.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for search accuracy and task size.

    Each window has a half-width of `window_radii` times the search radius. `miss_rate` is the
    probability that a vector at exactly that radius stays below the collision threshold; closer
    vectors are missed less often.
    """

    projections: int = 128
    window_radii: float = 1.5
    miss_rate: float = 0.05
    shard_vectors: int = 8_192
    block_queries: int = 4_096
    seed: int = 0

    @property
    def collision_threshold(self) -> int:
        collision_prob = math.erf(self.window_radii / math.sqrt(2))
        mean = self.projections * collision_prob
        distribution = NormalDist(mean, math.sqrt(mean * (1 - collision_prob)))
        return max(1, round(distribution.inv_cdf(self.miss_rate)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `count` approximate nearest neighbours per query, or all vectors if there are fewer.

    Both inputs must have `vec_id` and `embedding` columns. The result has `query_id`, a 1-based
    `rank`, `vec_id` and the exact Euclidean `distance`. Ties are broken by ascending id.

    Rows are dropped if their id is null or their vector is null, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate ids are collapsed
    to their minimum distance, and matches on the query's own id are excluded.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / settings.shard_vectors))
    num_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, count, settings)

    index_df = vectors.select(
        "*", hash_bucket(num_shards), explode_buckets(num_blocks), F.lit(False)
    )
    query_df = queries.select(
        "*", explode_buckets(num_shards), hash_bucket(num_blocks), F.lit(True)
    )
    candidates_df = (
        index_df.union(query_df)
        .toDF("vec_id", "embedding", "shard", "block", "is_query")
        .groupBy("shard", "block", F.size("embedding"))
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, distance double")
    )
    top_k_df = top_per_group(candidates_df, ["query_id"], ["distance", "vec_id"], count)
    rank = F.col("position").cast("int").alias("rank")
    return top_k_df.select("query_id", rank, "vec_id", "distance")


class CollisionIndex:
    """LSH index over one shard's vectors, sorted along each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        shape = (settings.projections, vectors.shape[1])
        self._lines = np.random.default_rng(settings.seed).standard_normal(shape)
        projected = self._lines @ vectors.T
        order = projected.argsort(axis=1)
        self._members = memoryview(order.astype(np.min_scalar_type(len(ids))).ravel())
        self._places = self._on_lines(
            np.take_along_axis(projected, order, axis=1)
        ).ravel()

    def search(
        self, query: np.ndarray, query_id: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow the radius to cover `count` neighbours; return all candidate ids and distances."""
        size = len(self._ids)
        threshold = self._settings.collision_threshold
        centres = (self._lines @ query)[:, None]
        starts = ends = self._places.searchsorted(self._on_lines(centres))[:, 0]
        collisions = np.zeros(size, int)
        distances = np.full(size, np.nan)
        is_eligible = self._ids != query_id
        radius = self._first_radius(centres[:, 0], starts)

        while True:
            offsets = self._settings.window_radii * radius * np.array([-1, 1])
            new_starts, new_ends = self._places.searchsorted(
                self._on_lines(centres + offsets)
            ).T
            new_hits = self._between(
                np.append(new_starts, ends), np.append(starts, new_ends)
            )
            collisions += np.bincount(new_hits, minlength=size)
            starts, ends = new_starts, new_ends

            is_candidate = is_eligible & (collisions >= threshold)
            is_new = is_candidate & np.isnan(distances)
            distances[is_new] = np.sqrt(
                np.square(self._vectors[is_new] - query).sum(axis=1)
            )
            candidate_ids = self._ids[is_candidate]
            candidate_distances = distances[is_candidate]
            _, top_distances = _select_top_k(candidate_ids, candidate_distances, count)
            kth_distance = top_distances[-1] if len(top_distances) == count else np.inf
            if not radius < kth_distance or collisions.min() >= threshold:
                return candidate_ids, candidate_distances

            # Skip to the radius where the vectors with most collisions should reach the threshold.
            cutoff_idx = max(size - count - 1, 0)
            cutoff_count = max(np.partition(collisions, cutoff_idx)[cutoff_idx], 1)
            growth = max(
                _MIN_GROWTH, self._reach_for(threshold) / self._reach_for(cutoff_count)
            )
            radius = min(radius * growth, kth_distance)

    def _reach_for(self, collisions: int) -> float:
        """Estimate the ratio of window half-width to vector distance for a collision count."""
        return NormalDist().inv_cdf(
            (1 + collisions / (self._settings.projections + 1)) / 2
        )

    def _first_radius(self, centres: np.ndarray, indices: np.ndarray) -> float:
        """Return the median projected gap to the next vector, well below its true distance."""
        gaps = np.abs(
            self._places.imag[np.minimum(indices, len(self._places) - 1)] - centres
        )
        return max(
            np.median(gaps),
            _ROUNDING_TOLERANCE * np.abs(centres).max(),
            np.finfo(float).tiny,
        )

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the vector indices in the given ranges.

        A memoryview is much cheaper to slice than an array, and each iteration needs hundreds of
        slices.
        """
        slices = [
            self._members[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.frombuffer(b"".join(slices), self._members.format)

    @staticmethod
    def _on_lines(values: np.ndarray) -> np.ndarray:
        """Encode (projection index, value) as complex numbers so one binary search covers all."""
        pairs = np.empty(values.shape, complex)
        pairs.real, pairs.imag = np.arange(len(values))[:, None], values
        return pairs


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _search_tile(tile: pa.Table, count: int, settings: SearchSettings) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    flat_values = tile["embedding"].combine_chunks().flatten().to_numpy()
    vectors = flat_values.astype(float).reshape(tile.num_rows, -1)

    top_k: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if is_query.any() and not is_query.all():
        index = CollisionIndex(ids[~is_query], vectors[~is_query], settings)
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            candidates = index.search(query, query_id, count)
            if query_id in top_k:
                candidates = map(np.append, top_k[query_id], candidates)
            top_k[query_id] = _select_top_k(*candidates, count)

    top_ids = [vec_ids for vec_ids, _ in top_k.values()]
    return pa.table(
        {
            "query_id": np.fromiter(top_k, np.int64).repeat(
                [len(vec_ids) for vec_ids in top_ids]
            ),
            "vec_id": pa.chunked_array(top_ids, pa.int64()).combine_chunks(),
            "distance": np.concatenate(
                [[], *(distances for _, distances in top_k.values())]
            ),
        }
    )


def _select_top_k(
    ids: np.ndarray, distances: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:count]]
    return ids[top_indices], distances[top_indices]
