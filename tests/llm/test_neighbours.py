"""Tests comparing approximate nearest neighbour search with brute force."""

import math

import numpy as np
import pytest

from ladderlog.llm import queries
from ladderlog.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from tests.llm.support import stored, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_df, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10 and assert exact ranks and distances. IDs are row indices into `vectors`."""
    rows, hits = collect_sorted_rows(result_df), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, distance in rows:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert vec_id != query_id and distance == pytest.approx(
            distances[vec_id], rel=1e-12
        )
        hits += distances[vec_id] <= np.sort(distances)[10]
    return hits / len(rows)


@pytest.mark.parametrize("scale", [1e-20, 1e20])
def test_recall_across_multiple_shards_and_blocks(spark, scale):
    vectors = (np.random.default_rng(1).standard_normal((3_000, 48)) * scale).astype(
        np.float32
    )
    vectors[2_000:] = vectors[0]
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors))
    settings = SearchSettings(shard_vectors=1_000, block_queries=25)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 10, settings
    )
    assert compute_recall(result_df, vectors.astype(float), range(0, 3_000, 50)) >= 0.95


def test_verifies_only_candidates_in_query_cluster():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    index = CollisionIndex(np.arange(4_000), vectors, SearchSettings())
    verified_ids, _ = index.search(vectors[0], 0, 10)
    assert 10 <= len(verified_ids) and set(verified_ids) <= set(range(1, 40))


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [4.0, 5.0]),
    ]
    rows += [
        (0, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (4, [1.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()


def test_embedding_neighbours_query_searches_for_every_hundredth_vector(
    spark, season_dir
):
    rows = sorted(stored(season_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.embedding_neighbours(spark, season_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert compute_recall(result_df, vectors, range(0, len(rows), 100)) >= 0.9
