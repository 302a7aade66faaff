"""SimHash near-duplicate detection with no false negatives within the Hamming radius.

Fingerprints are bucketed using a covering family of bit masks: for any two within the radius, some
mask excludes all their differing bits, so they share a bucket. See Pagh, "Locality-sensitive
Hashing without False Negatives" (SODA 2016).

Fingerprints are deduplicated before the search. Oversized buckets are split with a second covering
family over the excluded bits, which caps a bucket at 2^16 fingerprints for the default radius.
Each bucket emits at most one edge per member instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ladderlog.functions import ColumnOrName
from ladderlog.llm.columns import map_texts
from ladderlog.operators.components import connected_components
from ladderlog.operators.ordering import first_per_group
from ladderlog.operators.skew import apply_by_group_size, salted_join
from ladderlog.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. Text with fewer than `shingle_words` words forms a single shingle.
    Null text and text without words have a fingerprint of zero.
    """
    return map_texts(
        text, partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )


def to_hex(bits: ColumnOrName) -> Column:
    return F.lpad(F.lower(F.hex(bits)), _BITS // 4, "0")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, text `fingerprint` and near-duplicate group.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. A
    group's `component_id` is its smallest id, and is null only if all of its ids are null.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    groups = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
        spread_by="key",
    )
    return groups.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest `doc_id`.

    Ties on `doc_id` are broken deterministically.
    """
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    keys_to_keep = representatives.filter(F.col("first") == F.col("leader")).select(
        F.col("leader").alias("key")
    )
    keyed_docs = docs.select(
        _key().alias("key"),
        F.struct("*").alias("row"),
        F.to_json(F.struct("*").dropFields("text")).alias("tie_break"),
    )
    # Duplicate rows are reduced map-side before the shuffle, which the join then reuses.
    deduplicated = first_per_group(keyed_docs, ["key"], ["tie_break"])
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build 2^(radius + 1) - 1 masks so that any `radius` free bits are excluded by some mask.

    Free bits are those outside `base_mask`. Each is assigned a binary vector of length radius + 1,
    and each non-zero vector v defines a mask that adds the bits whose vectors have an odd dot
    product with v. For any `radius` vectors, some v is orthogonal to all of them. Vectors of odd
    Hamming weight are assigned first, so that every mask includes about half of the free bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    vectors.sort(key=lambda vector: vector.bit_count() % 2 == 0)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    assignments = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in assignments
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within `radius`.
    """
    masks = build_covering_masks(radius)
    secondary_masks = F.array(
        *(_masks_to_array_literal(build_covering_masks(radius, mask)) for mask in masks)
    )

    def assign_buckets(df: DataFrame, mask_array: Column) -> DataFrame:
        exploded = df.select(
            "fingerprint", F.posexplode(mask_array).alias("table", "mask")
        )
        # A hash collision between buckets only causes extra comparisons.
        bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        return exploded.select(bucket.alias("bucket"), "table", "fingerprint")

    def has_near_duplicate(member: Column) -> Column:
        return F.exists(
            "members",
            lambda other: F.bit_count(member.bitwiseXOR(other)).between(1, radius),
        )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = (
                np.unique(members.values.to_numpy()) for members in batch["members"]
            )
            edges = {
                edge
                for members in buckets
                for edge in _iter_spanning_edges(members, radius)
            }
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch(list(endpoints), ["one", "other"])

    entries = apply_by_group_size(
        assign_buckets(fingerprints, _masks_to_array_literal(masks)),
        ["bucket"],
        small=lambda df: df,
        large=lambda df: assign_buckets(df, F.get(secondary_masks, F.col("table"))),
    )
    members = F.collect_list("fingerprint").alias("members")
    buckets = entries.repartition("bucket").groupBy("bucket").agg(members)
    matched_buckets = buckets.filter(
        (F.size("members") > 1) & F.exists("members", has_near_duplicate)
    )
    return matched_buckets.select("members").mapInArrow(
        generate_edges, "one bigint, other bigint"
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes duplicate ids by text hash."""
    digest = F.xxhash64("text").alias("digest")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("doc_id"), digest
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(_key().alias("key"), fingerprint_col))


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum key (`first`) and its group's (`leader`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots = connected_components(find_near_duplicate_edges(distinct, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(
        with_roots, representatives, ["root"], spread_by="fingerprint"
    ).drop("root")


def _masks_to_array_literal(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _iter_spanning_edges(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Yield an edge from each fingerprint in sorted `members` to the smallest in its component.

    Each member is compared only with unvisited members, so dense clusters take few iterations.
    """
    unvisited = members
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            if neighbours := unvisited[within_radius].tolist():
                unvisited = unvisited[~within_radius]
                frontier += neighbours
                yield from zip(neighbours, repeat(root))
