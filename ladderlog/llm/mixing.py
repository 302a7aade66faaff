"""Mix sources by target weight into shards that are each a representative sample of the mix.

Documents are hashed into blocks of roughly equal size. Each source's target is converted to an
exact quota of draws: every block once per full pass, then a partial pass up to the target word
count. A binary tree over the shards splits these quotas, with one multivariate hypergeometric
sample per node. Each shard therefore gets a disjoint range of each source's permuted draws and
shuffles its documents independently.

Sampling depends only on the seed and the data, so task retries and reruns are deterministic.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlog.llm.columns import word_count
from ladderlog.llm.permutation import Permutation
from ladderlog.operators.ordering import with_row_numbers, with_preceding_aggregates
from ladderlog.operators.skew import salted_join, sum_aggregate
from ladderlog.workspace import materialize

Source = str | None

# NumPy's sampler needs fewer than a billion items, so the block size grows at this many draws.
_MAX_DRAWS = 500_000_000
# This many sources, draws or keys take about 50 MB of executor memory.
_MAX_BROADCAST_ROWS = 400_000
_BLOCK_KEY = ["source_no", "block"]
_DRAW_SCHEMA = "source_no bigint, block bigint, pass_no bigint, shard bigint"


@dataclass(frozen=True)
class MixConfig:
    """Data mix configuration. Sources without a weight are excluded; `None` matches null sources.

    The mix contains `share` times the total word count of its sources, and no document appears more
    than `max_passes` times. Only a few numbers per entry in `weights` are collected to the driver.
    """

    weights: Mapping[Source, float]
    share: float = 1.0
    max_passes: int = 3
    block_words: int = 8_192
    shard_words: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if any(weight <= 0 for weight in self.weights.values()):
            raise ValueError(
                "weights must be positive; leave a source out to exclude it"
            )


@dataclass(frozen=True)
class _Quota:
    """A source's sampling quota: `passes` full passes over `blocks`, then the first `extra_blocks`.

    The extra blocks should supply `extra_words` words. The last of them has `last_rows` rows and
    contributes only `last_words` words.
    """

    source_no: int
    source_size: int
    target: float
    blocks: int
    passes: int
    extra_words: int
    extra_blocks: int = 0
    last_rows: int = 0
    last_words: int = 0

    @property
    def draws(self) -> int:
        return self.passes * self.blocks + self.extra_blocks


def mix_sources(docs_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one (`shard`, `document`) row per draw, with each shard shuffled in one partition."""
    sampled_df = plan_mix(docs_df, recipe).select("document", "key", F.inline("draws"))
    sort_keys = ["shard", F.xxhash64("key", "pass_no")]
    return (
        sampled_df.repartition("shard")
        .sortWithinPartitions(sort_keys)
        .select("shard", "document")
    )


def plan_mix(docs_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign shards to each row of `docs_df` (`doc_id`, `text`, `source`) with a weighted source.

    The result contains `document`, the input row as a struct; its pseudorandom `key`; its `size` in
    words (0 for null text); `source_size` and `target`; and `draws`, with a `pass_no` and `shard`
    for each time the row is sampled. Rows with the same ID and text are not deduplicated. They are
    sampled together if they fit in one block, and independently otherwise.
    """
    # Wrap the source in an array to make the join null-safe.
    keyed_df = docs_df.select(
        F.struct("*").alias("document"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("key"),
        word_count("text").alias("size"),
        F.array(F.col("source").cast("string")).alias("source"),
    )
    source_lookup = [
        {"source": [source], "source_no": i} for i, source in enumerate(recipe.weights)
    ]
    df = _join_sources(
        keyed_df, source_lookup, "source array<string>, source_no bigint"
    )

    sizes_df = _materialize_sizes(df)
    skewed_keys_df = _find_skewed_keys(sizes_df, recipe.block_words)
    if not skewed_keys_df.isEmpty():
        df = _salt_skewed_keys(df, skewed_keys_df)
        sizes_df = _materialize_sizes(df)

    quotas = _compute_quotas(sizes_df, recipe)
    draw = F.when(F.isnotnull("shard"), F.struct("pass_no", "shard"))
    block_draws_df = (
        _build_draws(docs_df.sparkSession, quotas, recipe)
        .unionByName(_find_excluded_keys(sizes_df, quotas), allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY)
        .agg(F.sort_array(F.collect_list(draw)), F.collect_list("key"))
        .toDF(*_BLOCK_KEY, "draws", "left_out")
    )
    # Spark estimates the size of the draws from the shard count, so without an explicit hint it
    # would broadcast far too many rows.
    can_broadcast = (
        sum(quota.draws + quota.last_rows for quota in quotas) <= _MAX_BROADCAST_ROWS
    )
    block_draws_df = block_draws_df.hint("broadcast" if can_broadcast else "merge")
    assigned_df = _assign_blocks(df, quotas).join(block_draws_df, _BLOCK_KEY, "left")
    within_quota = ~F.array_contains("left_out", F.col("key"))
    selected_draws = F.filter(
        F.coalesce("draws", F.array()),
        lambda draw: (draw["pass_no"] < F.col("passes")) | within_quota,
    )
    return assigned_df.select(
        "document",
        "key",
        "size",
        "source_size",
        "target",
        selected_draws.alias("draws"),
    )


def allocate_capped_shares(
    total: float, weights: list[float], caps: list[int]
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over a cap to the remaining entries."""
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    for i in sorted(range(len(weights)), key=lambda i: caps[i] / Fraction(weights[i])):
        share = min(caps[i], remaining * Fraction(weights[i]) / remaining_weight)
        shares[i] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def split_quotas(
    quotas: np.ndarray, n_shards: int, shard_range: range, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with the start offset and count of its draws per source.

    Shard sizes differ by at most one draw. Each node's sample is seeded by its position in the
    tree, so a task can compute its own shards without coordinating with other tasks.
    """
    total = int(quotas.sum())
    stack = [(0, n_shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, starts, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop:
            continue
        if high - low == 1:
            yield low, starts, counts
            continue
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, n_left
        )
        stack += [
            (middle, high, starts + left, counts - left),
            (low, middle, starts, left),
        ]


def _materialize_sizes(df: DataFrame) -> DataFrame:
    return materialize(df.select("source_no", "key", "size"))


def _find_skewed_keys(sizes_df: DataFrame, block_words: int) -> DataFrame:
    """Return the keys whose duplicate rows together exceed the block size."""
    is_skewed = (F.count("*") > 1) & (F.sum(F.col("size") + 1) > block_words)
    return (
        sizes_df.groupBy("source_no", "key")
        .agg(is_skewed.alias("crowded"))
        .where("crowded")
    )


def _salt_skewed_keys(df: DataFrame, skewed_keys_df: DataFrame) -> DataFrame:
    """Salt each skewed key with the row number within that key's group.

    Only rows that are identical in every column can swap row numbers between runs, so the result
    is deterministic.
    """
    key_cols = ["source_no", "key"]
    flagged_df = salted_join(df, skewed_keys_df, key_cols, "left", spread_by="key")
    flagged_df = materialize(
        flagged_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    metadata_hash = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    duplicates_df = flagged_df.where("crowded").withColumn("details", metadata_hash)
    numbered_df = with_row_numbers(
        duplicates_df, key_cols, repeat_no=["details", "row_no"]
    )
    salted_df = numbered_df.withColumn("key", F.xxhash64("key", "repeat_no"))
    unskewed_df = flagged_df.where(F.isnull("crowded"))
    return unskewed_df.select(df.columns).union(salted_df.select(df.columns))


def _compute_quotas(sizes_df: DataFrame, recipe: MixConfig) -> list[_Quota]:
    # Pad each document's size by one word so that empty documents cannot overfill a block.
    totals_df = sizes_df.groupBy("source_no").agg(
        F.sum("size"), F.sum(F.col("size") + 1)
    )
    totals = sorted(totals_df.collect())
    weights = list(recipe.weights.values())
    targets = allocate_capped_shares(
        recipe.share * sum(size for _, size, _ in totals),
        [weights[source_no] for source_no, _, _ in totals],
        [recipe.max_passes * size for _, size, _ in totals],
    )
    max_words = recipe.max_passes * sum(padded_size for _, _, padded_size in totals)
    block_words = max(recipe.block_words, max_words / _MAX_DRAWS)
    quotas = []
    for (source_no, size, padded_size), target in zip(totals, targets):
        passes, extra_words = divmod(round(target), max(size, 1))
        n_blocks = math.ceil(padded_size / block_words)
        quotas.append(_Quota(source_no, size, target, n_blocks, passes, extra_words))
    return _resolve_last_blocks(sizes_df, quotas)


def _resolve_last_blocks(sizes_df: DataFrame, quotas: list[_Quota]) -> list[_Quota]:
    """Update each quota with the block where the cumulative word count reaches its target."""
    blocks_df = (
        _assign_blocks(sizes_df, [quota for quota in quotas if quota.extra_words])
        .groupBy(*_BLOCK_KEY, "extra_words")
        .agg(F.sum("size").alias("words"), F.count("*").alias("last_rows"))
    )
    cumulative_df = with_preceding_aggregates(
        materialize(blocks_df), ["source_no"], ["block"], before=sum_aggregate("words")
    )
    remaining_words = F.col("extra_words") - F.zeroifnull("before")
    extra_blocks = (F.col("block") + 1).alias("extra_blocks")
    cutoff = F.struct(extra_blocks, "last_rows", remaining_words.alias("last_words"))
    last_blocks_df = cumulative_df.where(
        remaining_words.between(1, F.col("words"))
    ).select("source_no", cutoff)
    cutoffs = {
        source_no: cutoff.asDict() for source_no, cutoff in last_blocks_df.collect()
    }
    return [replace(quota, **cutoffs.get(quota.source_no, {})) for quota in quotas]


def _find_excluded_keys(sizes_df: DataFrame, quotas: list[_Quota]) -> DataFrame:
    """Return the keys to exclude from each source's last draw to avoid overshooting its target."""

    def select_surplus_rows(block: pa.Table) -> pa.Table:
        documents = sorted(zip(block["key"].to_pylist(), block["size"].to_pylist()))
        surplus = np.array(
            _select_surplus_keys(documents, block["last_words"][0].as_py()), np.int64
        )
        return block.select([*_BLOCK_KEY, "key"]).filter(
            np.isin(block["key"].to_numpy(), surplus)
        )

    last_blocks_df = _assign_blocks(sizes_df, quotas).where(
        F.col("block") == F.col("extra_blocks") - 1
    )
    return (
        last_blocks_df.repartition(*_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY, "last_words", "key")
        .agg(F.sum("size").alias("size"))
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(select_surplus_rows, "source_no bigint, block bigint, key bigint")
    )


def _select_surplus_keys(
    documents: list[tuple[int, int]], word_budget: int
) -> list[int]:
    """Greedily select keys to drop from a block so that its size is close to `word_budget`."""
    excluded = []
    for key, size in sorted(documents, key=lambda document: -document[1]):
        if size <= word_budget:
            word_budget -= size
        else:
            excluded.append((key, size))
    if excluded and excluded[-1][1] < 2 * word_budget:
        excluded.pop()
    return [key for key, _ in excluded]


def _build_draws(
    spark: SparkSession, quotas: list[_Quota], recipe: MixConfig
) -> DataFrame:
    """Return one row per block draw, with its assigned shard."""
    n_shards = math.ceil(sum(quota.target for quota in quotas) / recipe.shard_words)
    counts = np.array([quota.draws for quota in quotas])
    seed = recipe.seed
    schema = to_arrow_schema(StructType.fromDDL(_DRAW_SCHEMA))

    def generate_draws(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = [
            Permutation(quota.draws, b"%d" % seed, str(quota.source_no))
            for quota in quotas
        ]
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, starts, lengths in split_quotas(
                counts, n_shards, shard_range, seed
            ):
                rows = []
                for i in np.flatnonzero(lengths):
                    for position in range(starts[i], starts[i] + lengths[i]):
                        pass_no, block = divmod(
                            permutations[i].forward(position), quotas[i].blocks
                        )
                        rows.append((quotas[i].source_no, block, pass_no, shard))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )

    return spark.range(n_shards).mapInArrow(generate_draws, _DRAW_SCHEMA)


def _assign_blocks(df: DataFrame, quotas: list[_Quota]) -> DataFrame:
    """Add each row's `block` and its source's quota columns."""
    schema = (
        "source_no bigint, source_size bigint, target double, blocks bigint, passes bigint, "
        "extra_words bigint, extra_blocks bigint, last_words bigint"
    )
    with_quota_df = _join_sources(df, [vars(quota) for quota in quotas], schema)
    return with_quota_df.withColumn("block", F.pmod("key", "blocks"))


def _join_sources(df: DataFrame, sources: list[dict], schema: str) -> DataFrame:
    """Join a per-source lookup table, using the first column of `schema` as the join key."""
    table = pa.Table.from_pylist(sources, to_arrow_schema(StructType.fromDDL(schema)))
    lookup_df = df.sparkSession.createDataFrame(table)
    join_key = table.column_names[:1]
    if len(sources) <= _MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key)
    return salted_join(df, lookup_df.hint("merge"), join_key, spread_by="key")
