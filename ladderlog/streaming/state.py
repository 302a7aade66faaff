"""Per-team or per-league streaming state whose update cost scales with the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderlog.operators.ordering import first_per_group
from ladderlog.schemas import LEAGUE_KEY
from ladderlog.sources.store import Store
from ladderlog.sources.table import LEAGUE_BUCKET, TableLayout, Table
from ladderlog.workspace import materialize

# A bucket is compacted when one of its keys has this many versions.
MAX_VERSIONS = 16
# Maximum number of league IDs to push down to Parquet. More would match nearly every page.
_MAX_LISTED_LEAGUES = 10_000


def state_layout(name: str, schema: str) -> TableLayout:
    """Build the table layout for a `KeyedState` with the given schema."""
    return TableLayout(
        name,
        f"{schema}, version bigint",
        partition=LEAGUE_BUCKET,
        sort=tuple(LEAGUE_KEY),
    )


class KeyedState:
    """Versioned state with one current row per key. The key must include `league_id`.

    A batch appends a new version for each of its keys, and the highest version is current. Rows
    are self-contained, so an interrupted append leaves each key either unchanged or fully updated.
    """

    def __init__(self, store: Store, layout: TableLayout, key: list[str]):
        self._table, self._key = store.table(layout), key

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._table.read()).drop("version", LEAGUE_BUCKET)

    def update(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `merge_fn` to the current state of the keys in `batch_df` and upsert the result.

        `merge_fn` returns one row for each of those keys. It must be idempotent, since an
        interrupted batch is replayed against state that may already include it.
        """
        self._table.recover()
        existing_df = read_matching_partitions(self._table, batch_df)
        keys_df = batch_df.select(*self._key).distinct()
        state_df = materialize(
            self._newest(existing_df.join(keys_df, self._key, "left_semi"))
        )

        merged_df = merge_fn(state_df.drop("version", LEAGUE_BUCKET))
        versioned_df = merged_df.join(
            state_df.select(*self._key, "version"), self._key, "left"
        )
        self._table.append(
            versioned_df.withColumn("version", F.zeroifnull("version") + 1)
        )

        buckets_to_compact = self._table.partitions_of(
            state_df.filter(F.col("version") + 1 >= MAX_VERSIONS)
        )
        compacted_df = self._newest(self._table.read(buckets_to_compact)).withColumn(
            "version", F.lit(1)
        )
        self._table.rewrite(compacted_df, buckets_to_compact)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return first_per_group(versioned_df, self._key, [F.desc("version")])


def read_matching_partitions(table: Table, batch_df: DataFrame) -> DataFrame:
    """Read a superset of the rows that match `batch_df` on partition and league.

    If the table is sorted by league and the batch has few leagues, predicate pushdown reads only
    the Parquet pages that contain them.
    """
    existing_df = table.read(table.partitions_of(batch_df))
    leagues = (
        batch_df.select(*LEAGUE_KEY).dropna().distinct().take(_MAX_LISTED_LEAGUES + 1)
    )
    if 0 < len(leagues) <= _MAX_LISTED_LEAGUES:
        return existing_df.filter(
            f"league_id IN ({', '.join(f'{league_id}L' for (league_id,) in leagues)})"
        )
    return existing_df
