"""A single-writer Parquet table with a declared schema, appends and partition overwrites."""

import secrets
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladderlog.functions.times import utc_day
from ladderlog.operators.skew import (
    apply_by_group_size_clustered,
    repartition_by_row_count,
    get_rows_per_task,
)
from ladderlog.sources.files import SharedPath

PartitionValue = date | int | str

LEAGUE_BUCKET = "league_bucket"
# Number of league buckets for a new table. Existing tables keep their original bucket count.
BUCKET_SETTING = "spark.ladderlog.leagueBuckets"
DEFAULT_BUCKETS = 16
COMPRESSION = "zstd"

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES_PER_ROW = 64
# Small-file threshold: the maximum number of files that one task's worth of rows may span.
_MAX_FILES_PER_TASK = 50


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    `partition` is a time period or `LEAGUE_BUCKET`, so partition values are always few enough to
    collect. The bucket column is derived on write and is not part of `schema`. The same applies
    when `day_of` is set, which partitions by the UTC date of that timestamp column. `optional`
    columns may be missing from incoming rows.
    """

    name: str
    schema: str
    partition: str | None = None
    day_of: str | None = None
    sort: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


class Table:
    """A table in a store. Incoming columns are always resolved by name.

    Plain Parquet cannot overwrite several partitions atomically, so `rewrite` first stages the new
    rows in a journal. A read-modify-write job must start with `recover`, which completes any
    rewrite left unfinished by an interrupted run.

    Pass `clustered` when each task holds rows for only a few table partitions. The write then
    skips the shuffle that otherwise prevents many small files.
    """

    def __init__(self, root: SharedPath, layout: TableLayout):
        self.spark = root.spark
        self.layout = layout
        self.path = root / f"{layout.name}.parquet"
        self._journal = root / "_journal" / layout.name
        self._bucket_count = root / "_buckets" / layout.name

    @cached_property
    def schema(self) -> StructType:
        base_schema = StructType.fromDDL(self.layout.schema)
        if self.layout.partition == LEAGUE_BUCKET:
            return base_schema.add(LEAGUE_BUCKET, "long")
        return (
            base_schema.add(self.layout.partition, "date")
            if self.layout.day_of
            else base_schema
        )

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table is read as empty."""
        if partitions is None:
            paths = [self.path] if self.path.exists() else []
        else:
            paths = self._partition_folders(partitions)
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path.uri)
        return reader.parquet(*(path.uri for path in paths)).select(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the sorted, distinct partition values of `df`."""
        partitions_df = (
            self._with_partition(df).select(self.layout.partition).distinct()
        )
        return sorted(value for (value,) in partitions_df.collect())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._writer(self._no_rows()).mode("ignore").parquet(self.path.uri)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append all rows, including duplicates."""
        self.recover()
        # Hadoop commits all output under the attempt ID, which defaults to 0. Randomize it to
        # avoid committing the completed tasks of a previously killed append.
        options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
        }
        self._writer(df, clustered=clustered).options(**options).parquet(
            self.path.uri, "append"
        )

    def append_bulk(self, df: DataFrame, is_outlier: Column) -> None:
        """Append a large DataFrame, first checking whether its source files are already clustered.

        Time-ordered files are clustered apart from outlier rows, so only those are shuffled.
        `is_outlier` must never be null. Falls back to a full shuffle to avoid writing small files.
        """
        df = self._conform(df)
        with _use_small_splits(self.spark):
            if df.inputFiles() and self._fills_files(df.filter(~is_outlier)):
                outliers_df = df.filter(is_outlier).hint(
                    "rebalance", self.layout.partition
                )
                self.append(
                    df.filter(~is_outlier).unionByName(outliers_df), clustered=True
                )
            else:
                self.append(df)

    def append_unseen(self, df: DataFrame) -> list[PartitionValue]:
        """Append distinct rows that are not already stored, using null-safe equality.

        Scans only the partitions that `df` maps to, and returns their values.
        """

        def get_new_rows(flagged_df: DataFrame) -> DataFrame:
            is_new = F.bool_and("_is_new").alias("_is_new")
            return flagged_df.groupBy(*self.schema.names).agg(is_new).filter("_is_new")

        partitions = self.partitions_of(df)
        if partitions:
            incoming_df = self._conform(df).withColumn("_is_new", F.lit(True))
            existing_df = self.read(partitions).withColumn("_is_new", F.lit(False))
            combined_df = incoming_df.unionByName(existing_df)
            group_cols = [self.layout.partition, *self.layout.sort]
            new_df = apply_by_group_size_clustered(
                combined_df, group_cols, small=get_new_rows, large=get_new_rows
            )
            self.append(new_df, clustered=True)
        return partitions

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`.

        Use this for data derived from other tables, where a rerun repairs an interrupted write.
        Existing rows remain until all new rows are written.
        """
        if partitions is not None and not partitions:
            return
        self.recover()
        # Spark would truncate an unpartitioned table before computing the new rows.
        if self.layout.partition is None and self.path.exists():
            self.rewrite(df)
        else:
            self._overwrite(df, partitions, clustered=clustered)

    def clear(self) -> None:
        """Truncate the table."""
        self.recover()
        self._overwrite(self._no_rows(), None)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
        max_files: Mapping[PartitionValue, int] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite like `replace`, but journal first so data read from this table survives a crash.

        Files are sized by bytes unless `max_files` caps the file count of each partition.
        """
        if partitions is not None and not partitions:
            return
        entry = self._journal / uuid.uuid4().hex
        self._conform(df).write.parquet((entry / "rows").uri, compression=COMPRESSION)
        if clustered:
            (entry / "clustered").touch()
        limit_suffixes = {
            value: f"\t{num_files}" for value, num_files in (max_files or {}).items()
        }
        lines = [
            f"{value}{limit_suffixes.get(value, '')}" for value in partitions or []
        ]
        (entry / "partitions").write_lines(lines)
        (entry / "ready").touch()
        self._apply(entry)
        # Remove the marker first so that a partially deleted entry is never replayed.
        (entry / "ready").remove()
        entry.remove()

    def recover(self) -> None:
        """Complete any `rewrite` that was interrupted after staging its rows in the journal."""
        for entry in self._journal.children():
            if (entry / "ready").exists() and not (entry / "applied").exists():
                self._apply(entry)
                (entry / "applied").touch()

    def _apply(self, entry: SharedPath) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet((entry / "rows").uri)
        manifest = [line.split("\t") for line in (entry / "partitions").read_lines()]
        max_files = {
            value: int(num_files) for value, *limit in manifest for num_files in limit
        }
        clustered = (entry / "clustered").exists()
        with _use_small_splits(self.spark) if clustered else nullcontext():
            self._overwrite(
                staged_df,
                [value for value, *_ in manifest] or None,
                max_files,
                clustered,
            )

    def _overwrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] | None,
        max_files: Mapping[str, int] | None = None,
        clustered: bool = False,
    ) -> None:
        old_files = {
            path: path.any_child() for path in self._partition_folders(partitions)
        }
        writer = self._writer(df, max_files, clustered)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path.uri, "overwrite"
        )
        # Dynamic overwrite skips target partitions with no new rows, so truncate those explicitly.
        for path, old_file in old_files.items():
            if old_file is not None and old_file.exists():
                self._no_rows().drop(self.layout.partition).write.parquet(
                    path.uri, "overwrite"
                )

    def _fills_files(self, df: DataFrame) -> bool:
        by_output_file = df.groupBy(self.layout.partition, F.spark_partition_id())
        (avg_rows_per_file,) = (
            by_output_file.count().agg(F.zeroifnull(F.avg("count"))).first()
        )
        return avg_rows_per_file * _MAX_FILES_PER_TASK >= get_rows_per_task(self.spark)

    def _partition_folders(
        self, partitions: Collection[PartitionValue] | None
    ) -> list[SharedPath]:
        prefix = f"{self.layout.partition}="
        if partitions is None:
            return [
                child for child in self.path.children() if child.name.startswith(prefix)
            ]
        paths = (self.path / f"{prefix}{value}" for value in partitions)
        return [path for path in paths if path.exists()]

    def _writer(
        self,
        df: DataFrame,
        max_files: Mapping[str, int] | None = None,
        clustered: bool = False,
    ) -> DataFrameWriter:
        """Build a writer. Rebalancing writes one file per small partition and splits large ones."""
        df = self._conform(df)
        partition_col = self.layout.partition
        if partition_col is None:
            return df.write.option("compression", COMPRESSION)
        if max_files:
            file_limits = F.create_map(
                *(F.lit(item) for pair in max_files.items() for item in pair)
            )
            # Salt the hash with the Spark partition ID to spread identical rows across files.
            row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
            file_index = F.pmod(
                row_hash, file_limits[F.col(partition_col).cast("string")]
            )
            indexed_df = df.withColumn("_file", file_index)
            df = repartition_by_row_count(
                indexed_df, [partition_col, "_file"], df.count()
            ).drop("_file")
        elif not clustered:
            df = df.hint("rebalance", partition_col)
        sorted_df = df.sortWithinPartitions(partition_col, *self.layout.sort)
        return sorted_df.write.option("compression", COMPRESSION).partitionBy(
            partition_col
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        df = self._with_partition(df)
        missing_cols = (
            set(self.schema.names) - set(df.columns) - set(self.layout.optional)
        )
        if missing_cols:
            raise ValueError(
                f"rows for {self.layout.name} lack the columns {sorted(missing_cols)}"
            )
        return df.to(self.schema)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.layout.partition == LEAGUE_BUCKET:
            return df.withColumn(LEAGUE_BUCKET, self._league_bucket)
        if self.layout.day_of is None:
            return df
        return df.withColumn(self.layout.partition, utc_day(self.layout.day_of))

    @cached_property
    def _league_bucket(self) -> Column:
        if not self._bucket_count.children():
            (
                self._bucket_count
                / self.spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKETS))
            ).touch()
        (count_marker,) = self._bucket_count.children()
        return F.pmod(
            F.xxhash64(F.col("league_id").cast("long")), F.lit(int(count_marker.name))
        )

    def _no_rows(self) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins on it.
        return self.spark.createDataFrame([], self.schema).limit(0)


@contextmanager
def _use_small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits small enough to sort in memory. The setting is session-wide."""
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(_SPLIT_SETTING, str(_SPLIT_BYTES_PER_ROW * get_rows_per_task(spark)))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)
