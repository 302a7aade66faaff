"""Helpers for building rows and comparing results."""

import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlog.operators.calendar import Calendar
from ladderlog.schemas import LOG_SCHEMA
from ladderlog.sources.table import Table


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


CALENDAR = Calendar(
    {1: at("2025-08-15 18:00"), 2: at("2025-08-22 18:00"), 3: at("2025-08-30 10:00")}
)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def written_plans(monkeypatch) -> Iterator[list[str]]:
    """Collect the physical plan of every DataFrame that is written."""
    plans, original_write = [], ClassicDataFrame.write

    def write_with_plan_capture(df: DataFrame):
        with redirect_stdout(StringIO()) as text:
            df.explain("formatted")
        plans.append(text.getvalue())
        return original_write.fget(df)

    with monkeypatch.context() as patch:
        patch.setattr(ClassicDataFrame, "write", property(write_with_plan_capture))
        yield plans


def count_shuffles_with_column(column: str, plans: list[str]) -> int:
    """Count the shuffles in formatted plans whose input includes the column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def poll(team: int | None, updated: str, loaded: str | None = None, **values) -> dict:
    """Build a log row, defaulting `league_id` to 1 and `loaded_at` to `updated_at`."""
    timestamps = {"updated_at": at(updated), "loaded_at": at(loaded or updated)}
    return {"league_id": 1, "league_entry": team, **timestamps, **values}


def make_daily_polls(spark: SparkSession) -> DataFrame:
    """Build 2,000 time-ordered log rows: 50 leagues of two misranked teams losing points daily."""
    polls = [
        poll(
            n, f"2025-08-{day}", league_id=league, event_total=n - day, total=n, rank=n
        )
        for day in range(12, 32)
        for league in range(50)
        for n in (1, 2)
    ]
    return make_df(spark, LOG_SCHEMA, polls)


def document(
    fetch_id: int, fetched: str, scores: dict[int, int] | None = None, **values
) -> dict:
    """Build a raw document for league 1 whose payload lists the given score for each team."""
    scores = scores or {1: 0}
    payload = {
        "standings": [
            {"league_entry": team, "event_total": n} for team, n in scores.items()
        ],
        "league_entries": [
            {"id": team, "entry_name": f"Team {team}"} for team in scores
        ],
    }
    envelope = {
        "fetch_id": fetch_id,
        "fetched_at": at(fetched),
        "landed_at": at(fetched),
    }
    return {
        **envelope,
        "league_id": 1,
        "http_status": 200,
        "payload": json.dumps(payload),
        **values,
    }


def list_data_files(table: Table) -> dict[str, set[str]]:
    """Return data file names by partition directory. Rewriting a partition changes these names."""
    return {
        partition_dir.name: {file.name for file in partition_dir.glob("*.parquet")}
        for partition_dir in Path(table.path.uri).glob("*=*")
    }


def find_rewritten_partitions(table: Table, before: dict[str, set[str]]) -> set[str]:
    return {
        name
        for name, files in list_data_files(table).items()
        if files != before.get(name)
    }


def max_rows_written_per_task(table: Table) -> int:
    """Return the maximum row count per task, identifying tasks by part file number."""
    task = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
    return (
        table.read().select(task).groupBy("task").count().agg(F.max("count")).first()[0]
    )


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return False, [_sort_key(element) for element in value]
    return value is None, float(f"{value:.9g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL on DuckDB, with each table in the dataset registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())
