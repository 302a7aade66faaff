"""Helpers for building and inspecting small test corpora. All text here is synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "  Leading and trailing  ",
    "Émile \U0001f600 漢字 no\xa0break\u2028line \x00 nul \x1c İI ß",
    "\ufeffcarriage\r\nreturn\r\nreturn\r\n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row document size score spans clean block shard draws source_no listed fingerprint first "
    "leader tie_break words lines failures n_words savings toxic digest target"
).split()


def prose(seed: int, words: int) -> str:
    """Generate random pronounceable words with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
    separators = [" "] * 14 + [", ", ". ", ".\n"]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(word + rng.choice(separators) for word in random_words).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def evaluate(
    spark: SparkSession, column_fn: Callable[[str], Column], texts: list
) -> list:
    """Apply a column function to each text and return the results in input order."""
    result = (
        documents(spark, texts)
        .select("doc_id", column_fn("text").alias("value"))
        .toArrow()
    )
    return result.sort_by("doc_id")["value"].to_pylist()


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
