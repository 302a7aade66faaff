"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ladderlog.functions import ColumnOrName, to_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(to_column(text).cast("string"), F.lit(""))


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    Spark copies an array on every append, so this uses log n passes, doubling the stride each time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def map_texts(
    text: ColumnOrName, function: Callable[[str], Any], result_type: str
) -> Column:
    """Apply a Python function to each text value, treating null as an empty string."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array([function(value) for value in texts.to_pylist()], arrow_type)

    return map_chunks(text, apply_to_texts, result_type)


def map_chunks(
    text: ColumnOrName, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a function to Arrow arrays of about 1 MB of text, treating null as an empty string."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch, pc.binary_length(batch)))

    return apply_to_chunks(F.make_valid_utf8(null_to_empty(text)))


def iter_chunks(batch: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into consecutive slices whose `sizes` sum to about `_CHUNK_BYTES` each."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy()) // _CHUNK_BYTES
    _, offsets, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, offsets, lengths)
