"""Helpers for keying document rows and attaching results to them, regardless of their other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64
from pyspark.sql.types import DataType, StringType, StructType

from accesswatch.llm.bitmaps import Bitmap

MAX_BROADCAST_BYTES = 16 * 2**20
KEY_BITMAP_BITS = 28

_FIELD_BYTES = 8


def row_key() -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text")).alias("text_hash"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name."""
    temp_col = unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small enough. Supports numeric, string and struct columns.

    Larger DataFrames fall back to a shuffle join, which gives the same result.
    """
    return broadcast(df) if _is_small(df) else df


def _is_small(df: DataFrame) -> bool:
    (size_bytes,) = df.agg(F.sum(_estimate_bytes(F.struct("*"), df.schema))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            lit(_FIELD_BYTES),
        )
    if isinstance(data_type, StringType):
        return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
    return lit(_FIELD_BYTES)


def filter_by_keys(
    docs_df: DataFrame, keys_df: DataFrame, how: str, join_key: Column | None = None
) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join matching ``join_key`` (default ``row_key()``) to ``keys_df["key"]``.

    Small key sets are broadcast. For larger ones, a bitmap prefilter is broadcast instead, so that only candidate
    matches are shuffled.
    """
    key_col = unused_column_name(docs_df, "key")
    join_key = row_key() if join_key is None else join_key
    keys_df = keys_df.select(col("key").alias(key_col))
    join_condition = join_key == col(key_col)
    if _is_small(keys_df):
        return docs_df.join(broadcast(keys_df), join_condition, how)
    is_candidate = Bitmap(keys_df, xxhash64(key_col), KEY_BITMAP_BITS).admits(
        xxhash64(join_key)
    )
    joined_df = docs_df.filter(is_candidate).join(keys_df, join_condition, how)
    return (
        joined_df if how == "semi" else joined_df.union(docs_df.filter(~is_candidate))
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def split_around_spans(text: str | bytes, spans: list[tuple[int, int]]) -> list:
    """Return the substrings before, between and after ``spans``, which must be sorted and non-overlapping."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]
