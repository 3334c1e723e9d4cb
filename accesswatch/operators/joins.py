"""DataFrame join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left or semi join on shared column names, keeping one copy of each join key.

    Also use this to join a per-key aggregate back to its rows. Adaptive query execution splits a skewed partition
    only if both sides come directly from a shuffle. A plain equi-join would reuse the aggregate's partitioning and
    leave the hot key in one task; a null-safe join hashes its keys differently, so both sides are shuffled.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def count_distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``, to deduplicate before a join.

    Adaptive query execution detects skew by compressed size, so it would miss a hot key with many identical rows.
    """
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
