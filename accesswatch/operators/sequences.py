"""Lag, running and rolling operators that avoid sorting all of a key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from accesswatch.functions.periods import floor_to
from accesswatch.operators.joins import null_safe_join


def pair_consecutive_values(
    df: DataFrame, keys: Sequence[str], value_col: str, block_size: int
) -> DataFrame:
    """Pair each key's consecutive distinct integer values as ``earlier`` and ``later``.

    Values are collected into blocks of at most ``block_size``. Only each block's min and max are then sorted per key.
    """
    blocks = df.groupBy(*keys, floor_to(value_col, block_size).alias("block")).agg(
        sort_array(collect_set(value_col)).alias("members")
    )
    within_block_pairs = blocks.select(
        *keys,
        F.slice("members", 1, size("members") - 1).alias("earlier"),
        F.slice("members", 2, size("members") - 1).alias("later"),
    ).select(*keys, inline(arrays_zip("earlier", "later")))
    cross_block_pairs = blocks.select(
        *keys,
        lag(array_max("members"))
        .over(Window.partitionBy(*keys).orderBy("block"))
        .alias("earlier"),
        array_min("members").alias("later"),
    )
    return within_block_pairs.unionByName(
        cross_block_pairs.filter(col("earlier").isNotNull())
    )


def with_max_before(
    df: DataFrame, order_col: str, value_col: str, block_sizes: Sequence[int]
) -> DataFrame:
    """Add ``max_before``: the maximum value over rows with a strictly smaller integer ``order_col``, or null.

    This global running maximum is computed within blocks of ``block_sizes[0]``. Each block is seeded with the
    maximum of all preceding blocks, computed recursively from one row per block using the remaining sizes.
    """
    if not block_sizes:
        preceding_window = Window.orderBy(order_col).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumn("max_before", F.max(value_col).over(preceding_window))
    block_col = f"block_of_{block_sizes[0]}"
    binned = df.withColumn(block_col, floor_to(order_col, block_sizes[0]))
    maxima = binned.groupBy(block_col).agg(F.max(value_col).alias(value_col))
    prefix_max = with_max_before(maxima, block_col, value_col, block_sizes[1:]).select(
        block_col, col("max_before").alias("carried")
    )
    preceding_window = (
        Window.partitionBy(block_col)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        null_safe_join(binned, prefix_max, [block_col])
        .withColumn(
            "max_before", greatest(F.max(value_col).over(preceding_window), "carried")
        )
        .drop(block_col, "carried")
    )


def with_lookback(
    df: DataFrame, time_col: str, lookback_sec: int, block_size: int
) -> DataFrame:
    """Prepare a time series for window functions that look back ``lookback_sec``, partitioned by key and ``block``.

    Rows near a block's end are replicated into the next block and flagged as ``borrowed``. Drop them after windowing.
    """
    blocks = sequence(
        floor_to(time_col, block_size),
        floor_to(col(time_col) + lookback_sec, block_size),
        lit(block_size),
    )
    return df.withColumn("block", explode(blocks)).withColumn(
        "borrowed", col(time_col) < col("block")
    )


def with_trailing_moments(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, lookback_sec: int
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_mean`` and sample ``trailing_sd`` over ``[time - lookback_sec, time)``.

    Requires at most one row per key and timestamp. Spark recomputes a sliding frame for every row, and subtracting
    running sums loses precision after an outlier. Instead, blocks of ``lookback_sec`` split the range into a prefix
    of the row's block and a suffix of the previous block. Both are running aggregates, and their moments are pooled.
    """
    expanded = with_lookback(df, time_col, lookback_sec, lookback_sec).withColumn(
        "phase", pmod(time_col, lit(lookback_sec))
    )
    block_window = Window.partitionBy(*keys, "block")
    frames = {
        "head": (
            ~col("borrowed"),
            block_window.orderBy("phase").rangeBetween(Window.unboundedPreceding, -1),
        ),
        "tail": (
            col("borrowed"),
            block_window.orderBy(desc("phase")).rangeBetween(
                Window.unboundedPreceding, 0
            ),
        ),
    }
    moments = {}
    for segment, (in_segment, frame) in frames.items():
        value = when(in_segment, col(value_col))
        moments[f"{segment}_n"] = F.count(value).over(frame)
        moments[f"{segment}_mean"] = coalesce(avg(value).over(frame), lit(0.0))
        moments[f"{segment}_var"] = coalesce(var_pop(value).over(frame), lit(0.0))
    count = expr("head_n + tail_n")
    between_sum_squares = try_divide(
        expr("pow(head_mean - tail_mean, 2) * head_n * tail_n"), count
    )
    total_sum_squares = (
        expr("head_var * head_n + tail_var * tail_n") + between_sum_squares
    )
    return (
        expanded.withColumns(moments)
        .filter(~col("borrowed"))
        .select(
            *df.columns,
            count.alias("trailing_count"),
            try_divide(expr("head_mean * head_n + tail_mean * tail_n"), count).alias(
                "trailing_mean"
            ),
            sqrt(try_divide(total_sum_squares, count - 1)).alias("trailing_sd"),
        )
    )
