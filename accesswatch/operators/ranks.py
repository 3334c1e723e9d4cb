"""Per-group top-N selection and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    exists,
    expr,
    floor,
    lit,
    log2,
    when,
)

from accesswatch.operators.joins import null_safe_join, count_distinct_rows

_BUCKETS_PER_DOUBLING = 16


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with the 1-based row number as ``place``.

    Spark applies a rank limit of up to 1000 before the shuffle, so each task sends only that many rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_per_key(df, keys, [desc(name) for name in order_by], 1).drop("place")


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``. Each bucket spans about 4% of its magnitude."""
    # The smallest positive double is 2^-1074, so the shifted logarithm is positive and can take the value's sign.
    abs_bucket = floor((log2(F.abs(value)) + 1075) * _BUCKETS_PER_DOUBLING)
    return coalesce(when(value > 0, abs_bucket).when(value < 0, -abs_bucket), lit(0))


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key, along with the non-null value count as ``samples``.

    The 1-based rank is ``ceiling(samples * percentile / 100)``; values are not interpolated.
    """
    histogram = count_distinct_rows(
        df.filter(col(value_col).isNotNull()), *keys, value_col
    )
    return histogram_percentiles(histogram, keys, value_col, percentiles)


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`exact_percentiles` from a histogram with one row per key and value, and counts in ``copies``.

    To avoid sorting entire groups, cumulative counts locate each rank's magnitude bucket, and only those are sorted.
    """
    value = col(value_col)
    histogram = histogram.withColumn("bucket", magnitude_bucket(value))
    key_window = Window.partitionBy(*keys)
    ranks = {
        name: expr(f"(samples * {percentile} + 99) div 100")
        for name, percentile in percentiles.items()
    }
    contains_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank > col("below")) & (rank <= col("below") + col("held")),
    )
    target_buckets = (
        histogram.groupBy(*keys, "bucket")
        .agg(F.sum("copies").alias("held"))
        .withColumn(
            "below", F.sum("held").over(key_window.orderBy("bucket")) - col("held")
        )
        .withColumn("samples", F.sum("held").over(key_window))
        .filter(contains_rank)
    )
    cumulative_count = col("below") + F.sum("copies").over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    return (
        null_safe_join(histogram, target_buckets, [*keys, "bucket"])
        .withColumn("reached", cumulative_count)
        .groupBy(*keys, "samples")
        .agg(
            *[
                F.min(when(col("reached") >= rank, value)).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
