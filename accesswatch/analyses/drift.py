"""Measure drift between each host's live and historical traffic to detect stale baselines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from accesswatch.operators.joins import null_safe_join, union_all
from accesswatch.operators.ranks import magnitude_bucket
from accesswatch.storage.scratch import materialize

CATEGORICAL_FIELDS = ("server", "method", "country", "status")
NUMERIC_FIELD = "request_time"

_DATASETS = ("history", "live")
_GROUP_KEY = ["host", "field"]


def traffic_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return each dataset's non-null sample count and the distribution ``distance`` (0 to 1) per host and field.

    Uses total variation distance for categorical fields and Kolmogorov-Smirnov distance for request times. The
    distance is null if either dataset has no samples. To avoid a full sort of a host's request times, cumulative
    counts are computed within each magnitude bucket and offset by the counts of the lower buckets.
    """
    counts = materialize(_histogram(history, live), "histogram").withColumn(
        "bucket", magnitude_bucket(col("number"))
    )
    group_window = Window.partitionBy(*_GROUP_KEY)
    bucket_counts = counts.groupBy(*_GROUP_KEY, "bucket").agg(
        *[F.sum(name).alias(name) for name in _DATASETS]
    )
    bucket_offsets = bucket_counts.select(
        *_GROUP_KEY,
        "bucket",
        *[
            F.sum(name).over(group_window).alias(f"{name}_samples")
            for name in _DATASETS
        ],
        *[
            (F.sum(name).over(group_window.orderBy("bucket")) - col(name)).alias(
                f"{name}_below"
            )
            for name in _DATASETS
        ],
    )
    # Categorical rows have a null number, so their cumulative share is just the category's own share.
    cumulative_window = Window.partitionBy(*_GROUP_KEY, "bucket", "category").orderBy(
        "number"
    )

    def cumulative_share(name: str) -> Column:
        return try_divide(
            col(f"{name}_below") + F.sum(name).over(cumulative_window),
            col(f"{name}_samples"),
        )

    distance = when(col("field") == NUMERIC_FIELD, F.max("gap")).otherwise(
        F.sum("gap") / 2
    )
    return (
        null_safe_join(counts, bucket_offsets, [*_GROUP_KEY, "bucket"])
        .withColumn(
            "gap", F.abs(cumulative_share("history") - cumulative_share("live"))
        )
        .groupBy(*_GROUP_KEY, "history_samples", "live_samples")
        .agg(distance.alias("distance"))
    )


def _histogram(*datasets: DataFrame) -> DataFrame:
    """Count each value (a ``category`` or a ``number``) per host and field in each dataset."""

    def to_sample(field: str, category: Column | None, number: Column | None) -> Column:
        return struct(
            lit(field).alias("field"),
            lit(category).alias("category"),
            lit(number).alias("number"),
        )

    samples = [
        to_sample(name, col(name).cast("string"), None) for name in CATEGORICAL_FIELDS
    ]
    samples = inline(
        array(*samples, to_sample(NUMERIC_FIELD, None, col(NUMERIC_FIELD)))
    )
    return (
        union_all(
            df.select("host", lit(label).alias("side"), samples)
            for label, df in zip(_DATASETS, datasets)
        )
        .dropna(how="all", subset=["category", "number"])
        .groupBy(*_GROUP_KEY, "category", "number")
        .agg(*[count_if(col("side") == label).alias(label) for label in _DATASETS])
    )
