"""Measure the delivery lag of log lines to the topic. Input events must include ``appended_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from accesswatch.functions.periods import (
    DAY,
    MAX_CLOCK_LEAD_SECS,
    arrival_sec,
    floor_to,
    lag_secs,
)
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.ranks import histogram_percentiles
from accesswatch.operators.sequences import with_max_before
from accesswatch.storage.scratch import materialize

CANDIDATE_WATERMARK_DELAYS = (0, 10, 60, 300, 600, 3_600)

_MICROS_PER_SEC = 1_000_000


def lag_profile(
    events: DataFrame, period_secs: int = 600, late_secs: int = 60
) -> DataFrame:
    """Count future-dated and late events and compute exact lag percentiles per server and arrival period."""
    keys = ["period_start", "server"]
    lags = events.groupBy(
        floor_to(arrival_sec(), period_secs).alias("period_start"),
        "server",
        lag_secs().alias("lag"),
    )
    histogram = lags.agg(count("*").alias("copies"))
    counts = histogram.groupBy(*keys).agg(
        F.sum("copies").alias("events"),
        F.sum(when(col("lag") < 0, col("copies")).otherwise(0)).alias("ahead"),
        F.sum(when(col("lag") > late_secs, col("copies")).otherwise(0)).alias("late"),
    )
    percentiles = histogram_percentiles(
        histogram, keys, "lag", {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    )
    return null_safe_join(counts, percentiles.drop("samples"), keys)


def watermark_loss_curve(
    events: DataFrame, watermark_delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """For each watermark delay, count events that arrive more than that delay behind the maximum event time so far.

    Events dated far in the future are excluded, matching the jobs that use a watermark.
    """
    arrivals = (
        events.filter(lag_secs() >= -MAX_CLOCK_LEAD_SECS)
        .groupBy(unix_micros("appended_at").alias("arrival"), "event_sec")
        .count()
    )
    block_sizes = [_MICROS_PER_SEC // 1000, _MICROS_PER_SEC, DAY * _MICROS_PER_SEC]
    with_running_max = with_max_before(
        materialize(arrivals, "arrivals"), "arrival", "event_sec", block_sizes
    )
    lateness = coalesce(col("max_before") - col("event_sec"), lit(0))
    points = [
        struct(
            lit(watermark_delay).alias("allowance_secs"),
            coalesce(F.sum("count"), lit(0)).alias("events"),
            coalesce(
                F.sum(when(lateness > watermark_delay, col("count"))), lit(0)
            ).alias("at_risk"),
        )
        for watermark_delay in watermark_delays
    ]
    return with_running_max.agg(array(*points).alias("points")).select(inline("points"))
