"""What-if analysis for tuning monitor thresholds."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from accesswatch.monitors.rules import CountMonitor

CANDIDATE_THRESHOLDS = (5, 10, 15, 20, 30, 50, 100)


def sweep_thresholds(
    events: DataFrame,
    monitor: CountMonitor,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the alerts and distinct alerted keys for each threshold. Window counts are computed only once."""
    alerts = replace(monitor, threshold=min(thresholds)).evaluate(events)
    counts_by_key = alerts.groupBy(monitor.key).agg(
        *[
            count_if(col("count") > threshold).alias(f"above_{threshold}")
            for threshold in thresholds
        ]
    )
    threshold_stats = [
        struct(
            lit(threshold).alias("threshold"),
            coalesce(F.sum(f"above_{threshold}"), lit(0)).alias("alert_windows"),
            count_if(col(f"above_{threshold}") > 0).alias("alerted_keys"),
        )
        for threshold in thresholds
    ]
    return counts_by_key.agg(array(*threshold_stats).alias("outcomes")).select(
        lit(monitor.name).alias("monitor"), inline("outcomes")
    )
