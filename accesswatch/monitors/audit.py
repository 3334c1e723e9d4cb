"""Reconciliation of a streaming monitor's published results against a batch recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from accesswatch.monitors.rules import Monitor

# Relative tolerance: floating-point means vary slightly with summation order.
_TOLERANCE = 1e-9


def audit_results(
    published: DataFrame, events: DataFrame, monitor: Monitor
) -> DataFrame:
    """Compare a monitor's final ``published`` results with a batch run over ``events`` and return one summary row.

    Redelivered messages show as ``differing`` values and ``spurious`` alerts, dropped ones as ``missing`` results.
    """
    group_keys = ["window_start", monitor.key]
    actual = published.select(
        *group_keys, lit(True).alias("is_live"), monitor.value.alias("live")
    )
    batch_results = monitor.evaluate(monitor.thinned(events))
    expected = batch_results.select(
        *group_keys, lit(True).alias("is_due"), monitor.value.alias("due")
    )
    within_tolerance = F.abs(col("live") - col("due")) <= _TOLERANCE * F.abs("due")
    outcome = (
        when(col("is_live").isNull(), "missing")
        .when(col("is_due").isNull(), "spurious")
        .when(within_tolerance | col("live").eqNullSafe(col("due")), "matching")
        .otherwise("differing")
    )
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *[F.max(name).alias(name) for name in ("is_live", "live", "is_due", "due")]
        )
        .select(
            lit(monitor.name).alias("monitor"),
            *[
                count_if(outcome == name).alias(name)
                for name in ("matching", "differing", "missing", "spurious")
            ],
        )
    )
