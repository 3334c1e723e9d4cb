"""Evaluate the abuse detectors against analyst labels and measure each detector's unique contribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    expr,
    getbit,
    inline,
    lit,
    struct,
)

from accesswatch.analyses.bots import coordinated_groups, scan_windows, timer_clients
from accesswatch.analyses.networks import subnet_burst_clients
from accesswatch.monitors.rules import CLIENT_BURSTS
from accesswatch.operators.joins import union_all
from accesswatch.operators.ranks import latest_per_key

# Each detector takes events and returns a DataFrame with the flagged clients in client_ip.
DETECTORS = {
    "client_burst_alerts": CLIENT_BURSTS.evaluate,
    "host_scan_alerts": scan_windows,
    "periodic_clients": timer_clients,
    "coordinated_client_groups": coordinated_groups,
    "subnet_burst_alerts": subnet_burst_clients,
}


def scorecard(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return classification counts, precision and recall for each detector, plus a combined ``any`` row.

    Uses each client's latest label, preferring abusive on a tie, and ignores clients with no events. ``sole_catches``
    counts the true positives that no other detector flags.
    """
    flags = union_all(
        detect(events).select("client_ip", lit(1 << bit).alias("flags"))
        for bit, detect in enumerate(DETECTORS.values())
    )
    client_flags = (
        events.select("client_ip", lit(0).alias("flags")).unionByName(flags).dropna()
    )
    latest_labels = latest_per_key(
        labels.dropna(), ["client_ip"], ["labeled_at", "abusive"]
    )
    clients = (
        client_flags.groupBy("client_ip")
        .agg(bit_or("flags").alias("flags"))
        .join(latest_labels, "client_ip", "left")
    )

    is_abusive = col("abusive")
    has_single_flag = bit_count("flags") == 1
    flagged_by = {
        name: getbit("flags", lit(bit)) == 1 for bit, name in enumerate(DETECTORS)
    }
    detector_metrics = [
        struct(
            lit(name).alias("detector"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_abusive).alias("caught"),
            count_if(is_flagged & ~is_abusive).alias("false_alarms"),
            count_if(~is_flagged & is_abusive).alias("missed"),
            count_if(is_flagged & is_abusive & has_single_flag).alias("sole_catches"),
        )
        for name, is_flagged in {**flagged_by, "any": col("flags") > 0}.items()
    ]
    ratios = {
        "precision": expr("try_divide(caught, caught + false_alarms)"),
        "recall": expr("try_divide(caught, caught + missed)"),
    }
    return (
        clients.agg(array(*detector_metrics).alias("rows"))
        .select(inline("rows"))
        .withColumns(ratios)
    )
