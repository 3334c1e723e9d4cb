"""Per-client traffic features used as input to the client models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from accesswatch.functions.periods import MINUTE, floor_to


def build_client_profiles(
    events: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute per-client ``requests``, distinct ``hosts``, ``peak_minute``, ``active_minutes`` and conditional counts.

    Grouping sets pre-aggregate by minute and by host in one pass, limiting skew from heavy clients such as proxies.
    """
    partial_counts = (
        events.dropna(subset=["client_ip"])
        .withColumns({"minute": floor_to("event_sec", MINUTE), **conditions})
        .groupingSets(
            [["client_ip", "minute"], ["client_ip", "host"]],
            "client_ip",
            "minute",
            "host",
        )
        .agg(
            count("*").alias("requests"),
            *[count_if(name).alias(name) for name in conditions],
        )
    )

    def get_minute_count(name: str) -> Column:
        return when(col("minute").isNotNull(), col(name))

    return partial_counts.groupBy("client_ip").agg(
        F.sum(get_minute_count("requests")).alias("requests"),
        count("host").alias("hosts"),
        F.max(get_minute_count("requests")).alias("peak_minute"),
        count("minute").alias("active_minutes"),
        *[F.sum(get_minute_count(name)).alias(name) for name in conditions],
    )
