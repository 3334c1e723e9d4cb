"""Approximate aggregations using bounded-size sketches. They are built before the shuffle, so skew adds no cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from accesswatch.functions.periods import DAY, HOUR, floor_to
from accesswatch.storage.table import Table

# 2^13 registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
_LOG2_REGISTERS = 13


def client_sketch() -> Column:
    """Aggregate non-null client IPs into a HyperLogLog sketch. IPs are hashed first because it skips empty strings."""
    return hll_sketch_agg(xxhash64("client_ip"), _LOG2_REGISTERS)


class ClientSketches:
    """Persisted daily sketches per host, used to estimate distinct clients over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            "host string, requests bigint, sketch binary, day_start bigint",
            "day_start",
        )

    def update(self, events: DataFrame) -> None:
        """Build daily sketches and overwrite those days' partitions. ``events`` must cover complete days."""
        self.table.refresh().replace(
            events.dropna(subset=["client_ip"])
            .groupBy("host", floor_to("event_sec", DAY).alias("day_start"))
            .agg(count("*").alias("requests"), client_sketch().alias("sketch"))
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct clients per host and day, plus an overall row per host with a null ``day_start``."""
        daily = self.table.refresh().read()
        overall = daily.groupBy("host").agg(
            F.sum("requests").alias("requests"), hll_union_agg("sketch").alias("sketch")
        )
        return daily.unionByName(overall, allowMissingColumns=True).select(
            "host",
            "day_start",
            "requests",
            hll_sketch_estimate("sketch").alias("approx_clients"),
        )


def latency_quantiles(events: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate p50, p95 and p99 request times per host, with a relative rank error of about ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = percentile_approx("request_time", list(quantiles.values()), accuracy)
    return (
        events.dropna(subset=["request_time"])
        .groupBy("host")
        .agg(
            count("*").alias("samples"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def heavy_hitter_clients(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the clients estimated to have sent more than ``1 / k`` of an hour's requests.

    The frequent-items sketch never underestimates, so there are no false negatives. With ``20 * k`` counters, it
    overestimates by less than a fifth of the threshold.
    """
    frequent_items = call_function(
        "approx_top_k", col("client_ip"), lit(2 * k), lit(20 * k)
    )
    return (
        events.dropna(subset=["client_ip"])
        .groupBy(floor_to("event_sec", HOUR).alias("hour_start"))
        .agg(frequent_items.alias("frequent"), count("*").alias("hour_requests"))
        .select(
            "hour_start",
            inline("frequent").alias("client_ip", "approx_requests"),
            "hour_requests",
        )
        .filter(col("approx_requests") * k > col("hour_requests"))
    )
