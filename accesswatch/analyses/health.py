"""Dashboard tables of each host's traffic, errors, clients and response time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from accesswatch.functions.periods import DAY, HOUR, MINUTE, floor_to
from accesswatch.functions.statuses import CLIENT_ERROR, SERVER_ERROR, SUCCESS
from accesswatch.session import run_in_parallel
from accesswatch.storage.scratch import materialize
from accesswatch.storage.table import Table

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_COUNTS = ("requests", "count_2xx", "count_4xx", "count_5xx")


def client_minutes(events: DataFrame) -> DataFrame:
    """Pre-aggregate by minute, host and client, the minimum detail needed for exact client counts at every grain."""
    return events.groupBy(
        floor_to("event_sec", MINUTE).alias("minute"), "host", "client_ip"
    ).agg(
        count("*").alias("requests"),
        SUCCESS.tally().alias("count_2xx"),
        CLIENT_ERROR.tally().alias("count_4xx"),
        SERVER_ERROR.tally().alias("count_5xx"),
        F.sum("request_time").alias("seconds"),
        count("request_time").alias("timed"),
    )


def host_health(minute_stats: DataFrame, period_secs: int) -> DataFrame:
    """Roll up the output of :func:`client_minutes` to one row per host and period."""
    client_stats = minute_stats.withColumn(
        "period_start", floor_to("minute", period_secs)
    )
    if period_secs > MINUTE:
        sums = [F.sum(name).alias(name) for name in (*_COUNTS, "seconds", "timed")]
        client_stats = client_stats.groupBy("period_start", "host", "client_ip").agg(
            *sums
        )
    return client_stats.groupBy("period_start", "host").agg(
        *[F.sum(name).alias(name) for name in _COUNTS],
        count("client_ip").alias("clients"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_request_time"),
    )


def write_health_tables(events: DataFrame, output_dir: str) -> dict[str, Table]:
    """Write one table per grain, partitioned by UTC day. Only partitions covered by ``events`` are overwritten."""
    spark = events.sparkSession
    minute_stats = materialize(client_minutes(events), "minutes")

    def write_table(grain: str) -> Table:
        health = host_health(minute_stats, GRAINS[grain]).withColumn(
            "day_start", floor_to("period_start", DAY)
        )
        table = Table(spark, f"{output_dir}/{grain}", health.schema, "day_start")
        table.replace(health)
        return table

    return dict(zip(GRAINS, run_in_parallel(spark, write_table, GRAINS)))
