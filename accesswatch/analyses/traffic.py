"""Traffic volume analyses by client, host, server and time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    lag,
    least,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from accesswatch.functions.periods import DAY, floor_to
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.ranks import top_per_key
from accesswatch.operators.spans import count_overlapping_spans
from accesswatch.operators.windows import Windows, window_counts

LOAD_WINDOWS = Windows(size=1_800, hop=300)
BREAKDOWN_DIMENSIONS = ("country", "server", "method", "status")


def _with_day_start(events: DataFrame) -> DataFrame:
    return events.withColumn("day_start", floor_to("event_sec", DAY))


def server_load(events: DataFrame, windows: Windows = LOAD_WINDOWS) -> DataFrame:
    """Count requests per server in sliding windows."""
    return window_counts(events, ["server"], windows)


def peak_concurrency(events: DataFrame, max_duration: int = DAY) -> DataFrame:
    """Return each server's peak concurrent requests, the first second at that peak, and its total busy seconds.

    Requests are logged on completion. A request with a negative duration or one above ``max_duration`` counts only
    towards the second in which it was logged.
    """
    duration = when(
        col("request_time").between(0, max_duration), floor("request_time")
    ).otherwise(0)
    last_sec = col("event_sec")
    request_spans = events.select(
        "server", (last_sec - duration).alias("start"), (last_sec + 1).alias("end")
    )
    return (
        count_overlapping_spans(request_spans, ["server"])
        .groupBy("server", "level")
        .agg(
            F.min("start").alias("first_sec"),
            F.sum(col("end") - col("start")).alias("secs"),
        )
        .groupBy("server")
        .agg(
            F.max("level").alias("peak_requests"),
            max_by("first_sec", "level").alias("peak_sec"),
            F.sum("secs").alias("busy_secs"),
        )
    )


def top_clients(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` clients by request count per host and day, with their share of that group's requests."""
    group_keys = ["day_start", "host"]
    counts = (
        _with_day_start(events)
        .groupBy(*group_keys, "client_ip")
        .agg(count("*").alias("requests"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("requests").alias("total"))
    # Ranking the null client last, instead of filtering it out first, lets both branches share one scan.
    order_by = [col("client_ip").isNull(), desc("requests"), "client_ip"]
    top_counts = top_per_key(counts, group_keys, order_by, limit).dropna(
        subset=["client_ip"]
    )
    return null_safe_join(top_counts, totals, group_keys).select(
        *group_keys,
        "place",
        "client_ip",
        "requests",
        (col("requests") / col("total")).alias("share"),
    )


def breakdown(
    events: DataFrame, dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS
) -> DataFrame:
    """Compute daily request counts and mean request time for every subset of ``dimensions``.

    ``rolled_up`` is a bitmask of the dimensions that a row aggregates over, with the last dimension as the lowest bit.
    Events are pre-aggregated at the finest granularity, so the grouping sets expand those totals, not the raw events.
    """
    base_totals = (
        _with_day_start(events)
        .groupBy("day_start", *dimensions)
        .agg(
            count("*").alias("requests"),
            F.sum("request_time").alias("seconds"),
            count("request_time").alias("timed"),
        )
    )
    grouping_sets = [
        ["day_start", *[name for bit, name in enumerate(dimensions) if mask >> bit & 1]]
        for mask in range(2 ** len(dimensions))
    ]
    return (
        base_totals.groupingSets(grouping_sets, "day_start", *dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("requests").alias("requests"),
            try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_request_time"),
        )
        .select("day_start", "rolled_up", *dimensions, "requests", "avg_request_time")
    )


def client_turnover(events: DataFrame) -> DataFrame:
    """Count distinct clients, first-time clients and clients retained from the previous day, per host and day."""
    visits = (
        _with_day_start(events.dropna(subset=["client_ip"]))
        .select("host", "client_ip", "day_start")
        .distinct()
    )
    previous_day = lag("day_start").over(
        Window.partitionBy("host", "client_ip").orderBy("day_start")
    )
    return (
        visits.withColumn("away", col("day_start") - previous_day)
        .groupBy("day_start", "host")
        .agg(
            count("*").alias("clients"),
            count_if(col("away").isNull()).alias("new_clients"),
            count_if(col("away") == DAY).alias("retained_clients"),
        )
    )


def stratified_sample(records: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` records per host and status. ``weight`` is the number of records each one represents.

    Sampling uses a hash of ``record_id`` and ``seed``, so it is deterministic regardless of row order or retries.
    """
    strata_keys = ["host", "status"]
    sampled = top_per_key(
        records, strata_keys, [xxhash64("record_id", lit(seed)), "record_id"], size
    )
    numbered = sampled.withColumn(
        "draw_no",
        row_number().over(Window.partitionBy(*strata_keys).orderBy("record_id")),
    )
    weight = col("count") / least("count", lit(size))
    return null_safe_join(
        numbered, records.groupBy(*strata_keys).count(), strata_keys
    ).select(*strata_keys, "draw_no", "record_id", weight.alias("weight"))
