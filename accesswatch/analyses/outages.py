"""Detect outages from server errors, correlated host failures (shared back ends) and traffic drops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, least, lit, when

from accesswatch.functions.periods import DAY, HOUR, MINUTE, floor_to
from accesswatch.functions.statuses import SERVER_ERROR, SUCCESS
from accesswatch.operators.overlaps import find_overlapping_sets
from accesswatch.operators.sequences import with_lookback


def _server_errors_per_minute(events: DataFrame) -> DataFrame:
    return events.groupBy("host", floor_to("event_sec", MINUTE).alias("minute")).agg(
        count("*").alias("requests"), SERVER_ERROR.tally().alias("errors")
    )


def budget_burn(
    events: DataFrame,
    budget: float = 0.1,
    short_secs: int = 300,
    long_secs: int = HOUR,
    min_requests: int = 20,
) -> DataFrame:
    """Return minutes that end with a host's 5xx rate above ``budget`` in both a short and a long trailing window.

    The long window confirms that the impact is significant, and the short window that it is ongoing.
    """
    host_window = Window.partitionBy("host", "block").orderBy("minute")

    def rolling_sum(column: str, secs: int) -> Column:
        running_total = F.sum(column).over(
            host_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        prior_total = F.sum(column).over(
            host_window.rangeBetween(Window.unboundedPreceding, -secs)
        )
        return running_total - coalesce(prior_total, lit(0))

    minute_counts = _server_errors_per_minute(events.dropna(subset=["status"]))
    exceeds_budget = (col("long_requests") >= min_requests) & (
        least("short_share", "long_share") > budget
    )
    return (
        with_lookback(minute_counts, "minute", long_secs, DAY)
        .select(
            (col("minute") + MINUTE).alias("window_end"),
            "host",
            rolling_sum("requests", long_secs).alias("long_requests"),
            (
                rolling_sum("errors", short_secs) / rolling_sum("requests", short_secs)
            ).alias("short_share"),
            (
                rolling_sum("errors", long_secs) / rolling_sum("requests", long_secs)
            ).alias("long_share"),
            "borrowed",
        )
        .filter(~col("borrowed") & exceeds_budget)
        .drop("borrowed")
    )


def is_failing(
    errors: Column, requests: Column, min_errors: int = 3, max_error_rate: float = 0.2
) -> Column:
    """Return whether there are at least ``min_errors`` 5xx responses and their rate exceeds ``max_error_rate``."""
    return (errors >= min_errors) & (errors / requests > max_error_rate)


def failing_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes in which each host meets the :func:`is_failing` condition."""
    return _server_errors_per_minute(events).filter(
        is_failing(col("errors"), col("requests"))
    )


def joint_failures(events: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return host pairs that failed together, with the Jaccard similarity of their failing minutes as ``overlap``."""
    pairs = find_overlapping_sets(
        failing_minutes(events.dropna(subset=["host"])), "host", "minute", min_shared
    )
    return pairs.toDF(
        "host_a", "host_b", "shared_minutes", "minutes_a", "minutes_b"
    ).withColumn(
        "overlap", expr("shared_minutes / (minutes_a + minutes_b - shared_minutes)")
    )


def success_drops(
    events: DataFrame, min_previous: int = 5, ratio: float = 0.5
) -> DataFrame:
    """Return hours in which a country's success count fell below ``ratio`` times that of the same hour a day earlier.

    Drops to zero are included, but hours with no events at all are treated as missing data and are not reported.
    """
    hour = floor_to("event_sec", HOUR).alias("hour")
    hourly = events.groupBy(hour, "country").agg(SUCCESS.tally().alias("successes"))
    # Emit each count twice: for its own hour, and as the baseline for the same hour the next day.
    day_over_day = (
        hourly.withColumn("shift", explode(lit([0, DAY])))
        .groupBy((col("hour") + col("shift")).alias("hour_start"), "country")
        .agg(
            F.sum(when(col("shift") == 0, col("successes"))).alias("count"),
            F.sum(when(col("shift") == DAY, col("successes"))).alias("previous_count"),
        )
        .withColumn("logged", count("count").over(Window.partitionBy("hour_start")) > 0)
        .fillna({"count": 0})
    )
    previous_count = col("previous_count")
    has_dropped = (previous_count >= min_previous) & (
        col("count") < previous_count * ratio
    )
    return day_over_day.filter(col("logged") & has_dropped).drop("logged")
