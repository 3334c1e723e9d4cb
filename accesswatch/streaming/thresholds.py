"""Error alerts with per-host thresholds, either configured manually or learned from history.

Both jobs join their thresholds to the aggregated windows rather than to the events, and rely on Spark to
broadcast the thresholds automatically when they are small enough.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    sqrt,
    timestamp_seconds,
)

from accesswatch.functions.periods import MINUTE
from accesswatch.functions.statuses import CLIENT_ERROR
from accesswatch.monitors.rules import HOST_ERRORS
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.windows import Windows, window_aggregate
from accesswatch.storage.table import Table
from accesswatch.streaming.aggregates import ChangelogJob

# Smooth each host's error rate with a prior of one error in ten requests, so that it is never 0 or 1.
PRIOR_ERRORS = 1
PRIOR_REQUESTS = 10


def build_limit_periods(limits: DataFrame, default_limit: int) -> DataFrame:
    """Convert a limit history to disjoint validity periods per host. Ties on ``valid_from`` use the lowest limit."""
    return (
        limits.dropna(subset=["host", "valid_from"])
        .groupBy("host", "valid_from")
        .agg(F.min(coalesce("max_4xx", lit(default_limit))).alias("threshold"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy("host").orderBy("valid_from")),
        )
    )


class HostLimitJob(ChangelogJob):
    """Alerts when a host's 4xx count exceeds the limit in effect at the start of the window."""

    name = "host_limit_alerts"
    schema = "window_start bigint, host string, count bigint, threshold int"
    keys = ("window_start", "host")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: DataFrame,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder, lateness_secs)
        self.periods = build_limit_periods(limits, HOST_ERRORS.threshold)

    def updates(self, messages: DataFrame) -> DataFrame:
        counts = replace(HOST_ERRORS, threshold=0).evaluate(
            self.events(messages, HOST_ERRORS.fields)
        )
        start_ts = timestamp_seconds("window_start")
        is_effective = (col("valid_from") <= start_ts) & coalesce(
            start_ts < col("valid_to"), lit(True)
        )
        return (
            null_safe_join(counts, self.periods, ["host"], "left", is_effective)
            .fillna({"threshold": HOST_ERRORS.threshold})
            .filter(col("count") > col("threshold"))
            .select("window_start", "host", "count", "threshold")
        )


def compute_baseline_error_rates(history: DataFrame) -> DataFrame:
    """Compute each host's smoothed 4xx error rate, ignoring events with a null status."""
    error_rate = (CLIENT_ERROR.tally() + PRIOR_ERRORS) / (count("*") + PRIOR_REQUESTS)
    return (
        history.dropna(subset=["status"])
        .groupBy("host")
        .agg(error_rate.alias("usual_share"))
    )


class LearnedErrorJob(ChangelogJob):
    """Computes the binomial z-score of the 4xx count per host and minute. Later successes can retract an alert."""

    name = "learned_error_alerts"
    schema = (
        "window_start bigint, host string, requests bigint, errors bigint, usual_share double, z_score double,"
        " alert boolean"
    )
    keys = ("window_start", "host")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 5,
        max_z: float = 4,
        lateness_secs: int | None = None,
    ):
        super().__init__(spark, folder, lateness_secs)
        self.shares = Table(
            spark,
            f"{folder}/shares",
            "host string, usual_share double, edition int",
            "edition",
        )
        self.min_errors = min_errors
        self.max_z = max_z

    def learn(self, history: DataFrame) -> None:
        """Store a new version of the baseline error rates. The job uses the latest version available at startup."""
        next_version = self.shares.refresh().version + 1
        self.shares.append(
            compute_baseline_error_rates(history).withColumn(
                "edition", lit(next_version)
            )
        )

    def updates(self, messages: DataFrame) -> DataFrame:
        events = self.events(messages, ["host", "status"]).dropna(subset=["status"])
        minute_counts = window_aggregate(
            events,
            ["host"],
            Windows.tumbling(MINUTE),
            requests=count("*"),
            errors=CLIENT_ERROR.tally(),
        )
        baseline_rates = (
            self.shares.refresh().read([self.shares.version]).drop("edition")
        )
        expected = col("requests") * col("usual_share")
        return (
            null_safe_join(
                minute_counts.filter(col("errors") >= self.min_errors),
                baseline_rates,
                ["host"],
                "left",
            )
            .fillna({"usual_share": PRIOR_ERRORS / PRIOR_REQUESTS})
            .withColumn(
                "z_score",
                (col("errors") - expected) / sqrt(expected * (1 - col("usual_share"))),
            )
            .withColumn("alert", F.round("z_score", 6) > self.max_z)
            .drop("window_end")
        )
