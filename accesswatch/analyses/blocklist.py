"""Derive client bans from burst alerts and measure the traffic they would have blocked."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from accesswatch.analyses.episodes import alert_spans
from accesswatch.analyses.networks import with_network
from accesswatch.functions.periods import DAY, HOUR
from accesswatch.functions.statuses import SUCCESS
from accesswatch.monitors.rules import CLIENT_BURSTS, CountMonitor
from accesswatch.operators.joins import null_safe_join, count_distinct_rows
from accesswatch.operators.sequences import with_lookback
from accesswatch.operators.spans import join_spans, merge_spans
from accesswatch.storage.scratch import materialize


def ban_periods(
    events: DataFrame,
    ranges: DataFrame,
    first_ban_secs: int = 600,
    monitor: CountMonitor = CLIENT_BURSTS,
) -> DataFrame:
    """Return disjoint ban spans, with an ``episodes`` count, for each bursting client outside the trusted networks.

    A ban starts when an episode's first alert window closes and ends ``first_ban_secs`` after the episode. This
    penalty doubles for each of the client's episodes that started in the preceding 24 hours, capped at one day.
    """
    episodes = alert_spans(events.dropna(subset=["client_ip"]), monitor)
    untrusted = (
        with_network(episodes.select("client_ip").distinct(), ranges)
        .filter("NOT trusted")
        .select("client_ip")
    )
    untrusted_episodes = null_safe_join(episodes, untrusted, ["client_ip"], "left_semi")
    prior_count = count("*").over(
        Window.partitionBy("client_ip", "block").orderBy("start").rangeBetween(-DAY, -1)
    )
    penalty_secs = least(first_ban_secs * F.pow(2, "earlier"), lit(DAY)).cast("bigint")
    bans = (
        with_lookback(untrusted_episodes, "start", DAY, DAY)
        .withColumn("earlier", prior_count)
        .filter(~col("borrowed"))
        .select(
            "client_ip",
            (col("start") + monitor.windows.size).alias("start"),
            (col("end") + penalty_secs).alias("end"),
            lit(1).alias("episodes"),
        )
    )
    return materialize(
        merge_spans(bans, ["client_ip"], overhang=None, measures={"episodes": F.sum}),
        "bans",
    )


def ban_impact(events: DataFrame, bans: DataFrame) -> DataFrame:
    """Count the total and successful requests that each ban would have blocked."""
    counts = count_distinct_rows(
        events.withColumn("success", SUCCESS.matches()),
        "client_ip",
        "event_sec",
        "success",
    )
    return (
        join_spans(counts, bans, ["client_ip"], block=3 * HOUR)
        .unionByName(bans.withColumn("copies", lit(0)), allowMissingColumns=True)
        .groupBy(
            "client_ip",
            col("start").alias("banned_from"),
            col("end").alias("banned_until"),
            "episodes",
        )
        .agg(
            F.sum("copies").alias("blocked_requests"),
            expr("sum(if(success, copies, 0)) AS blocked_successes"),
        )
    )
