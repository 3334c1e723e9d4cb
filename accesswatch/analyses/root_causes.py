"""Correlate alerts of all types into incidents and rank their likely root causes.

An *episode* is any number of consecutive minutes in which one client has burst alerts, or one host has client error,
server error or latency alerts. The requests behind those alerts are its *symptoms*. Two episodes are related if they
overlap in at least one minute and implicate the same server, host or network. An episode implicates a value if it
alerts on that value, or if the value accounts for most of its symptoms and is significantly over-represented. An
*incident* is a connected component of related episodes, so every alert belongs to exactly one. A likely root cause is
a server, host, network or country with a larger share of the incident's symptoms than of all traffic.

The events are scanned twice: once to compute all alerts and background shares, and once to count the symptoms.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from accesswatch.analyses.latency import detect_spikes_from_means
from accesswatch.analyses.networks import with_network
from accesswatch.analyses.outages import is_failing
from accesswatch.functions.periods import MINUTE, floor_to
from accesswatch.functions.statuses import CLIENT_ERROR, SERVER_ERROR
from accesswatch.monitors.rules import CLIENT_BURSTS, HOST_ERRORS, CountMonitor
from accesswatch.operators.graphs import connected_components
from accesswatch.operators.joins import null_safe_join, union_all
from accesswatch.operators.ranks import top_per_key
from accesswatch.operators.spans import join_spans, merge_spans
from accesswatch.operators.windows import window_counts
from accesswatch.session import run_in_parallel
from accesswatch.sources.events import timed
from accesswatch.storage.scratch import materialize

DIMENSIONS = ("server", "host", "network", "country")
SYMPTOMS = ("burst_requests", "client_errors", "server_errors", "slow_requests")

_FACET_KEY = ["dimension", "value"]
# Log-likelihood ratio threshold, equivalent to a likelihood ratio of about 1000:1.
_SIGNIFICANCE_THRESHOLD = 7


def root_causes(
    events: DataFrame, network_ranges: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top ``limit`` causes per incident, ranked by symptom ``coverage`` minus ``background`` share.

    ``alert_minutes`` is the number of minutes with an alert, summed over clients and hosts. An incident whose symptoms
    are null in every dimension gets a single row with no cause.
    """
    event_stats = materialize(_aggregate_events(events), "tallies")
    totals = event_stats.groupBy(*_FACET_KEY).agg(F.sum("requests").alias("requests"))
    clients = with_network(
        totals.filter("dimension = 'client_ip'").withColumnRenamed(
            "value", "client_ip"
        ),
        network_ranges,
    )
    lookups = [
        _alert_minutes(event_stats),
        clients.select("client_ip", col("network_name").alias("network"), "requests"),
    ]
    alerts, networks = run_in_parallel(
        events.sparkSession, lambda df: materialize(df, "lookup"), lookups
    )
    alerts = materialize(_with_episodes(alerts), "alerts")
    symptoms = materialize(_count_symptoms(events, alerts, networks), "symptoms")
    background = _background_shares(totals, networks)
    components = connected_components(
        _episode_edges(alerts, symptoms, background)
    ).toDF("episode", "incident_id")

    def group_by_incident(df: DataFrame, *keys: str) -> GroupedData:
        labelled = null_safe_join(df, components, ["episode"], "left")
        return labelled.groupBy(
            coalesce("incident_id", "episode").alias("incident_id"), *keys
        )

    incidents = group_by_incident(alerts).agg(
        F.min("start").alias("incident_start"),
        F.max("end").alias("incident_end"),
        F.count("*").alias("alert_minutes"),
    )
    symptom_counts = group_by_incident(symptoms, *_FACET_KEY).agg(
        *[F.sum(name).alias(name) for name in ("symptoms", *SYMPTOMS)]
    )
    return _rank_causes(incidents, symptom_counts, background, limit)


def _facet(dimension: str | None, *more: Column) -> Column:
    value = col(dimension) if dimension else lit(None)
    return struct(lit(dimension).alias("dimension"), value.alias("value"), *more)


def _aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate events per client, host, server and country, each at the coarsest time granularity its alerts allow."""
    event_sec = col("event_sec")
    time_buckets = {
        "client_ip": event_sec,
        "host": when(CLIENT_ERROR.matches(), event_sec).otherwise(
            floor_to(event_sec, MINUTE)
        ),
        "server": lit(None),
        "country": lit(None),
    }
    facets = array(
        *(
            _facet(dimension, bucket.alias("event_sec"))
            for dimension, bucket in time_buckets.items()
        )
    )
    return (
        events.select("status", "request_time", inline(facets))
        .groupBy(*_FACET_KEY, "event_sec")
        .agg(
            F.count("*").alias("requests"),
            CLIENT_ERROR.tally().alias("refusals"),
            SERVER_ERROR.tally().alias("failures"),
            F.sum("request_time").alias("time_sum"),
            F.count("request_time").alias("time_count"),
        )
    )


def _background_shares(totals: DataFrame, networks: DataFrame) -> DataFrame:
    """Return each dimension value's share of all requests as ``background``."""
    by_network = networks.groupBy(
        lit("network").alias("dimension"), col("network").alias("value")
    )
    traffic = totals.filter("dimension != 'client_ip'").unionByName(
        by_network.agg(F.sum("requests").alias("requests"))
    )
    (total_requests,) = (
        totals.filter("dimension = 'server'").agg(F.sum("requests")).first()
    )
    return traffic.select(
        *_FACET_KEY, (col("requests") / total_requests).alias("background")
    )


def _alert_minutes(event_stats: DataFrame) -> DataFrame:
    """Return the alert type flags and slow-request threshold for each minute in which a client or host has an alert."""

    def to_alerts(
        df: DataFrame, dimension: str, kind: str, slow_threshold: Column | None = None
    ) -> DataFrame:
        constants = {"dimension": dimension, "kind": kind, "slow_from": slow_threshold}
        return df.select(
            "value",
            "minute",
            *(lit(value).alias(name) for name, value in constants.items()),
        )

    def evaluate_monitor(
        monitor: CountMonitor, weight_col: str, kind: str
    ) -> DataFrame:
        per_second = timed(
            event_stats.filter(
                (col("dimension") == monitor.key) & (col(weight_col) > 0)
            )
        )
        windows = window_counts(
            per_second, ["value"], monitor.windows, monitor.threshold, weight=weight_col
        )
        minutes = sequence(
            floor_to("window_start", MINUTE),
            floor_to(col("window_end") - 1, MINUTE),
            lit(MINUTE),
        )
        return to_alerts(
            windows.withColumn("minute", explode(minutes)), monitor.key, kind
        )

    host_stats = (
        event_stats.filter("dimension = 'host'")
        .groupBy("value", floor_to("event_sec", MINUTE).alias("minute"))
        .agg(
            is_failing(F.sum("failures"), F.sum("requests")).alias("failing"),
            try_divide(F.sum("time_sum"), F.sum("time_count")).alias(
                "avg_request_time"
            ),
        )
    )
    spikes = detect_spikes_from_means(
        host_stats.withColumns({"host": col("value"), "window_start": col("minute")})
    )
    alert_dfs = [
        evaluate_monitor(CLIENT_BURSTS, "requests", "bursting"),
        evaluate_monitor(HOST_ERRORS, "refusals", "refusing"),
        to_alerts(host_stats.filter("failing"), "host", "failing"),
        to_alerts(spikes, "host", "slow", col("baseline_mean") + col("baseline_sd")),
    ]
    flags = [
        bool_or(col("kind") == kind).alias(kind)
        for kind in ("bursting", "refusing", "failing")
    ]
    return (
        union_all(alert_dfs)
        .groupBy(*_FACET_KEY, "minute")
        .agg(*flags, F.max("slow_from").alias("slow_from"))
    )


def _with_episodes(alerts: DataFrame) -> DataFrame:
    """Add the ``episode`` ID and the episode's ``start`` and ``end`` to each alert minute."""
    spans = alerts.select(
        *_FACET_KEY, col("minute").alias("start"), (col("minute") + MINUTE).alias("end")
    )
    joined = join_spans(
        alerts, merge_spans(spans, _FACET_KEY, MINUTE), _FACET_KEY, "minute"
    )
    return joined.withColumn("episode", xxhash64(*_FACET_KEY, "start"))


def _count_symptoms(
    events: DataFrame, alerts: DataFrame, networks: DataFrame
) -> DataFrame:
    """Count symptoms per episode and non-null dimension value. Rows with a null dimension hold the episode totals."""
    conditions = (
        col("bursting"),
        col("refusing") & CLIENT_ERROR.matches(),
        col("failing") & SERVER_ERROR.matches(),
        col("request_time") > col("slow_from"),
    )
    alert_facets = inline(array(_facet("client_ip"), _facet("host")))
    keyed_events = events.select(
        "*", floor_to("event_sec", MINUTE).alias("minute"), alert_facets
    )
    counts = {
        "symptoms": F.count("*"),
        **dict(zip(SYMPTOMS, map(count_if, conditions))),
    }
    symptom_counts = (
        null_safe_join(keyed_events, alerts, [*_FACET_KEY, "minute"])
        .filter(greatest(*conditions))
        .groupBy("episode", "client_ip", "server", "host", "country")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return (
        symptom_counts.join(networks, "client_ip", "left")
        .select("episode", *counts, inline(array(*map(_facet, (*DIMENSIONS, None)))))
        .filter(col("dimension").isNull() | col("value").isNotNull())
        .groupBy("episode", *_FACET_KEY)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def _episode_edges(
    alerts: DataFrame, symptoms: DataFrame, background: DataFrame
) -> DataFrame:
    """Build edges between related episodes, linking each to the lowest ID per minute and facet rather than pairwise."""
    totals = symptoms.filter("dimension IS NULL").select(
        "episode", col("symptoms").alias("all_symptoms")
    )
    implicated_facets = (
        null_safe_join(
            symptoms.filter("dimension != 'country'").join(background, _FACET_KEY),
            totals,
            ["episode"],
        )
        .filter("2 * symptoms > all_symptoms")
        .filter(
            f"symptoms * ln(symptoms / all_symptoms / background) > {_SIGNIFICANCE_THRESHOLD}"
        )
        .select("episode", *_FACET_KEY)
        .union(alerts.select("episode", *_FACET_KEY))
        .distinct()
    )
    facet_minutes = alerts.select("episode", "minute").join(
        implicated_facets, "episode"
    )
    min_ids = facet_minutes.groupBy(*_FACET_KEY, "minute").agg(
        F.min("episode").alias("other")
    )
    return null_safe_join(facet_minutes, min_ids, [*_FACET_KEY, "minute"]).select(
        col("episode").alias("node"), "other"
    )


def _rank_causes(
    incidents: DataFrame, symptom_counts: DataFrame, background: DataFrame, limit: int
) -> DataFrame:
    is_total = col("dimension").isNull()
    totals = symptom_counts.filter(is_total).select(
        "incident_id", *SYMPTOMS, col("symptoms").alias("all_symptoms")
    )
    candidates = (
        symptom_counts.filter(~is_total).drop(*SYMPTOMS).join(background, _FACET_KEY)
    )
    scored = (
        null_safe_join(candidates, totals.drop(*SYMPTOMS), ["incident_id"])
        .withColumn("coverage", col("symptoms") / col("all_symptoms"))
        .withColumn("score", col("coverage") - col("background"))
    )
    top_candidates = top_per_key(
        scored, ["incident_id"], [desc("score"), *_FACET_KEY], limit
    )
    causes = top_candidates.select(
        "incident_id", "place", *_FACET_KEY, "coverage", "background", "score"
    )
    return incidents.join(totals.drop("all_symptoms"), "incident_id").join(
        causes, "incident_id", "left"
    )
