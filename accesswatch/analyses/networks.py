"""Burst analyses by network and subnet rather than by individual IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode_outer,
    lit,
    substring_index,
    when,
)

from accesswatch.functions.addresses import (
    ipv4_number,
    is_cidr,
    is_ipv4,
    leading_bits,
    subnet_24,
)
from accesswatch.monitors.rules import CLIENT_BURSTS, CountMonitor
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.ranks import top_per_key
from accesswatch.operators.windows import prefilter_events


def with_network(clients: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``prefix_length``, ``network_name`` and ``trusted`` to each client by longest prefix match.

    ``clients`` must have one row per ``client_ip``. Each is looked up once per prefix length in use (at most 33),
    which allows an equi-join. Duplicate ranges are resolved by preferring trusted ones, then by ascending name.
    """
    cidr = col("cidr")
    prefix_length = substring_index(cidr, "/", -1).try_cast("int")
    valid_ranges = ranges.filter(is_cidr(cidr)).select(
        prefix_length.alias("bits"),
        leading_bits(ipv4_number(substring_index(cidr, "/", 1)), prefix_length).alias(
            "prefix"
        ),
        prefix_length.alias("prefix_length"),
        "network_name",
        coalesce("is_trusted", lit(False)).alias("trusted"),
    )
    networks = top_per_key(
        valid_ranges,
        ["bits", "prefix"],
        [desc("trusted"), asc_nulls_last("network_name")],
        1,
    )
    distinct_lengths = lit(valid_ranges.agg(collect_set("bits")).first()[0]).cast(
        "array<int>"
    )
    prefixes = (
        clients.withColumn("address", ipv4_number(col("client_ip")))
        .withColumn(
            "bits", explode_outer(when(col("address").isNotNull(), distinct_lengths))
        )
        .withColumn("prefix", leading_bits(col("address"), col("bits")))
    )
    matches = null_safe_join(
        prefixes, networks.drop("place"), ["bits", "prefix"], "left"
    )
    return (
        top_per_key(matches, ["client_ip"], [desc_nulls_last("prefix_length")], 1)
        .select(*clients.columns, "prefix_length", "network_name", "trusted")
        .fillna({"trusted": False})
    )


def bursting_networks(
    events: DataFrame, ranges: DataFrame, monitor: CountMonitor = CLIENT_BURSTS
) -> DataFrame:
    """Return each client that raised a burst alert, with its network, so proxies and partners can be exempted."""
    clients = (
        monitor.evaluate(events.dropna(subset=["client_ip"]))
        .groupBy("client_ip")
        .agg(count("*").alias("alert_windows"), F.max("count").alias("peak_count"))
    )
    return with_network(clients, ranges)


def subnet_bursts(
    events: DataFrame, threshold: int = 30, monitor: CountMonitor = CLIENT_BURSTS
) -> DataFrame:
    """Return windows where a /24 subnet exceeds ``threshold``, excluding clients above the monitor's threshold."""
    subnets = _subnet_blocks(
        _below_threshold_blocks(events, threshold, monitor), monitor
    )
    return monitor.windows.unpack(
        subnets, ["subnet"], ["count", "clients"], threshold
    ).drop("window_end")


def subnet_burst_clients(
    events: DataFrame, threshold: int = 30, monitor: CountMonitor = CLIENT_BURSTS
) -> DataFrame:
    """Return the distinct clients that contribute to any of the :func:`subnet_bursts`."""
    client_counts = _below_threshold_blocks(events, threshold, monitor)
    bursting_subnets = _subnet_blocks(client_counts, monitor).filter(
        array_max("count") > threshold
    )
    in_burst = array_contains(
        monitor.windows.each(f"quiet[{{i}}] > 0 AND count[{{i}}] > {threshold}"), True
    )
    contributors = null_safe_join(
        client_counts, bursting_subnets, ["block", "subnet"], "left_semi", in_burst
    )
    return contributors.select("client_ip").distinct()


def _below_threshold_blocks(
    events: DataFrame, threshold: int, monitor: CountMonitor
) -> DataFrame:
    """Return per-window request counts (``quiet``) by client and block, zeroing those above the monitor's threshold.

    Prefiltering may undercount windows in which the subnet's total does not exceed ``threshold``.
    """
    client_ip = col("client_ip")
    requests = (
        monitor.watched(events)
        .filter(is_ipv4(client_ip))
        .withColumn("subnet", subnet_24(client_ip))
    )
    counts = monitor.windows.each(
        f"if(sum(int({{holds}})) <= {monitor.threshold}, sum(int({{holds}})), 0)"
    )
    return (
        monitor.windows.in_blocks(
            prefilter_events(requests, ["subnet"], monitor.windows, threshold)
        )
        .groupBy("block", "client_ip")
        .agg(counts.alias("quiet"))
        .withColumn("subnet", subnet_24(client_ip))
    )


def _subnet_blocks(client_counts: DataFrame, monitor: CountMonitor) -> DataFrame:
    return client_counts.groupBy("block", "subnet").agg(
        monitor.windows.each("sum(quiet[{i}])").alias("count"),
        monitor.windows.each("sum(int(quiet[{i}] > 0))").alias("clients"),
    )
