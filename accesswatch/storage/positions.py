"""Idempotent appends keyed by position (topic, partition, offset). Cost scales with the batch, not the table."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accesswatch.functions.periods import floor_to
from accesswatch.sources.tables import POSITION_COLUMNS
from accesswatch.storage.table import Table

OFFSETS_PER_SEGMENT = 2**24

_MAX_FILTER_TERMS = 32


def with_segment(df: DataFrame) -> DataFrame:
    """Add ``segment``, a fixed-size offset bucket, for use as a partition column.

    It is derived from the offset alone, so duplicates always land in the same partition. Since offsets increase over
    time, new messages touch only the newest segments and expiry only the oldest.
    """
    return df.withColumn("segment", floor_to("msg_offset", OFFSETS_PER_SEGMENT))


def append_new_positions(
    table: Table,
    df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    spans: Sequence[Row] | None = None,
) -> None:
    """Deduplicate ``df`` by position and append the rows not yet in the table, applying ``prepare`` to only those.

    The table's high-water marks hold the highest offset of each topic partition. Rows above the mark are known to be
    new, so a batch of new offsets needs no table scan. Other rows are anti-joined against only their table partitions,
    where Parquet statistics skip data outside their offset ranges. A position must always map to the same partition.

    To save a scan, pass ``spans``: the result of :func:`collect_offset_ranges` on ``df``, grouped by table partition.
    """
    high_water_marks = table.refresh().marks
    if spans is None:
        spans = collect_offset_ranges(df, table.partition_by)
    if table.partitions() and not high_water_marks:
        high_water_marks = {
            key: bounds.high
            for key, bounds in _offset_ranges_by_partition(
                collect_offset_ranges(table.read())
            ).items()
        }
    batch_ranges = _offset_ranges_by_partition(spans)
    overlapping_ranges = sorted(
        (
            bounds.topic,
            bounds.msg_partition,
            bounds.low,
            min(bounds.high, high_water_marks[key]),
        )
        for key, bounds in batch_ranges.items()
        if key in high_water_marks and bounds.low <= high_water_marks[key]
    )
    new_df = df.dropDuplicates(list(POSITION_COLUMNS))
    if overlapping_ranges:
        spans_to_check = [
            span
            for span in spans
            if _high_water_mark_key(span) in high_water_marks
            and span.low <= high_water_marks[_high_water_mark_key(span)]
        ]
        existing_df = table.read(table.partitions_of(spans_to_check)).filter(
            _build_range_filter(overlapping_ranges)
        )
        new_df = new_df.join(existing_df, list(POSITION_COLUMNS), "left_anti")
    updated_marks = {
        key: max(bounds.high, high_water_marks.get(key, bounds.high))
        for key, bounds in batch_ranges.items()
    }
    table.append(
        prepare(new_df) if prepare else new_df, {**high_water_marks, **updated_marks}
    )


def collect_offset_ranges(df: DataFrame, *group_cols: str) -> list[Row]:
    """Collect the minimum (``low``) and maximum (``high``) offset per topic partition and ``group_cols``."""
    offset_aggs = F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high")
    return (
        df.dropna(subset=["msg_offset"])
        .groupBy("topic", "msg_partition", *group_cols)
        .agg(*offset_aggs)
        .collect()
    )


def _high_water_mark_key(span: Row) -> str:
    """Return the key of a topic partition's high-water mark."""
    return f"{span.topic}+{span.msg_partition}"


def _offset_ranges_by_partition(spans: Sequence[Row]) -> dict[str, Row]:
    """Merge ``spans`` into one offset range per topic partition, indexed by high-water mark key."""
    ranges = {}
    for span in spans:
        current = ranges.get(_high_water_mark_key(span), span)
        low = min(span.low, current.low)
        high = max(span.high, current.high)
        ranges[_high_water_mark_key(span)] = Row(
            topic=span.topic, msg_partition=span.msg_partition, low=low, high=high
        )
    return ranges


def _build_range_filter(ranges: Sequence[tuple[str, int, int, int]]) -> Column:
    """Build a predicate that covers all of the sorted ``(topic, partition, low, high)`` ranges.

    Adjacent ranges share a term to bound the predicate's size, so it may also match other rows.
    """

    def build_bounding_predicate(chunk: Sequence[tuple]) -> Column:
        topics, partitions, lows, highs = zip(*chunk)
        column_values = zip(POSITION_COLUMNS, (topics, partitions, lows + highs))
        return reduce(
            and_,
            (
                col(name).between(min(values), max(values))
                for name, values in column_values
            ),
        )

    chunk_size = -(-len(ranges) // _MAX_FILTER_TERMS)
    return reduce(
        or_,
        (
            build_bounding_predicate(ranges[start : start + chunk_size])
            for start in range(0, len(ranges), chunk_size)
        ),
    )
