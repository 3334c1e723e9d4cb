"""Operators on time spans: half-open intervals ``[start, end)`` in epoch seconds.

The operators bin time into blocks and partition by key and block, so the work per task is bounded by the block
length in seconds, regardless of how many rows a key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from accesswatch.functions.periods import DAY, HOUR, floor_to
from accesswatch.operators.joins import null_safe_join

Aggregate = Callable[[str], Column]


def _explode_to_blocks(spans: DataFrame, block: int) -> DataFrame:
    """Explode each span into one row per ``block`` that it overlaps."""
    blocks = sequence(
        floor_to("start", block), floor_to(col("end") - 1, block), lit(block)
    )
    return spans.withColumn("block", explode(blocks))


def count_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], block: int = HOUR
) -> DataFrame:
    """Return disjoint spans per key, each with a constant, positive count of overlapping input spans as ``level``."""
    start_event = struct(greatest("start", "block").alias("at"), lit(1).alias("change"))
    end_event = struct(
        least("end", col("block") + block).alias("at"), lit(-1).alias("change")
    )
    deltas = (
        _explode_to_blocks(spans, block)
        .select(*keys, "block", inline(array(start_event, end_event)))
        .groupBy(*keys, "block", "at")
        .agg(F.sum("change").alias("change"))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    return deltas.select(
        *keys,
        col("at").alias("start"),
        lead("at").over(block_window).alias("end"),
        F.sum("change")
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("level"),
    ).filter(col("level") > 0)


def merge_spans_within(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent spans in one sorted pass per key. The keys must bound each group's size."""
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            when(coalesce(col("start") > prev_max_end, lit(True)), col("start")),
        )
        .withColumn(
            "chain",
            F.max("opening").over(key_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "chain")
        .agg(
            F.max("end").alias("end"),
            *[agg_fn(name).alias(name) for name, agg_fn in (measures or {}).items()],
        )
        .withColumnRenamed("chain", "start")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    overhang: int | None,
    measures: Mapping[str, Aggregate] | None = None,
    block: int = DAY,
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent spans.

    Spans are merged within blocks first. Only results that may cross a block boundary are then merged in one
    group per key. These are identified using ``overhang``, the furthest a span can extend past the block in which it
    starts. The maximum span length is always sufficient; with None, all results are merged per key. ``measures``
    maps columns to aggregate functions that can be reapplied to partial results, such as ``F.sum``.
    """
    merged_by_block = merge_spans_within(
        spans.withColumn("block", floor_to("start", block)), [*keys, "block"], measures
    )
    is_final = (col("start") > col("block") + lit(overhang)) & (
        col("end") < col("block") + block
    )
    regrouped = merged_by_block.withColumn("block", when(is_final, col("block")))
    return merge_spans_within(regrouped, [*keys, "block"], measures).drop("block")


def join_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    time_col: str = "event_sec",
    how: str = "inner",
    block: int = 120,
) -> DataFrame:
    """Range-join each point by key to the span containing its ``time_col``. Each key's spans must be disjoint.

    The range condition is evaluated only against the few spans that share the point's key and block.
    """
    in_span = (col(time_col) >= col("start")) & (col(time_col) < col("end"))
    binned_points = points.withColumn("block", floor_to(time_col, block))
    return null_safe_join(
        binned_points, _explode_to_blocks(spans, block), [*keys, "block"], how, in_span
    ).drop("block")
