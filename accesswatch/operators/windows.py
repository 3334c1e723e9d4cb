"""Batch and streaming aggregations over tumbling and hopping event-time windows.

Grouping by a 30-second window with a one-second hop duplicates each event 30 times in the shuffle and in
streaming state. To avoid this, consecutive windows are packed into a *block*: one row with a counter per window.
An event then falls into two blocks instead of 30 windows, and only blocks that exceed the threshold are exploded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    call_function,
    col,
    current_timestamp,
    explode,
    expr,
    get,
    lit,
    posexplode,
    shiftright,
    unix_millis,
    unix_seconds,
    when,
    window,
    xxhash64,
)

from accesswatch.functions.periods import floor_to

# Keeps a block's counters within Spark's codegen field limit, and its windows within one bitmask.
_MAX_WINDOWS_PER_BLOCK = 32
_STAMP_STEP = _MAX_WINDOWS_PER_BLOCK + 1


@dataclass(frozen=True)
class Windows:
    """Window specification: ``[s, s + size)`` for every epoch second ``s`` that is a multiple of ``hop``."""

    size: int
    hop: int

    def __post_init__(self) -> None:
        if not 0 < self.hop <= self.size:
            raise ValueError(
                f"need 0 < hop <= size, got hop {self.hop} and size {self.size}"
            )

    @classmethod
    def tumbling(cls, size: int) -> "Windows":
        return cls(size, size)

    @property
    def per_block(self) -> int:
        return min(ceil(self.size / self.hop), _MAX_WINDOWS_PER_BLOCK)

    @property
    def block_stride(self) -> int:
        """Seconds between the starts of consecutive blocks."""
        return self.per_block * self.hop

    def column(self) -> Column:
        """Return the native Spark window column, which yields one row per event and window."""
        return window("event_time", f"{self.size} seconds", f"{self.hop} seconds")

    def in_blocks(self, events: DataFrame) -> DataFrame:
        """Return one row per event and containing ``block``, with the event's ``offset`` from the block start."""
        block_windows = Windows(
            self.size + (self.per_block - 1) * self.hop, self.block_stride
        )
        return events.withColumn("block", block_windows.column()).withColumn(
            "offset", col("event_sec") - unix_seconds("block.start")
        )

    def each(self, template: str) -> Column:
        """Build an array column with one SQL expression per window in a block.

        In the template, ``{i}`` is the window index and ``{holds}`` tests whether the window contains the event.
        """
        exprs = (
            template.format(
                i=i,
                holds=f"(offset >= {i * self.hop} AND offset < {i * self.hop + self.size})",
            )
            for i in range(self.per_block)
        )
        return expr(f"array({', '.join(exprs)})")

    def index_range(self) -> tuple[Column, Column]:
        """Return the half-open index range of the block's windows that contain the event."""
        start_index = expr(
            f"if(offset < {self.size}, 0, (offset - {self.size}) div {self.hop} + 1)"
        )
        return start_index, expr(f"least(offset div {self.hop} + 1, {self.per_block})")

    def unpack(
        self,
        blocks: DataFrame,
        keys: Sequence[str],
        measures: Sequence[str],
        threshold: int,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Explode measure arrays into one row per window whose first measure exceeds ``threshold``.

        ``predicate`` is an additional filter on the block's columns and the window's ``index``.
        """
        primary_measure = measures[0]
        threshold = max(threshold, 0)
        exploded = blocks.filter(array_max(primary_measure) > threshold).select(
            "*", posexplode(primary_measure).alias("index", "level")
        )
        exceeds_threshold = col("level") > threshold
        window_start = unix_seconds("block.start") + col("index") * self.hop
        return exploded.filter(
            exceeds_threshold if predicate is None else exceeds_threshold & predicate
        ).select(
            window_start.alias("window_start"),
            (window_start + self.size).alias("window_end"),
            *keys,
            *[get(name, "index").alias(name) for name in measures],
        )


def prefilter_events(
    events: DataFrame, keys: Sequence[str], windows: Windows, threshold: int
) -> DataFrame:
    """Prune events, retaining all that fall in a window where their key's count exceeds ``threshold``.

    Most keys are usually far below the threshold, and allocating a block of counters for each of their events would
    exhaust task memory. Events are therefore first counted per *slot*: a numeric ID for a key and a time bucket of one
    block stride. A window over the threshold has at least one slot with more than an even share of the threshold, so
    only those slots and their neighbours are retained. Hash collisions only retain extra events. Streaming input is
    returned unchanged because its counts are not final.
    """
    slots_per_window = 1 + ceil((windows.size - windows.hop) / windows.block_stride)
    if events.isStreaming or threshold < slots_per_window:
        return events
    slot = shiftright(xxhash64(lit(0), *keys), 1) + floor_to(
        "event_sec", windows.block_stride
    )
    nearby_slots = [
        col("slot") + step * windows.block_stride
        for step in range(1 - slots_per_window, slots_per_window)
    ]
    candidate_slots = (
        events.groupBy(slot.alias("slot"))
        .count()
        .filter(col("count") > threshold // slots_per_window)
        .select(explode(array(*nearby_slots)).alias("kept_slot"))
    )
    # A shuffled hash join holds only the candidate slots in memory, whereas a sort-merge join would sort all events.
    return events.join(
        candidate_slots.hint("shuffle_hash"), slot == col("kept_slot"), "left_semi"
    )


def window_aggregate(
    events: DataFrame, keys: Sequence[str], windows: Windows, **measures: Column
) -> DataFrame:
    """Compute arbitrary aggregates per window and key, returning ``window_start, window_end, keys, measures``."""
    return (
        events.groupBy(windows.column(), *keys)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(
            unix_seconds("window.start").alias("window_start"),
            unix_seconds("window.end").alias("window_end"),
            *keys,
            *measures,
        )
    )


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    threshold: int = 0,
    conditional_counts: Mapping[str, Column] | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return per-window event counts that exceed ``threshold``, as ``window_start, window_end, keys, count``.

    Each entry in ``conditional_counts`` adds a column counting the events that match a condition. ``weight`` names a
    column with the number of events each row represents. In streaming update mode, a micro-batch emits exactly the
    windows it changed.
    """
    conditional_counts = dict(conditional_counts or {})
    block_events = windows.in_blocks(events.withColumns(conditional_counts))
    aggregates = [windows.each(f"sum(if({{holds}}, {weight}, 0))").alias("count")]
    aggregates += [
        windows.each(f"sum(if({{holds}} AND `{name}`, {weight}, 0))").alias(name)
        for name in conditional_counts
    ]
    measures = ["count", *conditional_counts]
    if not events.isStreaming or windows.per_block == 1:
        return windows.unpack(
            block_events.groupBy("block", *keys).agg(*aggregates),
            keys,
            measures,
            threshold,
        )
    tracking_aggregates, is_changed = _build_change_tracking(windows)
    blocks = (
        _with_batch_stamp(block_events)
        .groupBy("block", *keys)
        .agg(*aggregates, *tracking_aggregates)
    )
    return windows.unpack(
        _with_batch_stamp(blocks), keys, measures, threshold, is_changed
    )


def _with_batch_stamp(df: DataFrame) -> DataFrame:
    """Add ``stamp``: the micro-batch timestamp, stable across retries and scaled to leave room for a window count."""
    # A scalar literal would be inlined into the generated code, forcing recompilation for every micro-batch.
    return df.withColumn(
        "stamp", explode(array(unix_millis(current_timestamp()) * _STAMP_STEP))
    )


def _build_change_tracking(windows: Windows) -> tuple[list[Column], Column]:
    """Return two aggregates and a predicate on them that selects the windows changed by the current micro-batch.

    The windows containing an event always form a prefix or suffix of its block, so a batch's changes are described
    by a prefix length and a suffix length. Adding the batch stamp makes these values greater than those of earlier
    batches. If the clock moves backwards, the stamps do not match and the whole block is emitted, which is harmless.
    """
    start_index, end_index = windows.index_range()
    tracking_aggregates = [
        F.max(col("stamp") + when(start_index == 0, end_index).otherwise(0)).alias(
            "head"
        ),
        F.max(
            col("stamp")
            + when(start_index > 0, windows.per_block - start_index).otherwise(0)
        ).alias("tail"),
    ]
    prefix_len = col("head") - col("stamp")
    suffix_len = col("tail") - col("stamp")
    return tracking_aggregates, (col("index") < prefix_len) | (
        col("index") >= windows.per_block - suffix_len
    )


def window_distinct_counts(
    events: DataFrame,
    keys: Sequence[str],
    column: str,
    windows: Windows,
    threshold: int = 0,
) -> DataFrame:
    """Return exact ``distinct`` counts of non-null values per window and key, where they exceed ``threshold``.

    Each value is first reduced to a bitmask of the block's windows that contain it, which avoids collecting sets.
    A distinct count cannot exceed the event count, so the input is pruned with :func:`prefilter_events`.
    """
    start_bit, end_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), index.cast("int"))
        for index in windows.index_range()
    )
    blocks = (
        windows.in_blocks(
            prefilter_events(
                events.filter(col(column).isNotNull()), keys, windows, threshold
            )
        )
        .groupBy("block", *keys, column)
        .agg(bit_or(end_bit - start_bit).alias("mask"))
        .groupBy("block", *keys)
        .agg(windows.each("sum(shiftright(mask, {i}) & 1)").alias("distinct"))
    )
    return windows.unpack(blocks, keys, ["distinct"], threshold)
