"""Completeness and integrity checks across the archive and the live topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, unhex, when

from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.sequences import pair_consecutive_values
from accesswatch.sources.tables import POSITION_COLUMNS

_PARTITION_KEY = ["topic", "msg_partition"]
_OFFSETS_PER_BLOCK = 2**16


def _digest(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def summarise_partitions(archived: DataFrame) -> DataFrame:
    """Return the document count, missing offset count and highest archived offset for each topic partition."""
    expected_count = F.max("msg_offset") - F.min("msg_offset") + 1
    return archived.groupBy(*_PARTITION_KEY).agg(
        count("*").alias("documents"),
        (expected_count - count("*")).alias("missing_offsets"),
        F.max("msg_offset").alias("archived_to"),
    )


def reconcile(
    archived: DataFrame, live: DataFrame, held: DataFrame | None = None
) -> DataFrame:
    """Compare archived and live documents by position and count the outcomes per topic partition.

    A position found only in the topic is ``missed`` if it is below the highest archived offset, and ``pending``
    otherwise. Payloads are compared by SHA-256 digest to avoid shuffling them. Pass a precomputed
    :func:`summarise_partitions` result as ``held`` to save a scan of the archive.
    """
    archived_digests = archived.select(
        *POSITION_COLUMNS,
        _digest(col("payload")).alias("stored"),
        lit(True).alias("in_archive"),
    )
    live_digests = live.select(
        *POSITION_COLUMNS,
        _digest(col("payload")).alias("sent"),
        lit(True).alias("in_topic"),
    ).distinct()
    max_offsets = (summarise_partitions(archived) if held is None else held).select(
        *_PARTITION_KEY, "archived_to"
    )
    outcome = (
        when(col("in_topic").isNull(), "archive_only")
        .when(col("in_archive") & col("stored").eqNullSafe(col("sent")), "matching")
        .when(col("in_archive"), "differing")
        .when(col("msg_offset") < col("archived_to"), "missed")
        .otherwise("pending")
    )
    outcomes = ["matching", "differing", "missed", "pending", "archive_only"]
    return (
        null_safe_join(live_digests, max_offsets, _PARTITION_KEY, "left")
        .join(archived_digests, list(POSITION_COLUMNS), "full")
        .withColumn("outcome", outcome)
        .groupBy(*_PARTITION_KEY)
        .agg(*[count_if(col("outcome") == name).alias(name) for name in outcomes])
    )


def offset_gaps(archived: DataFrame, live: DataFrame) -> DataFrame:
    """Find lost messages: ranges between known offsets that are missing from both the archive and the topic."""
    positions = archived.select(*POSITION_COLUMNS).unionByName(
        live.select(*POSITION_COLUMNS)
    )
    prev_offset = col("earlier")
    next_offset = col("later")
    return (
        pair_consecutive_values(
            positions, _PARTITION_KEY, "msg_offset", _OFFSETS_PER_BLOCK
        )
        .filter(next_offset - 1 > prev_offset)
        .select(
            *_PARTITION_KEY,
            (prev_offset + 1).alias("gap_start"),
            (next_offset - 1).alias("gap_end"),
            (next_offset - prev_offset - 1).alias("missing"),
        )
    )
