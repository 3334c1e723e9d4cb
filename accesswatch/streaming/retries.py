"""Match each server error to the client's next successful retry, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    struct,
    unix_seconds,
    when,
)

from accesswatch.functions.statuses import SERVER_ERROR, SUCCESS
from accesswatch.operators.joins import null_safe_join
from accesswatch.operators.windows import Windows
from accesswatch.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA
from accesswatch.streaming.aggregates import ChangelogJob

# Twice this many seconds must fit in a 64-bit mask.
RECOVERY_SECS = 30

_CALL_KEYS = ["client_ip", "host", "method"]
_MASK_SECS = 2 * RECOVERY_SECS
_BLOCK_SECS = 5 * _MASK_SECS


def build_outcome_masks(events: DataFrame) -> DataFrame:
    """Build success and failure bitmasks, one bit per second, for each call key and time ``block`` with a failure.

    A stream-stream join would buffer every success and pair it with every nearby failure. This state is one small
    row per call key and block. A success mask starts every 30 seconds and spans 60, so one mask covers a failure's
    whole recovery window. Each failure also gets its own row; only those rows have a non-null ``position``.
    """
    is_failure = SERVER_ERROR.matches() & (col("offset") < _BLOCK_SECS)
    failure_position = struct(*POSITION_COLUMNS, "event_sec")

    def build_masks(outcome_sql: str, step_secs: int) -> Column:
        condition = f"{outcome_sql} AND offset - {{0}} BETWEEN 0 AND {_MASK_SECS - 1}"
        mask_template = f"bit_or(if({condition}, shiftleft(1L, offset - {{0}}), 0))"
        return array(
            *(
                expr(mask_template.format(start))
                for start in range(0, _BLOCK_SECS, step_secs)
            )
        )

    return (
        events.dropna(subset=_CALL_KEYS)
        .withColumn("succeeded", SUCCESS.matches())
        .withColumn("block", Windows(_BLOCK_SECS + RECOVERY_SECS, _BLOCK_SECS).column())
        .withColumn(
            "offset", (col("event_sec") - unix_seconds("block.start")).cast("int")
        )
        .filter(is_failure | col("succeeded"))
        .withColumn(
            "position",
            explode_outer(when(is_failure, array(lit(None), failure_position))),
        )
        .groupBy(*_CALL_KEYS, "block", "position")
        .agg(
            build_masks("succeeded", RECOVERY_SECS).alias("successes"),
            build_masks("NOT succeeded", _MASK_SECS).alias("failures"),
        )
        .filter(array_max("failures") > 0)
        .withColumn("block", unix_seconds("block.start"))
    )


def _secs_to_next_success() -> Column:
    mask = f"successes[int((event_sec - block) div {RECOVERY_SECS})]"
    lookahead_bits = expr(
        f"shiftright({mask}, int(pmod(event_sec, {RECOVERY_SECS})) + 1) & {2**RECOVERY_SECS - 1}"
    )
    # Subtracting one flips all bits through the lowest set bit, so counting them gives that bit's 1-based index.
    return when(
        lookahead_bits != 0, bit_count(lookahead_bits.bitwiseXOR(lookahead_bits - 1))
    )


class RetryRecoveryJob(ChangelogJob):
    """Reports the time from each 5xx response until the same call succeeded, if within 30 seconds.

    The changelog has a row with the position of each failure, plus rows with a null position that hold the recovery
    time per call key and failure second. A batch writes these for the blocks it updates, without reading stored rows.
    """

    name = "retry_recovery"
    schema = f"{POSITION_SCHEMA}, client_ip string, host string, method string, event_sec bigint, recovery_secs bigint"
    keys = (*_CALL_KEYS, "event_sec")

    def updates(self, messages: DataFrame) -> DataFrame:
        has_failure = f"getbit(failures[int((sec - block) div {_MASK_SECS})], int((sec - block) % {_MASK_SECS})) = 1"
        failure_secs = expr(
            f"filter(sequence(block, block + {_BLOCK_SECS - 1}), sec -> {has_failure})"
        )
        event_secs = when(col("position").isNull(), failure_secs).otherwise(
            array("position.event_sec")
        )
        position_cols = [f"position.{name}" for name in POSITION_COLUMNS]
        return (
            build_outcome_masks(self.events(messages, [*_CALL_KEYS, "status"]))
            .withColumn("event_sec", explode(event_secs))
            .select(
                *position_cols,
                *self.keys,
                _secs_to_next_success().cast("bigint").alias("recovery_secs"),
            )
        )

    def results(self) -> DataFrame:
        updates = self.changelog.read()
        is_failure = col("msg_offset").isNotNull()
        failures = (
            updates.filter(is_failure).select(*POSITION_COLUMNS, *self.keys).distinct()
        )
        recoveries = (
            updates.filter(~is_failure)
            .groupBy(*self.keys)
            .agg(F.min("recovery_secs").alias("recovery_secs"))
        )
        return null_safe_join(failures, recoveries, self.keys).drop("method")
