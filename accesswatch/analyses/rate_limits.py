"""Simulate a per-client rate limit to find the requests it would have rejected.

A token bucket is sequential, but a high-volume client's history does not have to run in a single task. With integer
units the bucket has only a few possible levels, so each day is simulated independently for every possible initial
level. A client's days are then combined in order by looking up the outcome for each day's actual initial level.

Bucket levels converge quickly: replaying the minute before midnight from every level usually leaves only one or two
candidate initial levels.
"""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    floor,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from accesswatch.functions.periods import DAY
from accesswatch.operators.sequences import with_lookback

_STATE_SCHEMA = "struct<level: bigint, at: bigint, refused: bigint, first_refused_sec: bigint, last_refused_sec: bigint>"


def _make_state(*values: Column | int | None) -> Column:
    return struct(*[lit(value) for value in values]).cast(_STATE_SCHEMA)


@dataclass(frozen=True)
class TokenBucket:
    """A bucket of ``requests`` tokens that fully refills in ``per_secs``. Levels are in fractional token units."""

    requests: int = 10
    per_secs: int = 20

    @property
    def token(self) -> int:
        """The number of units per token, chosen so that the refill rate per second is an integer."""
        return self.per_secs // gcd(self.requests, self.per_secs)

    @property
    def full(self) -> int:
        return self.requests * self.token

    def level_at(self, state: Column, event_sec: Column) -> Column:
        """Return the refilled level at ``event_sec``. A state with a null timestamp represents a new, full bucket."""
        return least(
            lit(self.full),
            state["level"] + (event_sec - state["at"]) * (self.full // self.per_secs),
        )

    def serve_second(self, state: Column, arrivals: Column) -> Column:
        """Return the state after processing one second of requests."""
        level = self.level_at(state, arrivals["event_sec"])
        served = least(arrivals["count"], floor(level / self.token))
        refused_at = when(served < arrivals["count"], arrivals["event_sec"])
        return _make_state(
            level - served * self.token,
            arrivals["event_sec"],
            state["refused"] + arrivals["count"] - served,
            coalesce(state["first_refused_sec"], refused_at),
            coalesce(refused_at, state["last_refused_sec"]),
        )

    def serve_block(self, state: Column, block: Column) -> Column:
        """Return the state after a block by looking up the precomputed outcome for its initial level."""
        level_index = array_position(
            block["levels"], self.level_at(state, block["first_sec"])
        )
        outcome = element_at(block["outcomes"], level_index.cast("int"))
        return _make_state(
            outcome["level"],
            outcome["at"],
            state["refused"] + outcome["refused"],
            coalesce(state["first_refused_sec"], outcome["first_refused_sec"]),
            coalesce(outcome["last_refused_sec"], state["last_refused_sec"]),
        )


def refusals(
    events: DataFrame, bucket: TokenBucket = TokenBucket(), block_secs: int = DAY
) -> DataFrame:
    """Return clients that would be rate limited, with total and rejected counts and first and last rejection times."""
    warm_up_secs = 3 * bucket.per_secs

    def simulate(arrivals_col: str, level: Column, start_sec: Column) -> Column:
        return aggregate(
            arrivals_col,
            _make_state(level, start_sec, 0, None, None),
            bucket.serve_second,
        )

    def level_after_warm_up(level: Column) -> Column:
        return bucket.level_at(
            simulate("warm_up", level, col("block") - warm_up_secs), col("first_sec")
        )

    candidate_levels = array_distinct(
        transform(sequence(lit(0), lit(bucket.full)), level_after_warm_up)
    )
    counts = (
        events.dropna(subset=["client_ip"]).groupBy("client_ip", "event_sec").count()
    )
    arrivals = struct("event_sec", "count")
    in_block = ~col("borrowed")
    blocks = (
        with_lookback(counts, "event_sec", warm_up_secs, block_secs)
        .groupBy("client_ip", "block")
        .agg(
            F.sum(when(in_block, col("count"))).alias("requests"),
            F.min(when(in_block, col("event_sec"))).alias("first_sec"),
            sort_array(collect_list(when(in_block, arrivals))).alias("demands"),
            sort_array(collect_list(when(~in_block, arrivals))).alias("warm_up"),
        )
        .dropna(subset=["first_sec"])
        .withColumn(
            "levels",
            when(size("warm_up") > 0, candidate_levels).otherwise(lit([bucket.full])),
        )
        .withColumn(
            "outcomes",
            transform(
                "levels", lambda level: simulate("demands", level, col("first_sec"))
            ),
        )
    )
    sorted_blocks = sort_array(collect_list(struct("first_sec", "levels", "outcomes")))
    final_state = aggregate(
        sorted_blocks, _make_state(None, None, 0, None, None), bucket.serve_block
    )
    return (
        blocks.groupBy("client_ip")
        .agg(F.sum("requests").alias("requests"), final_state.alias("final"))
        .select(
            "client_ip",
            "requests",
            "final.refused",
            "final.first_refused_sec",
            "final.last_refused_sec",
        )
        .filter(col("refused") > 0)
    )
