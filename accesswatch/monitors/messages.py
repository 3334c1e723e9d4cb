"""JSON serialization of the monitor results published to subscribers::

    {"window":{"start":"2025-10-27T00:00:00.000Z","end":"2025-10-27T00:00:20.000Z"},"client_ip":"10.0.0.1","count":11}

The field order is window, key, measure. Null keys and measures are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from accesswatch.functions.documents import json_object, message_text
from accesswatch.functions.numbers import finite_number
from accesswatch.monitors.rules import Measure, Monitor

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}
_TIMESTAMP_PATTERN = r"\A(?:[0-9]{4}|[+-][0-9]{4,5})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def encode_results(results: DataFrame, monitor: Monitor) -> DataFrame:
    """Serialize each result row as a JSON message in a single ``value`` column."""
    window = struct(
        timestamp_seconds("window_start").alias("start"),
        timestamp_seconds("window_end").alias("end"),
    )
    measures = [
        col(measure.column).alias(measure.message_field) for measure in monitor.measures
    ]
    return results.select(
        to_json(
            struct(window.alias("window"), monitor.key, *measures), _JSON_OPTIONS
        ).alias("value")
    )


def decode_results(
    messages: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Replace the JSON ``value`` with ``window_start``, ``window_end``, ``keys``, and ``measures`` cast to DOUBLE.

    Messages with a missing or malformed window are dropped.
    """
    fields = ", ".join(
        f"`{name}`: string"
        for name in [*keys, *(measure.message_field for measure in measures)]
    )
    message_schema = f"struct<window: struct<start: string, end: string>, {fields}>"
    parsed = json_object(message_text(col("value")), message_schema)
    decoded = struct(
        _parse_epoch_seconds(col("message.window.start")).alias("window_start"),
        _parse_epoch_seconds(col("message.window.end")).alias("window_end"),
        *[col("message")[key].alias(key) for key in keys],
        *[
            finite_number(f"message.`{measure.message_field}`", "double").alias(
                measure.column
            )
            for measure in measures
        ],
    )
    # The inline generator blocks predicate pushdown, which would otherwise parse each message again.
    return (
        messages.withColumn("message", parsed)
        .select("*", inline(array(decoded)))
        .drop("value", "message")
        .dropna(subset=["window_start", "window_end"])
    )


def _parse_epoch_seconds(text: Column) -> Column:
    return when(
        text.rlike(_TIMESTAMP_PATTERN), unix_seconds(text.try_cast("timestamp_ltz"))
    )
