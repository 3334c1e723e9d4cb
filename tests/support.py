"""Test data builders and result assertions. All log content here is synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accesswatch.sources.events import timed
from accesswatch.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path
from accesswatch.sources.topics import FolderTopic
from accesswatch.streaming.runtime import RunOptions, run

# 2024-01-01T00:00:00Z
T0 = 1_704_067_200

SMALL_STATE_OPTIONS = RunOptions(state_partitions=2)

_EVENT_SCHEMA = (
    "record_id bigint, server string, client_ip string, method string, status int, request_time float,"
    " host string, country string, event_sec bigint"
)
_EVENT_DEFAULTS = {
    "server": "web-1",
    "client_ip": "10.0.0.1",
    "method": "GET",
    "status": 200,
    "request_time": 0.25,
    "host": "a.example",
    "country": "XA",
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_utc_datetime(epoch_secs):
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=epoch_secs)


def make_event(sec, **fields):
    """Build a typed event timestamped ``sec`` seconds after T0."""
    return {**_EVENT_DEFAULTS, "event_sec": T0 + sec, **fields}


def make_events_df(spark, events):
    return timed(
        make_df(
            spark,
            [{"record_id": index, **event} for index, event in enumerate(events)],
            _EVENT_SCHEMA,
        )
    )


def make_log_line(sec, **fields):
    """Build a raw JSON log line timestamped ``sec`` seconds after T0. Null fields are omitted."""
    record = {**_EVENT_DEFAULTS, "@timestamp": T0 + sec, **fields}
    return json.dumps(
        {name: str(value) for name, value in record.items() if value is not None}
    ).encode()


def message(offset, value, arrival=0, partition=0, topic="access"):
    position = {"topic": topic, "msg_partition": partition, "msg_offset": offset}
    return {**position, "appended_at": to_utc_datetime(T0 + arrival), "value": value}


def write_tables(data_dir, **tables):
    """Write the given rows to Parquet tables in ``data_dir``. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


class FakeTopic:
    """A file-backed topic that tests populate one batch at a time."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir(parents=True)
        self.topic = FolderTopic(str(self.folder))
        self.next_offset = 0

    def deliver(self, messages):
        """Write messages as one file, assigning the next offsets to raw values and ``(value, arrival)`` pairs."""
        rows = []
        for item in messages:
            if not isinstance(item, dict):
                item = message(
                    self.next_offset, *(item if isinstance(item, tuple) else (item,))
                )
                self.next_offset += 1
            rows.append(item)
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, MESSAGE_SCHEMA), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def feed(self, job, messages):
        """Deliver messages, then run the job from its checkpoint until all available input is processed."""
        self.deliver(messages)
        run([job], self.topic, SMALL_STATE_OPTIONS)
        return job


@contextmanager
def rows_moved(spark):
    """Yield an object whose ``read`` and ``wrote`` row counts are populated from the Spark event log on exit.

    ``task_bytes`` is the highest peak execution memory of any task run inside the block.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stats = SimpleNamespace(read=0, wrote=0, task_bytes=0)
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield stats
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for entry in map(json.loads, Path(log_dir, "log").read_text().splitlines()):
            if metrics := entry.get("Task Metrics"):
                stats.read += metrics["Input Metrics"]["Records Read"]
                stats.wrote += metrics["Output Metrics"]["Records Written"]
                stats.task_bytes = max(
                    stats.task_bytes, metrics["Peak Execution Memory"]
                )


def collect_sorted_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows by their non-float values, nulls first, then by their float values."""

    def sort_key(row):
        non_float_keys = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(result, expected):
    """Assert that the result has exactly the expected rows in any order, with 1e-9 relative tolerance for floats."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual, data_dir, query):
    """Assert that an Arrow table matches the query's column names, types and rows. Return the row count."""
    expected = run_sql(data_dir, query)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(actual, collect_sorted_rows(expected))
    return actual.num_rows
