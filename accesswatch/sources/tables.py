"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from accesswatch.sources.events import timed, cast_records

POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
POSITION_SCHEMA = "topic string, msg_partition int, msg_offset bigint"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, appended_at timestamp, value binary"
DOCUMENT_SCHEMA = f"{POSITION_SCHEMA}, appended_at timestamp, payload string"

SCHEMAS = {
    "access_records": (
        "record_id bigint, server string, client_ip string, method string, status string,"
        " request_time string, host string, country string, ts_text string"
    ),
    "log_messages": MESSAGE_SCHEMA,
    "archived_messages": DOCUMENT_SCHEMA,
    "published_updates": MESSAGE_SCHEMA,
    "client_labels": "client_ip string, labeled_at timestamp, abusive boolean",
    "host_limits": "host string, valid_from timestamp, max_4xx int",
    "network_ranges": "cidr string, network_name string, is_trusted boolean",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical access records and cast their fields."""
    return cast_records(read_table(spark, data_dir, "access_records"))


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical access records that have a valid event time."""
    return timed(read_stored_records(spark, data_dir))
