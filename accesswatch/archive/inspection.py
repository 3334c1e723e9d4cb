"""Archive queries. Payloads are schemaless, so fields and their types are inferred at query time."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    map_keys,
    posexplode,
    regexp_replace,
    reverse,
    size,
    substring_index,
)

from accesswatch.functions.documents import (
    document_id,
    json_object,
    string_fields,
    tag_strings,
    tagged_integer,
    tagged_name,
    tagged_string,
    tagged_type,
)
from accesswatch.functions.numbers import finite_number
from accesswatch.functions.periods import arrival_sec
from accesswatch.functions.statuses import ANY_ERROR
from accesswatch.sources.events import parse_messages

_UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_ID_SEGMENT = (
    rf"(?i)(?<=/)(?:[0-9]+|{_UUID}|[0-9a-f]{{16,}})(?=(?:\.[a-z]\w*)?(?:/|\z))"
)


def count_documents(documents: DataFrame) -> DataFrame:
    """Count documents per topic. The count keeps increasing while archiving is healthy."""
    return documents.groupBy("topic").count()


def field_profile(
    documents: DataFrame, within: Sequence[str] = ("topic",)
) -> DataFrame:
    """Return document counts and first and last arrival times per ``within`` group, top-level field and JSON type."""
    fields = json_object(tag_strings(col("payload")), "map<string, string>")
    # The parsed map retains duplicate keys, so keep only the last occurrence of each.
    is_last = array_position("reversed_names", col("name")) == size(
        "reversed_names"
    ) - col("place")
    return (
        documents.select(
            *within,
            arrival_sec().alias("arrival"),
            explode(array(fields)).alias("fields"),
        )
        .withColumn("reversed_names", reverse(map_keys("fields")))
        .select(
            *within,
            "arrival",
            "reversed_names",
            posexplode("fields").alias("place", "name", "content"),
        )
        .filter(is_last)
        .groupBy(
            *within,
            tagged_string(col("name")).alias("field"),
            tagged_type(col("content")).alias("json_type"),
        )
        .agg(
            count("*").alias("documents"),
            F.min("arrival").alias("first_seen"),
            F.max("arrival").alias("last_seen"),
        )
    )


def combine_profiles(
    profiles: DataFrame, within: Sequence[str] = ("topic",)
) -> DataFrame:
    """Merge the :func:`field_profile` results of disjoint document sets into a single profile."""
    return profiles.groupBy(*within, "field", "json_type").agg(
        F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def search(
    documents: DataFrame, path_term: str, agent_term: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return selected fields of documents whose ``path`` or ``user_agent`` contains its term, ignoring ASCII case."""
    payload = col("payload")
    # Prefilter to skip parsing most documents: without a backslash nothing is escaped, so a match is in the raw text.
    may_match = (
        payload.contains("\\")
        | _contains(payload, path_term)
        | _contains(payload, agent_term)
    )
    field_names = ["client_ip", "path", "user_agent"]
    record = json_object(
        tag_strings(payload),
        string_fields(map(tagged_name, [*field_names, "upstream"])),
    )
    tries_field = tagged_name("tries")
    upstream = json_object(col(tagged_name("upstream")), string_fields([tries_field]))
    return (
        documents.filter(may_match)
        .select(document_id().alias("doc_id"), *keep, inline(array(record)))
        .select(
            "doc_id",
            *keep,
            *[
                tagged_string(col(tagged_name(name))).alias(name)
                for name in field_names
            ],
            tagged_integer(upstream[tries_field]).alias("upstream_tries"),
        )
        .filter(
            _contains(col("path"), path_term) | _contains(col("user_agent"), agent_term)
        )
    )


def endpoint_report(documents: DataFrame) -> DataFrame:
    """Aggregate requests, errors, latency, response size and cache hit rate per host and endpoint.

    Only documents with a ``path`` are included. Paths are normalised to endpoints by removing the query string and
    substituting ``{id}`` for each segment that, ignoring any file extension, is a number, a UUID or 16 or more
    hexadecimal digits, e.g. ``/v2/parcels/{id}``.
    """
    fields = ["host", "status", "request_time", "path", "bytes_sent", "cached"]
    may_have_path = col("payload").contains('"path"') | col("payload").contains("\\")
    endpoint = regexp_replace(substring_index("path", "?", 1), _ID_SEGMENT, "{id}")
    return (
        parse_messages(documents.filter(may_have_path), fields, "payload")
        .dropna(subset=["path"])
        .groupBy("host", endpoint.alias("endpoint"))
        .agg(
            count("*").alias("requests"),
            ANY_ERROR.tally().alias("errors"),
            avg("request_time").alias("avg_request_time"),
            avg(finite_number("bytes_sent", "double")).alias("avg_bytes_sent"),
            avg(expr("CASE cached WHEN 'true' THEN 1 WHEN 'false' THEN 0 END")).alias(
                "cached_share"
            ),
        )
    )


def _contains(text: Column, term: str) -> Column:
    return text.rlike(f"(?i){re.escape(term)}")
