"""Test archiving, expiring and querying raw documents. All payloads, including malformed ones, are synthetic."""

from uuid import UUID

import pytest

from accesswatch.archive.inspection import endpoint_report, field_profile, search
from accesswatch.archive.metrics import LatencyMetrics
from accesswatch.archive.reports import inspect_archive
from accesswatch.archive.store import Archive, as_documents
from accesswatch.plans.archiving import live_archive_inspection
from accesswatch.sources.tables import MESSAGE_SCHEMA
from accesswatch.storage.files import Location
from accesswatch.storage.positions import OFFSETS_PER_SEGMENT
from tests.support import (
    T0,
    assert_rows_equal,
    make_df,
    make_log_line,
    message,
    to_utc_datetime,
    rows_moved,
    collect_sorted_rows,
    write_tables,
)

TOPIC_PARTITION_COLUMNS = ["topic", "msg_partition"]


@pytest.fixture
def documents(spark):
    return lambda *messages: as_documents(make_df(spark, messages, MESSAGE_SCHEMA))


@pytest.fixture
def inspect_in_stages(spark, tmp_path):
    """Return a function that archives messages in two stages, split at T0 + 100 seconds, and inspects after each."""

    def inspect(messages):
        data_dir = write_tables(tmp_path, log_messages=messages)
        return live_archive_inspection(
            spark,
            data_dir,
            str(tmp_path),
            pause_at=to_utc_datetime(T0 + 100).isoformat(),
        )

    return inspect


def test_archive_keeps_first_document_per_offset_regardless_of_arrival_time(
    spark, documents, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.add(documents(message(1, b"first"), message(2, None)), "stored")
    archive.add(
        documents(
            message(1, b"second", arrival=10**6), message(2, b"x"), message(3, b"first")
        ),
        "added",
    )
    assert_rows_equal(
        archive.read().select("doc_id", "payload", "origin"),
        [
            ("access+0+1", "first", "stored"),
            ("access+0+2", None, "stored"),
            ("access+0+3", "first", "added"),
        ],
    )


def test_expiry_removes_old_documents_and_compacts_files(spark, documents, tmp_path):
    archive = Archive(spark, str(tmp_path))
    segment_size = OFFSETS_PER_SEGMENT
    archive.add(
        documents(
            message(0, b"gone", 0, partition=1), message(segment_size, b"gone", 99.999)
        ),
        "stored",
    )
    archive.add(
        documents(
            message(segment_size + 1, b"at the cut-off", 100),
            message(2 * segment_size, b"a", 500),
        ),
        "stored",
    )
    archive.add(documents(message(2 * segment_size + 1, b"b", 500)), "stored")

    report_df = archive.expire(T0 + 100, grace_secs=0)

    assert_rows_equal(
        report_df,
        [
            ("access", 0, 1, 3, segment_size + 1, 2 * segment_size + 1),
            ("access", 1, 1, 0, None, None),
        ],
    )
    assert_rows_equal(
        archive.read().select("payload"), [("at the cut-off",), ("a",), ("b",)]
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    version = archive.table.version
    assert_rows_equal(archive.expire(T0 + 100).select("removed", "kept"), [(0, 3)])
    assert archive.table.version == version


def test_field_profile_uses_last_value_of_duplicate_json_key(documents):
    payloads = [
        b'{"a": 1, "a": "1", "\\u0062": {"c": 1, "c": 2}, "q\\"": "\\\\"}',
        b'{"a": 1e999, "A": null}',
        b"[1]",
    ]
    profile_df = field_profile(
        documents(*[message(offset, value) for offset, value in enumerate(payloads)])
    )
    assert_rows_equal(
        profile_df.select("field", "json_type", "documents"),
        [
            ("a", "string", 1),
            ("a", "number", 1),
            ("A", "null", 1),
            ("b", "object", 1),
            ('q"', "string", 1),
        ],
    )


def test_search_scans_full_unescaped_strings_with_ascii_only_case_folding(documents):
    long_path = "\\n" * 200_000 + "k.1"
    payloads = [
        b'{"path": "/\\u004b.1", "client_ip": 7, "upstream": {"tries": 1, "tries": 2}}',
        f'{{"path": "{long_path}"}}'.encode(),
        b'{"user_agent": "x 12 y"}',
        b'{"user_agent": 123}',
        b'{"path": "kx1"}',
        b'{"path": "k.1", "path": "other"}',
        '{"path": "\N{KELVIN SIGN}.1"}'.encode(),
        b'{"nested": {"path": "k.1"}}',
    ]
    matches_df = search(
        documents(*[message(offset, value) for offset, value in enumerate(payloads)]),
        "k.1",
        "12",
    )
    assert_rows_equal(
        matches_df.select("doc_id", "client_ip", "upstream_tries"),
        [
            ("access+0+0", None, 2),
            ("access+0+1", None, None),
            ("access+0+2", None, None),
        ],
    )


def test_endpoint_report_groups_paths_that_differ_only_by_id(documents):
    paths = [f"/o/{UUID(int=number * 7**40 % 2**128)}" for number in range(1_000)]
    paths += ["/o/12?page=3", "/o/0123456789ABCDEF", "/img/7.png", "/v2/1.5/a-1/cafe"]
    report_df = endpoint_report(
        documents(
            *[
                message(offset, make_log_line(0, path=path))
                for offset, path in enumerate(paths)
            ]
        )
    )
    assert_rows_equal(
        report_df.select("endpoint", "requests"),
        [("/o/{id}", 1_002), ("/img/{id}.png", 1), (paths[-1], 1)],
    )


def test_metrics_count_each_offset_exactly_once_after_interrupted_merge(
    spark, documents, tmp_path
):
    first_batch = [
        message(0, make_log_line(0, request_time=1)),
        message(1, b'{"cut'),
        message(2, make_log_line(60)),
    ]
    second_batch = [
        first_batch[0],
        message(1, make_log_line(0)),
        *[message(3, make_log_line(1, request_time=2))] * 2,
        message(4, make_log_line(7_200)),
    ]
    first_load = LatencyMetrics(spark, str(tmp_path)).merge(documents(*first_batch))
    LatencyMetrics(spark, str(tmp_path)).record(documents(*second_batch))

    for _ in range(2):
        metrics = LatencyMetrics(spark, str(tmp_path))
        metrics.merge(documents(*second_batch))
        assert_rows_equal(
            metrics.read(first_load).drop("topic", "host"),
            [
                (T0, 2, 1.5, "updated"),
                (T0 + 60, 1, 0.25, "unchanged"),
                (T0 + 7_200, 1, 0.25, "inserted"),
            ],
        )


def test_incremental_inspection_parses_only_new_documents(spark, inspect_in_stages):
    messages = [
        message(offset, make_log_line(0), arrival=offset) for offset in range(150)
    ]
    with rows_moved(spark) as stats:
        summary_df = inspect_in_stages(messages)
    assert_rows_equal(
        summary_df.drop(*TOPIC_PARTITION_COLUMNS),
        [(1, 100, 0, 8, 0, 50), (2, 150, 0, 8, 0, 0)],
    )
    archiving_reads = 2 * 2 * 150
    search_and_profile_reads = 2 * 150 + 8
    audit_reads = 2 * (100 + 150) + 2 * 150
    assert stats.read <= archiving_reads + search_and_profile_reads + audit_reads


@pytest.mark.parametrize("writes_per_tier", [16, 2], ids=["appended", "rewritten"])
def test_incremental_inspection_reports_on_entire_archive(
    spark, inspect_in_stages, tmp_path, monkeypatch, writes_per_tier
):
    monkeypatch.setattr("accesswatch.storage.table.WRITES_PER_TIER", writes_per_tier)
    early_payloads = [b'{"path": "/admin", "old": 1}', None, b"", b'{"path": "/adm']
    late_payloads = [b'{"path": "/ADMIN", "new": null}', b'{"path": 1}', b"[]", None]
    messages = [
        message(offset, value, offset)
        for offset, value in [
            *enumerate(early_payloads),
            *enumerate(late_payloads, 100),
        ]
    ]
    summary_df = inspect_in_stages(
        [*messages, *messages, message(0, b'{"resent": true}', 200)]
    )
    assert_rows_equal(
        summary_df.drop(*TOPIC_PARTITION_COLUMNS),
        [(1, 4, 1, 2, 0, 4), (2, 8, 2, 4, 96, 0)],
    )
    archived_df = Archive(spark, str(tmp_path / "archive")).read()
    expected_reports = {
        "found": search(archived_df, "admin", "probe", keep=TOPIC_PARTITION_COLUMNS),
        "fields": field_profile(archived_df, within=TOPIC_PARTITION_COLUMNS),
    }
    for table, expected_df in expected_reports.items():
        saved_df = spark.read.parquet(str(tmp_path / "reports" / "stage-2" / table))
        assert saved_df.dtypes == expected_df.dtypes
        assert_rows_equal(saved_df, collect_sorted_rows(expected_df))


def test_audit_handles_null_keys_and_conflicting_duplicates(spark, documents, tmp_path):
    null_partition_messages = [
        message(5, b"x", partition=None),
        message(2, b"x", partition=None),
    ]
    archived_docs = documents(
        message(1, b"a"),
        message(4, None),
        message(7, b"a", partition=1),
        null_partition_messages[0],
    )
    live_docs = [
        message(1, b"a"),
        message(1, b"b"),
        message(2, b""),
        message(4, None),
        message(None, b"a"),
    ]
    live_docs = documents(
        *live_docs, *live_docs, *null_partition_messages, message(0, b"a", partition=2)
    )
    inspect_archive(
        archived_docs,
        live_docs,
        Location(spark, str(tmp_path)),
        "report",
        "admin",
        "probe",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report" / "audit")).drop("topic"),
        [
            (None, 0, 0, 1, 1, 1, 0, 0),
            (0, 2, 1, 1, 1, 0, 2, 2),
            (1, 0, 0, 0, 0, 1, 1, 0),
            (2, 0, 0, 0, 1, 0, 0, 0),
        ],
    )
