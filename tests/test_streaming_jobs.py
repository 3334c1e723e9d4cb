"""Tests for the non-monitor streaming jobs across batch boundaries, restarts and retried batches."""

import gzip
import os
import shutil
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from accesswatch.plans.definitions import load_definition
from accesswatch.sources.log_files import LogFiles
from accesswatch.sources.tables import MESSAGE_SCHEMA, read_table, table_path
from accesswatch.storage.table import Table
from accesswatch.streaming.aggregates import (
    ActiveClientsJob,
    LateAlertsJob,
    SuccessHistoryJob,
)
from accesswatch.streaming.closed_minutes import ClosedMinutesJob
from accesswatch.streaming.ingest import (
    ArchiveJob,
    IngestJob,
    LogFileJob,
    ResendFilterJob,
)
from accesswatch.streaming.notifications import NotificationJob
from accesswatch.streaming.retries import RetryRecoveryJob
from accesswatch.streaming.runtime import RunOptions, replay, run, running
from accesswatch.streaming.sessions import SessionJob
from accesswatch.streaming.silences import SilenceJob
from accesswatch.streaming.thresholds import HostLimitJob, LearnedErrorJob
from accesswatch.streaming.upserts import ClientDocumentsJob, LatestResultsJob
from tests.support import (
    SMALL_STATE_OPTIONS,
    T0,
    FakeTopic,
    assert_matches_sql,
    assert_rows_equal,
    make_event,
    make_events_df,
    make_df,
    make_log_line,
    message,
    rows_moved,
)

ORDER_INDEPENDENT_JOBS = {
    "stream_archive_documents": ArchiveJob,
    "stream_ingest_with_quarantine": IngestJob,
    "stream_drop_resent_messages": ResendFilterJob,
    "stream_late_alerts": LateAlertsJob,
    "stream_retry_recovery": RetryRecoveryJob,
    "stream_client_sessions": SessionJob,
    "stream_upsert_client_documents": ClientDocumentsJob,
}
ORDER_DEPENDENT_JOBS = {
    "stream_alert_notifications": NotificationJob,
    "stream_closed_minutes": ClosedMinutesJob,
    "stream_silent_servers": SilenceJob,
}


def delete_last_commit(job):
    """Delete each checkpoint's last commit so the batch reruns, simulating a crash between output and commit."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def feed_in_parts(spark, tmp_path_factory):
    """Run jobs concurrently over four uneven batches, with a restart after each and a simulated crash in the second."""

    def run_in_batches(job_types, messages):
        folder = tmp_path_factory.mktemp("parts")
        inbox = FakeTopic(folder / "topic")
        jobs = {
            name: job_type(spark, str(folder / name))
            for name, job_type in job_types.items()
        }
        boundaries = [
            len(messages) * percent // 100 for percent in (0, 27, 33, 75, 100)
        ]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("accesswatch.storage.table.WRITES_PER_TIER", 3)
            for batch_index, (start, end) in enumerate(pairwise(boundaries)):
                inbox.deliver(messages[start:end])
                run(list(jobs.values()), inbox.topic, SMALL_STATE_OPTIONS)
                if batch_index == 1:
                    for job in jobs.values():
                        delete_last_commit(job)
        return {name: job.results().toArrow() for name, job in jobs.items()}

    return run_in_batches


def stored(data_dir, table_name="log_messages"):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


@pytest.fixture(scope="module")
def shuffled_results(spark, odd_dir, feed_in_parts):
    make_host_limit_job = partial(
        HostLimitJob, limits=read_table(spark, odd_dir, "host_limits")
    )
    return feed_in_parts(
        {**ORDER_INDEPENDENT_JOBS, "stream_host_limit_alerts": make_host_limit_job},
        stored(odd_dir),
    )


@pytest.fixture(scope="module")
def ordered_results(odd_dir, feed_in_parts):
    return feed_in_parts(
        ORDER_DEPENDENT_JOBS,
        sorted(stored(odd_dir), key=lambda row: row["appended_at"]),
    )


def test_older_update_never_overwrites_newer_one(odd_dir, feed_in_parts):
    name = "stream_upsert_latest_results"
    results = feed_in_parts(
        {name: LatestResultsJob}, stored(odd_dir, "published_updates")
    )
    assert_matches_sql(results[name], odd_dir, load_definition(name))


@pytest.mark.parametrize(
    "job_type", [ActiveClientsJob, LateAlertsJob, NotificationJob, RetryRecoveryJob]
)
def test_watermark_evicts_state_for_old_windows(spark, inbox, job_dir, job_type):
    inbox.deliver(
        [
            (make_log_line(second, status=status), second)
            for second in (0, 6_000)
            for status in (200, 503)
        ]
    )
    with running(
        [job_type(spark, job_dir, lateness_secs=60)], inbox.topic, SMALL_STATE_OPTIONS
    ) as (query,):
        query.awaitTermination()
        rows_before, rows_after = (
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
    assert rows_before == 2 * rows_after


def test_interrupted_replay_resumes_with_remaining_periods(spark, job_dir):
    class FailingJob(SuccessHistoryJob):
        def updates(self, messages):
            return (
                super()
                .updates(messages)
                .filter(assert_true(col("count") != 2).isNull())
            )

    messages = make_df(
        spark,
        [message(period, make_log_line(0), 900 * period) for period in range(4)],
        MESSAGE_SCHEMA,
    )
    with pytest.raises(StreamingQueryException):
        replay(FailingJob(spark, job_dir), messages, 900, SMALL_STATE_OPTIONS)
    job = SuccessHistoryJob(spark, job_dir)
    replay(job, messages, 900, SMALL_STATE_OPTIONS)
    assert_rows_equal(
        job.results(),
        [(T0 + 900 * period, T0, "XA", period + 1) for period in range(4)],
    )


def test_repeated_replay_delivers_only_new_messages_and_retains_no_payloads(
    spark, job_dir
):
    first = [message(0, make_log_line(0), 0), message(2, make_log_line(0), 900)]
    added = [
        message(2, make_log_line(0), 900),
        message(1, make_log_line(0), 901),
        message(3, make_log_line(0), 1_800),
    ]
    job = SuccessHistoryJob(spark, job_dir)
    for messages in (first, first + added, first + added):
        replay(job, make_df(spark, messages, MESSAGE_SCHEMA), 900, SMALL_STATE_OPTIONS)
    assert_rows_equal(
        job.results().select("batch_start", "count"),
        [(T0, 1), (T0 + 900, 2), (T0 + 900, 4), (T0 + 1_800, 5)],
    )
    deliveries = [
        pq.ParquetFile(path).read()
        for path in Path(job_dir).glob("deliveries/**/*.parquet")
    ]
    assert (
        sum(map(len, deliveries))
        == sum(table["value"].null_count for table in deliveries)
        == 5
    )


@pytest.mark.parametrize(
    "job_type",
    [NotificationJob, RetryRecoveryJob, ResendFilterJob, ArchiveJob, IngestJob],
)
def test_batch_io_does_not_grow_with_stored_data(spark, inbox, job_dir, job_type):
    io_counts = []
    with running(
        [job_type(spark, job_dir)], inbox.topic, RunOptions(0, state_partitions=1)
    ) as (query,):
        for start in range(0, 2_000, 400):
            with rows_moved(spark) as metrics:
                burst = [
                    make_log_line(start + second, status=(200, 503)[second % 2])
                    for second in range(12)
                ]
                inbox.deliver(
                    [
                        (line, start + 12)
                        for line in [
                            *burst,
                            make_log_line(start - 400, host="late.example"),
                        ]
                    ]
                )
                query.processAllAvailable()
                query.processAllAvailable()
            io_counts.append((metrics.read, metrics.wrote))
    assert io_counts[1] == io_counts[-1] and min(io_counts[-1]) > 0


def test_archive_job_expires_documents_between_batches(spark, inbox, job_dir):
    job = ArchiveJob(spark, job_dir, retention_secs=86_400)
    inbox.feed(
        job,
        [
            (b"first day", 86_399),
            (b"second day", 86_400),
            (b"second night", 2 * 86_400 - 1),
        ],
    )
    assert job.results().count() == 3
    inbox.feed(job, [(b"third day", 2 * 86_400)])
    assert_rows_equal(
        job.results().select("payload"),
        [("second day",), ("second night",), ("third day",)],
    )


def test_lagging_partition_causes_no_false_silence(spark, inbox, job_dir):
    job = inbox.feed(
        SilenceJob(spark, job_dir, max_lag_secs=300),
        [(make_log_line(0), 0), (make_log_line(0), 200)],
    )
    inbox.feed(job, [(make_log_line(0), 100), (make_log_line(0), 400), (None, 700)])
    assert_rows_equal(
        job.changelog.read().drop("batch_id"), [("web-1", T0 + 200, T0 + 400, 200)]
    )


def test_replay_with_new_checkpoint_does_not_duplicate_documents(
    spark, inbox, job_dir, tmp_path
):
    inbox.feed(
        ArchiveJob(spark, job_dir), [b'{"unknown":  1}', b'{"unknown":  1}', None]
    )
    shutil.copytree(Path(job_dir) / "archive", tmp_path / "again" / "archive")
    replay_job = ArchiveJob(spark, str(tmp_path / "again"))
    run([replay_job], inbox.topic, SMALL_STATE_OPTIONS)
    assert_rows_equal(
        replay_job.results().select("payload"),
        [('{"unknown":  1}',), ('{"unknown":  1}',), (None,)],
    )


def test_quarantine_preserves_original_bytes(spark, inbox, job_dir):
    # These malformed payloads are synthetic.
    verdicts = {
        b"": "empty",
        b"\xff{": "not_object",
        b"{}": "bad_time",
        make_log_line(0, status="-"): "bad_status",
    }
    job = inbox.feed(IngestJob(spark, job_dir), [*verdicts, make_log_line(86_400)])
    assert_rows_equal(
        job.quarantine.read().select("value", "verdict"), verdicts.items()
    )
    assert job.events.partitions() == {T0 + 86_400}


def test_ingest_computes_event_and_quarantine_offsets_in_one_scan(
    spark, inbox, job_dir
):
    messages = [make_log_line(0), None, make_log_line(86_400), b""]
    with rows_moved(spark) as metrics:
        job = inbox.feed(IngestJob(spark, job_dir), messages)
    assert (job.events.marks, job.quarantine.marks) == (
        {"access+0": 2},
        {"access+0": 3},
    )
    # Each scan of the cached batch counts as one row read: one scan for the offsets and one per table.
    assert metrics.read == len(messages) + 3


def test_ingest_handles_null_keys_duplicate_positions_and_late_messages(
    spark, inbox, job_dir
):
    # The malformed messages and conflicting positions are synthetic.
    first = [
        message(5, make_log_line(0)),
        message(5, None),
        message(2**40, b"{"),
        message(7, make_log_line(86_400)),
    ]
    null_key_messages = [
        message(None, make_log_line(0)),
        message(1, b"", partition=None),
    ]
    job = inbox.feed(IngestJob(spark, job_dir), (first + null_key_messages) * 2)
    inbox.feed(job, [*first, message(3, make_log_line(-1)), message(4, b"{}")])
    valid_rows = [
        (0, 5, "ok", T0),
        (0, 7, "ok", T0 + 86_400),
        (0, None, "ok", T0),
        (0, 3, "ok", T0 - 86_400),
    ]
    invalid_rows = [
        (0, 5, "empty"),
        (0, 2**40, "not_object"),
        (None, 1, "empty"),
        (0, 4, "bad_time"),
    ]
    assert_rows_equal(
        job.results().drop("topic"), valid_rows + [(*row, None) for row in invalid_rows]
    )


def test_late_event_merges_two_sessions_across_midnight(spark, inbox, job_dir):
    job = inbox.feed(
        SessionJob(spark, job_dir),
        [
            make_log_line(-300),
            make_log_line(300, host="b", status=500),
            make_log_line(601),
        ],
    )
    assert job.results().count() == 3
    inbox.feed(job, [make_log_line(0, host=None)])
    assert_rows_equal(
        job.results().drop("client_ip"),
        [(T0 - 300, T0 + 300, 3, 1, 2), (T0 + 601, T0 + 601, 1, 0, 1)],
    )


def test_session_job_rejects_new_checkpoint_to_avoid_double_counting(
    spark, inbox, job_dir, tmp_path
):
    inbox.feed(SessionJob(spark, job_dir), [make_log_line(0)])
    shutil.copytree(Path(job_dir) / "visits", tmp_path / "again" / "visits")
    with pytest.raises(StreamingQueryException, match="count twice"):
        run(
            [SessionJob(spark, str(tmp_path / "again"))],
            inbox.topic,
            SMALL_STATE_OPTIONS,
        )


def test_recovery_requires_success_one_to_thirty_seconds_after_failure(
    spark, inbox, job_dir
):
    job = inbox.feed(
        RetryRecoveryJob(spark, job_dir),
        [make_log_line(second, status=503) for second in (-2, -1, 28, 29)],
    )
    inbox.feed(job, [make_log_line(29), make_log_line(5, method="PUT")])
    assert_rows_equal(
        job.results().select("event_sec", "recovery_secs"),
        [(T0 - 2, None), (T0 - 1, 30), (T0 + 28, 1), (T0 + 29, None)],
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark, inbox, job_dir):
    job = inbox.feed(
        NotificationJob(spark, job_dir),
        [(make_log_line(0), 0)] * 10 + [(make_log_line(0), 5), (make_log_line(0), 200)],
    )
    inbox.feed(
        job,
        [(make_log_line(0), 304), (make_log_line(0), 305), (make_log_line(20), 700)],
    )
    assert_rows_equal(job.results().drop("client_ip"), [(T0 + 5, 1), (T0 + 305, 2)])


def test_notifications_count_below_threshold_batches_duplicates_and_null_clients(
    spark, inbox, job_dir
):
    # The malformed messages are synthetic.
    below_threshold = [
        None,
        b"",
        b"{",
        *[message(99, make_log_line(0, client_ip=None))] * 10,
        *[make_log_line(0, client_ip="")] * 10,
    ]
    job = inbox.feed(NotificationJob(spark, job_dir), below_threshold)
    assert Table.open(spark, f"{job_dir}/notices").read().isEmpty()
    inbox.feed(job, [(make_log_line(0, client_ip=None), 5)])
    inbox.feed(
        job,
        [
            (make_log_line(0), 6),
            *[(make_log_line(0, client_ip=None), arrival) for arrival in (304, 305)],
        ],
    )
    assert_rows_equal(job.results(), [(None, T0 + 5, 1), (None, T0 + 305, 2)])


def test_silence_is_reported_while_ongoing_and_then_closed(spark, inbox, job_dir):
    job = inbox.feed(SilenceJob(spark, job_dir), [(make_log_line(0), 0), (None, 120)])
    assert job.results().isEmpty()
    inbox.feed(job, [(None, 121)])
    assert_rows_equal(job.results(), [("web-1", T0, None, 121)])
    inbox.feed(job, [(make_log_line(0), 121), (make_log_line(0), 241)])
    assert_rows_equal(job.results(), [("web-1", T0, T0 + 121, 121)])


def test_minute_closes_once_and_late_or_future_events_are_rejected(
    spark, inbox, job_dir
):
    job = ClosedMinutesJob(spark, job_dir)
    inbox.feed(
        job,
        [
            (make_log_line(0), 300),
            (make_log_line(0), 301),
            (make_log_line(659), 600),
            (make_log_line(661), 600),
        ],
    )
    assert job.results().isEmpty()
    inbox.feed(job, [(make_log_line(660), 600)])
    assert_rows_equal(job.results(), [(T0, "a.example", 1, 0.25)])
    assert_rows_equal(job.rejected().select("msg_offset"), [(1,), (3,)])


def test_later_successes_retract_learned_error_alert(spark, inbox, job_dir):
    job = LearnedErrorJob(spark, job_dir)
    job.learn(make_events_df(spark, [make_event(0)] * 10))
    inbox.feed(job, [make_log_line(0, status=404)] * 5)
    inbox.feed(job, [make_log_line(0)] * 95)
    assert_rows_equal(
        job.changelog.read().select("requests", "usual_share", "alert"),
        [(5, 0.05, True), (100, 0.05, False)],
    )


def test_loads_only_new_log_files_regardless_of_modification_time(
    spark, job_dir, tmp_path
):
    folder = tmp_path / "logs"
    folder.mkdir()
    job = LogFileJob(spark, job_dir)
    source = LogFiles(str(folder))
    # The last three lines are intentionally malformed.
    lines = [
        make_log_line(0),
        b"",
        make_log_line(0),
        make_log_line(0)[:30],
        make_log_line(0) + b"junk",
        make_log_line(0) * 2,
    ]
    (folder / "access-1.log").write_bytes(b"\n".join(lines))
    run([job], source)
    (folder / "access-0.log.gz").write_bytes(
        gzip.compress(make_log_line(-1, status="-"))
    )
    os.utime(folder / "access-0.log.gz", (1, 1))
    run([job], source)
    assert_rows_equal(
        job.events().select("day_start", "status"),
        [(T0, 200)] * 2 + [(None, None)] * 3 + [(T0 - 86_400, None)],
    )
