"""Per-batch tests for the streaming monitors. Each ``feed`` call restarts the job from its checkpoint."""

import json
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from accesswatch.monitors.rules import (
    CLIENT_BURSTS,
    COUNTRY_SUCCESSES,
    HOST_ERRORS,
    HOST_LATENCY,
)
from accesswatch.operators.windows import Windows
from accesswatch.streaming.ingest import ArchiveJob
from accesswatch.streaming.monitors import MonitorJob, create_standard_jobs
from accesswatch.streaming.runtime import run, running
from accesswatch.streaming.sinks import FolderSink
from tests.support import SMALL_STATE_OPTIONS, T0, assert_rows_equal, make_log_line


@pytest.mark.parametrize(
    "windows", [Windows(20, 1), Windows(7, 3), Windows(50, 1)], ids=str
)
def test_each_batch_publishes_exactly_the_changed_alerts(
    spark, inbox, job_dir, windows
):
    rng = random.Random(3)
    job = MonitorJob(
        spark, job_dir, replace(CLIENT_BURSTS, windows=windows, threshold=2)
    )
    totals, expected = Counter(), []
    for batch_id, batch_size in enumerate([120, 6, 3]):
        events = [
            (rng.randrange(150), rng.choice(["10.0.0.1", None]))
            for _ in range(batch_size)
        ]
        inbox.feed(
            job, [make_log_line(second, client_ip=client) for second, client in events]
        )
        batch_counts = Counter(
            (start, client)
            for second, client in events
            for start in range(T0 + second - windows.size + 1, T0 + second + 1)
            if start % windows.hop == 0
        )
        totals += batch_counts
        alerts = [
            (start, client)
            for start, client in batch_counts
            if totals[start, client] > 2
        ]
        expected += [
            (start, start + windows.size, client, totals[start, client], batch_id)
            for start, client in alerts
        ]
    assert_rows_equal(job.updates(), expected)


@pytest.mark.parametrize(("lateness_secs", "revision"), [(None, [(T0, 4)]), (60, [])])
def test_late_event_updates_its_window_unless_behind_watermark(
    spark, inbox, job_dir, lateness_secs, revision
):
    job = MonitorJob(spark, job_dir, COUNTRY_SUCCESSES, lateness_secs=lateness_secs)
    for batch in ([0, 1], [2, 600], [3]):
        inbox.feed(job, [(make_log_line(second), 600) for second in batch])
    assert_rows_equal(
        job.updates().select("window_start", "count"),
        [(T0, 2), (T0, 3), (T0 + 600, 1), *revision],
    )


def test_results_use_latest_mean_even_if_smaller(spark, inbox, job_dir):
    job = MonitorJob(spark, job_dir, HOST_LATENCY)
    # The last three messages are intentionally malformed.
    inbox.feed(
        job,
        [
            make_log_line(0, request_time=3),
            make_log_line(0, host=None, request_time="-"),
            None,
            b"\xff",
            b'{"host',
        ],
    )
    inbox.feed(job, [make_log_line(1, request_time=1)])
    assert_rows_equal(
        job.results(), [(T0, T0 + 60, "a.example", 2.0), (T0, T0 + 60, None, None)]
    )


def test_folder_sink_writes_json_lines(spark, inbox, job_dir, tmp_path):
    inbox.feed(
        MonitorJob(
            spark, job_dir, COUNTRY_SUCCESSES, FolderSink(str(tmp_path / "out"))
        ),
        [make_log_line(0)],
    )
    lines = [
        line
        for path in tmp_path.glob("out/batch_id=0/*.txt")
        for line in path.read_text().splitlines()
    ]
    window = {"start": "2024-01-01T00:00:00.000Z", "end": "2024-01-01T00:01:00.000Z"}
    assert [json.loads(line) for line in lines] == [
        {"window": window, "country": "XA", "count": 1}
    ]


def test_folder_sink_rejects_second_checkpoint(spark, inbox, tmp_path):
    sink = FolderSink(str(tmp_path / "out"))
    inbox.feed(
        MonitorJob(spark, str(tmp_path / "first"), COUNTRY_SUCCESSES, sink),
        [make_log_line(0)],
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        inbox.feed(
            MonitorJob(spark, str(tmp_path / "second"), COUNTRY_SUCCESSES, sink),
            [make_log_line(0)],
        )


def test_watermark_evicts_old_state_but_ignores_future_timestamps(
    spark, inbox, job_dir
):
    def make_errors(second, count):
        return [(make_log_line(second, status=404), min(second, 5_000))] * count

    job = MonitorJob(spark, job_dir, HOST_ERRORS, lateness_secs=600)
    inbox.feed(job, make_errors(0, 15) + make_errors(10**7, 1))
    inbox.deliver(make_errors(0, 1) + make_errors(5_000, 1))
    with running([job], inbox.topic, SMALL_STATE_OPTIONS) as (query,):
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert_rows_equal(
        job.results(),
        [(T0 + start, T0 + start + 30, "a.example", 16) for start in range(-29, 1)],
    )


def test_standard_jobs_resume_from_checkpoints(spark, inbox, job_dir):
    for _ in range(2):
        inbox.deliver([make_log_line(0, status=404)] * 8 + [make_log_line(0)])
        monitors, archive = create_standard_jobs(spark, job_dir)
        run([*monitors, archive], inbox.topic, SMALL_STATE_OPTIONS)
    measures = [[row[-1] for row in job.results().collect()] for job in monitors]
    assert measures == [[18] * 20, [16] * 30, [2], [0.25]]
    assert archive.results().count() == 18


def test_job_failure_stops_other_jobs_and_propagates(spark, inbox, tmp_path):
    class FailingJob(ArchiveJob):
        def store(self, messages, _batch_id):
            raise OSError("disk full")

    inbox.deliver([make_log_line(0)])
    jobs = [
        MonitorJob(spark, str(tmp_path / "a"), HOST_LATENCY),
        FailingJob(spark, str(tmp_path / "b")),
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run(jobs, inbox.topic, replace(SMALL_STATE_OPTIONS, interval_secs=0.1))
    assert not spark.streams.active
