"""End-to-end CLI tests using local directories."""

import pytest

from accesswatch.cli import main
from accesswatch.plans.catalog import PLANS
from tests.support import (
    T0,
    assert_rows_equal,
    make_log_line,
    message,
    to_utc_datetime,
    write_tables,
)


def test_monitor_then_count_backfill_and_expire(
    spark, inbox, job_dir, tmp_path, capsys
):
    inbox.deliver([(make_log_line(0), 0), (make_log_line(1), 100)])
    sink = f"host_latency_per_minute={tmp_path}/out"
    main(
        [
            "monitor",
            inbox.topic.path,
            job_dir,
            "--state-partitions",
            "1",
            "--sink",
            sink,
        ]
    )
    assert '"avg(request_time)":0.25' in "".join(
        part.read_text() for part in tmp_path.glob("out/*/*.txt")
    )

    archive_path = f"{job_dir}/archive_documents/archive"
    main(["count", archive_path])
    assert "|access|    2|" in capsys.readouterr().out

    main(["backfill", archive_path, str(tmp_path / "tables")])
    assert list(
        tmp_path.glob("tables/country_success_per_minute/data/*/day_start=*/*.parquet")
    )

    main(["expire", archive_path, "2024-01-01T00:01:00Z"])
    main(["count", archive_path])
    assert "|access|    1|" in capsys.readouterr().out


def test_stream_passes_parameters_to_job(spark, inbox, job_dir, capsys):
    inbox.deliver([make_log_line(0), make_log_line(400)])
    main(
        [
            "stream",
            "client_sessions",
            inbox.topic.path,
            job_dir,
            "--set",
            "gap_secs=400",
        ]
    )
    assert f"{T0}| {T0 + 400}|       2|" in capsys.readouterr().out


def test_live_archive_can_be_searched_profiled_and_audited(
    spark, inbox, job_dir, tmp_path
):
    def run_command(command, *args):
        main([command, f"{job_dir}/archive", *args, "--save", str(tmp_path / command)])
        return spark.read.parquet(
            str(tmp_path / command), recursiveFileLookup=True, mergeSchema=True
        )

    inbox.deliver([make_log_line(0, path="/login/7"), make_log_line(1)])
    main(["stream", "archive_documents", inbox.topic.path, job_dir])
    inbox.deliver([message(5, make_log_line(2))])
    assert_rows_equal(
        run_command("search", "LOGIN", "none").select("doc_id"), [("access+0+0",)]
    )
    assert_rows_equal(
        run_command("profile")
        .filter("field = 'path'")
        .select("json_type", "documents"),
        [("string", 1)],
    )
    assert_rows_equal(run_command("endpoints").select("endpoint"), [("/login/{id}",)])
    audit_df = run_command("audit", inbox.topic.path).select(
        "matching", "pending", "gap_start", "gap_end"
    )
    assert_rows_equal(audit_df, [(2, 1, None, None), (None, None, 2, 4)])


def test_stream_loads_host_limits_and_history_from_data_dir(
    spark, inbox, tmp_path, capsys
):
    history = [
        {"record_id": index, "host": "a.example", "status": "200", "ts_text": "1"}
        for index in range(90)
    ]
    data_dir = write_tables(
        tmp_path,
        host_limits=[("a.example", to_utc_datetime(0), 4)],
        access_records=history,
    )
    inbox.deliver([make_log_line(0, status=404)] * 5)
    main(
        [
            "stream",
            "host_limit_alerts",
            inbox.topic.path,
            str(tmp_path / "limits"),
            "--data",
            data_dir,
        ]
    )
    assert f"{T0}|a.example|    5|        4|" in capsys.readouterr().out
    main(
        [
            "stream",
            "learned_error_alerts",
            inbox.topic.path,
            str(tmp_path / "learned"),
            "--data",
            data_dir,
        ]
    )
    assert "|     5|       0.01|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --data"):
        main(
            ["stream", "host_limit_alerts", inbox.topic.path, str(tmp_path / "limits")]
        )


def test_run_passes_parameters_and_saves_the_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "found")
    main(
        [
            "run",
            "archive_search",
            odd_dir,
            "--set",
            "path_term=sys",
            "--set",
            "agent_term=none",
            "--save",
            output_path,
        ]
    )
    assert {row.path for row in spark.read.parquet(output_path).collect()} == {
        "/sysadmin"
    }
    with pytest.raises(SystemExit, match="no parameter term"):
        main(["run", "archive_search", odd_dir, "--set", "term=x"])


def test_plans_lists_every_plan_with_one_line_description(capsys):
    main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS) and all(
        line.endswith(".") for line in lines
    )
