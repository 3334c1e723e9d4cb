"""The command line: run the live monitors, keep the archive, load log files, or run any plan."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from accesswatch.archive.audit import offset_gaps, reconcile
from accesswatch.archive.inspection import (
    count_documents,
    endpoint_report,
    field_profile,
    search,
)
from accesswatch.archive.store import Archive, as_documents
from accesswatch.functions.periods import epoch_of
from accesswatch.monitors.backfill import backfill
from accesswatch.plans.catalog import PLANS
from accesswatch.sources.log_files import LogFiles
from accesswatch.sources.tables import read_table, stored_events
from accesswatch.sources.topics import open_topic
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
from accesswatch.streaming.monitors import create_standard_jobs
from accesswatch.streaming.notifications import NotificationJob
from accesswatch.streaming.retries import RetryRecoveryJob
from accesswatch.streaming.runtime import RunOptions, StreamJob, run
from accesswatch.streaming.sessions import SessionJob
from accesswatch.streaming.silences import SilenceJob
from accesswatch.streaming.sinks import open_sink
from accesswatch.streaming.thresholds import HostLimitJob, LearnedErrorJob
from accesswatch.streaming.upserts import ClientDocumentsJob, LatestResultsJob

_MAX_DISPLAY_ROWS = 50

_STREAM_JOBS = {
    job.name: job
    for job in (
        ActiveClientsJob,
        ArchiveJob,
        ClientDocumentsJob,
        ClosedMinutesJob,
        HostLimitJob,
        IngestJob,
        LateAlertsJob,
        LatestResultsJob,
        LearnedErrorJob,
        NotificationJob,
        ResendFilterJob,
        RetryRecoveryJob,
        SessionJob,
        SilenceJob,
        SuccessHistoryJob,
    )
}


def _get_spark() -> SparkSession:
    """Get or create the session. The master and all tuning come from ``spark-submit`` or ``spark-defaults.conf``."""
    return SparkSession.builder.appName("accesswatch").getOrCreate()


def _show_or_save(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _monitor(args: argparse.Namespace) -> None:
    sinks = {
        name: open_sink(address, dict(args.sink_option)) for name, address in args.sink
    }
    monitor_jobs, archive_job = create_standard_jobs(
        _get_spark(), args.folder, sinks, args.lateness
    )
    source = open_topic(args.source, dict(args.source_option))
    run(
        [*monitor_jobs, archive_job],
        source,
        RunOptions(args.every, args.state_partitions),
    )


def _load_files(args: argparse.Namespace) -> None:
    run(
        [LogFileJob(_get_spark(), args.folder)],
        LogFiles(args.files),
        RunOptions(args.every),
    )


def _report(args: argparse.Namespace) -> None:
    _show_or_save(args.report(Archive(_get_spark(), args.archive).read()), args.save)


def _search(args: argparse.Namespace) -> None:
    _show_or_save(
        search(
            Archive(_get_spark(), args.archive).read(), args.path_term, args.agent_term
        ),
        args.save,
    )


def _audit(args: argparse.Namespace) -> None:
    topic_df = as_documents(
        open_topic(args.source, dict(args.source_option)).read(_get_spark())
    )
    for name, audit_fn in {"outcomes": reconcile, "gaps": offset_gaps}.items():
        _show_or_save(
            audit_fn(Archive(_get_spark(), args.archive).read(), topic_df),
            args.save and f"{args.save}/{name}",
        )


def _expire(args: argparse.Namespace) -> None:
    archive = Archive(_get_spark(), args.archive)
    _show_or_save(archive.expire(args.before))
    print(
        "Folders that the archive no longer uses:",
        *archive.table.unused_folders(),
        sep="\n",
    )


def _backfill(args: argparse.Namespace) -> None:
    backfill(Archive(_get_spark(), args.archive).read(), args.folder)


def _list_plans(_args: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:36}{inspect.getdoc(plan)}")


def _parse_parameters(
    target: Callable, overrides: Sequence[tuple[str, str]]
) -> dict[str, int | float | str]:
    """Cast ``--set`` values to their annotated types. Only optional int, float and str parameters can be set."""
    param_types = {
        name: param_type
        for name, parameter in inspect.signature(target).parameters.items()
        for param_type in get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is not parameter.empty and param_type in (int, float, str)
    }
    if unknown := [name for name, _ in overrides if name not in param_types]:
        raise SystemExit(
            f"{target.__name__} has no parameter {unknown[0]}; it has: {', '.join(param_types) or 'none'}"
        )
    return {name: param_types[name](text) for name, text in overrides}


def _build_stream_job(args: argparse.Namespace) -> StreamJob:
    spark = _get_spark()
    job_cls = _STREAM_JOBS[args.job]
    if job_cls in (HostLimitJob, LearnedErrorJob) and not args.data:
        raise SystemExit(f"{args.job} needs --data")
    tables = (
        [read_table(spark, args.data, "host_limits")] if job_cls is HostLimitJob else []
    )
    job = job_cls(spark, args.folder, *tables, **_parse_parameters(job_cls, args.set))
    if isinstance(job, LearnedErrorJob):
        job.learn(stored_events(spark, args.data))
    return job


def _stream(args: argparse.Namespace) -> None:
    job = _build_stream_job(args)
    run(
        [job],
        open_topic(args.source, dict(args.source_option)),
        RunOptions(args.every, args.state_partitions),
    )
    _show_or_save(job.results())


def _run_plan(args: argparse.Namespace) -> None:
    _show_or_save(
        PLANS[args.plan](
            _get_spark(), args.data_dir, **_parse_parameters(PLANS[args.plan], args.set)
        ),
        args.save,
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="accesswatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    interval_kwargs = {
        "type": float,
        "metavar": "SECS",
        "help": "keep running at this interval (default: catch up and stop)",
    }
    save_kwargs = {
        "metavar": "PATH",
        "help": "write the result as Parquet instead of showing its first rows",
    }

    monitor_parser = subparsers.add_parser(
        "monitor", help="run the four monitors and the raw archive over a topic"
    )
    monitor_parser.set_defaults(action=_monitor)
    monitor_parser.add_argument(
        "--sink",
        **key_value_kwargs,
        help="send the named monitor's messages to this topic or folder",
    )
    monitor_parser.add_argument(
        "--sink-option", **key_value_kwargs, help="option of the Kafka writers"
    )
    monitor_parser.add_argument(
        "--lateness",
        type=int,
        metavar="SECS",
        help="bound the state by dropping later events",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="run one of the other streaming jobs over a topic"
    )
    stream_parser.set_defaults(action=_stream)
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="a parameter of the job, such as lateness_secs",
    )
    stream_parser.add_argument(
        "--data",
        metavar="DIR",
        help="input tables, for the jobs that need host limits or history",
    )

    for subparser in (monitor_parser, stream_parser):
        subparser.add_argument(
            "source", help="kafka://host:port/topic, or a folder of Parquet messages"
        )
        subparser.add_argument(
            "folder",
            help="shared folder for checkpoints and outputs; use it again to resume",
        )
        subparser.add_argument(
            "--source-option", **key_value_kwargs, help="option of the Kafka reader"
        )
        subparser.add_argument("--every", **interval_kwargs)
        subparser.add_argument(
            "--state-partitions", type=int, metavar="N", help="fixed by the first start"
        )

    load_parser = subparsers.add_parser(
        "load-files", help="load new JSON-lines log files into a typed table"
    )
    load_parser.set_defaults(action=_load_files)
    load_parser.add_argument("files", help="folder of log files")
    load_parser.add_argument(
        "folder", help="shared folder for the checkpoint and the table"
    )
    load_parser.add_argument("--every", **interval_kwargs)

    def add_archive_command(
        name: str, help_text: str, **defaults: Callable
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(**defaults)
        command_parser.add_argument("archive")
        command_parser.add_argument("--save", **save_kwargs)
        return command_parser

    add_archive_command(
        "count", "count an archive's documents", action=_report, report=count_documents
    )
    add_archive_command(
        "profile",
        "list the fields and types in an archive",
        action=_report,
        report=field_profile,
    )
    add_archive_command(
        "endpoints",
        "report an archive's traffic by endpoint",
        action=_report,
        report=endpoint_report,
    )
    search_parser = add_archive_command(
        "search", "find an archive's documents by path or user agent", action=_search
    )
    search_parser.add_argument("path_term")
    search_parser.add_argument("agent_term")
    audit_parser = add_archive_command(
        "audit",
        "compare an archive with its topic and list lost offsets",
        action=_audit,
    )
    audit_parser.add_argument(
        "source", help="kafka://host:port/topic, or a folder of Parquet messages"
    )
    audit_parser.add_argument(
        "--source-option", **key_value_kwargs, help="option of the Kafka reader"
    )

    expire_parser = subparsers.add_parser(
        "expire", help="drop old documents from an archive that no job is writing"
    )
    expire_parser.set_defaults(action=_expire)
    expire_parser.add_argument("archive")
    expire_parser.add_argument(
        "before", type=epoch_of, help="a time such as 2025-11-04T00:00:00Z"
    )

    backfill_parser = subparsers.add_parser(
        "backfill", help="rebuild the monitors' result tables from an archive"
    )
    backfill_parser.set_defaults(action=_backfill)
    backfill_parser.add_argument("archive")
    backfill_parser.add_argument("folder", help="folder for the four tables")

    subparsers.add_parser("plans", help="list the plans").set_defaults(
        action=_list_plans
    )

    run_parser = subparsers.add_parser(
        "run", help="run a plan over a folder of input tables"
    )
    run_parser.set_defaults(action=_run_plan)
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set", **key_value_kwargs, help="a parameter of the plan, such as out_dir"
    )
    run_parser.add_argument("--save", **save_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
