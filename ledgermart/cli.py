"""Build, maintain and analyse the transaction fact of a mobile-wallet warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from ledgermart.jobs import JOBS, STREAM_JOBS
from ledgermart.loading import restatements
from ledgermart.loading.intake import take_in_batch
from ledgermart.loading.journal import ProfitJournal
from ledgermart.loading.profit_summary import update_profit_summary
from ledgermart.loading.run_log import RunLog
from ledgermart.loading.runs import open_validated_target, run_load, run_lookback_load
from ledgermart.loading.target import BY_DAY, BY_MONTH, FactTable
from ledgermart.quality.values import report_unreadable_fees
from ledgermart.session import build_session
from ledgermart.sources.catalog import Sources
from ledgermart.sources.declarations import (
    DIMENSIONS,
    OPERATIONAL,
    SOURCE_TABLES,
    TXN_DIM,
)
from ledgermart.sources.extracts import ingest_extract
from ledgermart.sources.sync import merge_sync_batch
from ledgermart.streaming.fact import fact_upsert_job
from ledgermart.streaming.job import StreamJob, read_source_stream

log = logging.getLogger("ledgermart")

_PARTITION_EXPRS = {"month": BY_MONTH, "day": BY_DAY}
# How the text of ``--set NAME=VALUE`` is read, by the type of the job's parameter.
_ARG_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names, in the active session or a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.command(args)


def load(args: argparse.Namespace) -> None:
    """Build the fact if it is absent, else load the new transactions."""
    sources, target = _open_sources_and_target(args)
    quarantine = f"{args.warehouse}/unreadable_fees"
    check_fees = partial(
        report_unreadable_fees, output_dir=quarantine, strict=args.strict_fees
    )
    start = run_load
    if args.lookback_hours is not None:
        start = partial(
            run_lookback_load, lookback=timedelta(hours=args.lookback_hours)
        )
    run = start(target, sources, args.clock, args.full_refresh, inspect=check_fees)
    RunLog(target.spark, f"{args.warehouse}/runs").record(run, target)
    log.info("%s run with mark %s", run.mode, run.mark)
    _publish(target, args)


def restate(args: argparse.Namespace) -> None:
    """Rebuild stored rows for a reason that loads don't notice."""
    sources, target = _open_sources_and_target(args, must_exist=True)
    if args.month:
        restatements.backfill_month(target, sources, args.month, args.clock)
    elif args.details_since:
        restatements.refresh_late_details(
            target, sources, args.details_since, args.clock
        )
    elif args.dimensions_since:
        restatements.refresh_changed_dimensions(
            target, sources, args.dimensions_since, args.clock
        )
    else:
        restatements.drop_outdated_clients(target, sources, args.clock)
    _publish(target, args)


def offer(args: argparse.Namespace) -> None:
    """Upsert fact rows that were made elsewhere, unless they would break a key."""
    sources, target = _open_sources_and_target(args, must_exist=True)
    report = take_in_batch(
        target.spark.read.parquet(args.batch), sources, args.warehouse
    ).first()
    if not report.accepted:
        raise SystemExit(f"the batch was refused: {report.asDict()}")
    target.refresh()
    _publish(target, args)


def close(args: argparse.Namespace) -> None:
    """Book in the journal what the fact has gained or lost since the last close."""
    sources, target = _open_sources_and_target(args, must_exist=True)
    journal = ProfitJournal(target.spark, f"{args.warehouse}/journal")
    journal.close(args.date, sources, target.read())
    log.info("the books are closed up to %s", journal.last_close())


def stream(args: argparse.Namespace) -> None:
    """Maintain the fact from a folder in which files of transaction versions land."""
    feed = read_source_stream(_get_spark_session(), TXN_DIM, args.feed)
    job = fact_upsert_job(
        feed,
        args.warehouse,
        lambda: _load_sources(args),
        _now,
        **_get_layout_options(args),
    )
    _run_stream(job, args)


def watch(args: argparse.Namespace) -> None:
    """Keep a live table, such as hourly volume, from folders in which source files land."""
    make_job, tables = STREAM_JOBS[args.job]
    if len(args.feeds) != len(tables):
        raise SystemExit(
            f"{args.job} takes the feeds of {', '.join(t.name for t in tables)}"
        )
    feeds = (
        read_source_stream(_get_spark_session(), table, folder)
        for table, folder in zip(tables, args.feeds)
    )
    _run_stream(make_job(*feeds, args.output), args)


def land(args: argparse.Namespace) -> None:
    """Take in a delivery of an operational table."""
    spark = _get_spark_session()
    table = SOURCE_TABLES[args.table]
    if args.extract:
        typed = f"{args.output}/typed"
        quarantine = f"{args.output}/quarantine"
        ingest_extract(spark, table, args.extract, typed, quarantine)
    else:
        merge_sync_batch(
            spark, table, spark.read.parquet(args.sync), f"{args.output}/current"
        )


def compact(args: argparse.Namespace) -> None:
    """Merge the fact's small folders, and print those that retention may now remove."""
    target = FactTable(
        _get_spark_session(), f"{args.warehouse}/fact", **_get_layout_options(args)
    )
    target.compact(args.most_segments)
    for folder in target.unused_folders(args.kept_versions):
        print(folder)


def run(args: argparse.Namespace) -> None:
    """Run a report, audit, reconciliation or model, and write or show its result."""
    job, sources = JOBS[args.job], _load_sources(args)
    parameters = inspect.signature(job).parameters
    options = {"clock": _now()} if "clock" in parameters else {}
    if "fact" in parameters:
        if not args.warehouse:
            raise SystemExit(f"{args.job} reads the stored fact: give --warehouse")
        options["fact"] = FactTable(sources.spark, f"{args.warehouse}/fact").read()
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SystemExit(f"{args.job} has no parameter {name}")
        options[name] = _ARG_PARSERS.get(parameters[name].annotation, str)(text)
    result = job(sources.spark, sources, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def jobs(_args: argparse.Namespace) -> None:
    """List the jobs that the run command takes."""
    for name, job in JOBS.items():
        print(f"{name:<29}{job.__doc__.splitlines()[0]}")


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("ledgermart")


def _load_sources(args: argparse.Namespace) -> Sources:
    if args.source:
        return Sources.in_folder(_get_spark_session(), args.source)
    namespaces = dict(zip((DIMENSIONS, OPERATIONAL), args.namespaces))
    return Sources.in_catalog(_get_spark_session(), namespaces, copy_remote=True)


def _get_layout_options(args: argparse.Namespace) -> dict[str, str | bool]:
    return {
        "partition": _PARTITION_EXPRS[args.partition_by],
        "keys_never_move": args.fixed_dates,
    }


def _open_sources_and_target(
    args: argparse.Namespace, must_exist: bool = False
) -> tuple[Sources, FactTable]:
    sources = _load_sources(args)
    target = open_validated_target(sources, args.warehouse, **_get_layout_options(args))
    if must_exist and not target.exists():
        raise SystemExit(f"there is no fact in {args.warehouse} yet: run load first")
    return sources, target


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _publish(target: FactTable, args: argparse.Namespace) -> None:
    update_profit_summary(target, f"{args.warehouse}/profit_summary")
    if args.view:
        target.publish_view(args.view)
    log.info("%s is at version %d", target.path, target.head.version)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgermart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        for add_options in option_sets:
            add_options(options)
        return options

    options = add(load, _source_options, _warehouse_options, _writing_options)
    options.add_argument(
        "--full-refresh", action="store_true", help="rebuild everything"
    )
    options.add_argument(
        "--lookback-hours",
        type=float,
        help="mark by the source's loaddate, and look back this far",
    )
    options.add_argument(
        "--strict-fees", action="store_true", help="fail on unreadable fee text"
    )

    options = add(restate, _source_options, _warehouse_options, _writing_options)
    reason = options.add_mutually_exclusive_group(required=True)
    reason.add_argument("--month", type=_month, help="transactions created in YYYY-MM")
    since = {"type": datetime.fromisoformat, "metavar": "UTC"}
    reason.add_argument(
        "--details-since", **since, help="those with details loaded since then"
    )
    reason.add_argument(
        "--dimensions-since", **since, help="those whose parties changed since"
    )
    reason.add_argument(
        "--outdated-clients", action="store_true", help="those with old clients"
    )

    options = add(offer, _source_options, _warehouse_options, _view_option)
    options.add_argument(
        "--batch", required=True, help="Parquet files with the fact's columns"
    )

    options = add(close, _source_options, _warehouse_options)
    options.add_argument(
        "--date", required=True, type=date.fromisoformat, help="day of the close"
    )

    options = add(stream, _source_options, _warehouse_options, _interval_option)
    options.add_argument(
        "--feed", required=True, help="folder in which Parquet files land"
    )

    options = add(watch, _interval_option)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--feeds", nargs="+", required=True, help="folders of Parquet files"
    )
    options.add_argument(
        "--output", required=True, help="folder of the tables and the progress"
    )

    options = add(land)
    operational = [
        table.name for table in SOURCE_TABLES.values() if table.group == OPERATIONAL
    ]
    options.add_argument("table", choices=operational)
    delivery = options.add_mutually_exclusive_group(required=True)
    delivery.add_argument(
        "--extract", help="delimited files, to be typed or quarantined"
    )
    delivery.add_argument(
        "--sync", help="Parquet files, to be merged into the current records"
    )
    options.add_argument(
        "--output", required=True, help="folder of the resulting tables"
    )

    options = add(compact, _warehouse_options)
    options.add_argument(
        "--most-segments", type=int, default=8, help="folders per partition"
    )
    options.add_argument(
        "--kept-versions", type=int, default=30, help="versions kept readable"
    )

    options = add(run, _source_options)
    options.add_argument("job", choices=JOBS, metavar="JOB")
    options.add_argument(
        "--warehouse", help="folder of the fact, for the jobs that read it"
    )
    options.add_argument("--output", help="new folder for the result as Parquet")
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    add(jobs)
    return parser


def _source_options(options: argparse.ArgumentParser) -> None:
    place = options.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--source", help="folder that holds each source as <name>.parquet"
    )
    place.add_argument(
        "--namespaces",
        nargs=2,
        metavar=("DIMENSIONS", "OPERATIONAL"),
        help="catalog namespaces",
    )


def _warehouse_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="folder of the fact and its records"
    )
    options.add_argument("--partition-by", choices=_PARTITION_EXPRS, default="month")
    options.add_argument(
        "--fixed-dates",
        action="store_true",
        help="promise that no creation date key ever changes, so that upserts search less",
    )


def _writing_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=_now(),
        help="UTC time of the run",
    )
    _view_option(options)


def _view_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--view", help="catalog view to point at the new version")


def _interval_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
