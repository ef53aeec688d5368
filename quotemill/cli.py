"""The command line: watch a folder of polls, run any job, or query the analyses in SQL."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill import jobs
from quotemill.functions.clock import utc_now
from quotemill.operators.analyses import ALL_ANALYSES
from quotemill.plans.reports.sql_views import register_views
from quotemill.session import build_session
from quotemill.sources.poll_folder import PollFolder
from quotemill.sources.tables import read_archive
from quotemill.streaming.reports import publish_reports
from quotemill.streaming.runner import CATCH_UP, LIVE, Schedule


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid arguments, print the usage and exit before starting Spark."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _run_watch and _is_subpath(
        arguments.output_dir, arguments.input_dir
    ):
        parser.error("the output folder must not lie in the watched folder")
    if (
        arguments.command is _run
        and arguments.output_dir
        and not _takes_output_dir(arguments.job)
    ):
        parser.error(
            f"{arguments.job} keeps no files of its own; use --save for its result"
        )
    arguments.command(arguments)


def _run_watch(arguments: argparse.Namespace) -> None:
    feed = PollFolder(arguments.input_dir, arguments.layout)
    schedule = (
        CATCH_UP
        if arguments.catch_up
        else Schedule(arguments.every, arguments.stop_after)
    )
    analyses = [
        analysis for analysis in ALL_ANALYSES if analysis.label in arguments.analyses
    ]
    spark = build_session()
    print(f"{utc_now():%Y-%m-%d %H:%M:%S} UTC  Watching {feed.path}", flush=True)
    publish_reports(
        spark, feed, arguments.output_dir, schedule, analyses, arguments.from_now
    )
    print(
        f"{utc_now():%Y-%m-%d %H:%M:%S} UTC  Stopped; see {arguments.output_dir}/reports"
    )


def _run(arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    _save_or_show(job(build_session(), arguments.data_dir, **options), arguments)


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    register_views(read_archive(spark, arguments.data_dir))
    _save_or_show(spark.sql(arguments.statement), arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, jobs.__all__))
    for name in jobs.__all__:
        print(f"{name:{width}}  {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.format(arguments.format).option("header", True).save(arguments.save)
    else:
        df.show(arguments.show, truncate=False)


def _takes_output_dir(job: str) -> bool:
    return "output_dir" in inspect.signature(getattr(jobs, job)).parameters


def _is_subpath(path: str, parent: str) -> bool:
    return f"{path}/".startswith(f"{parent}/")


def _normalize_dir(text: str) -> str:
    if not text.rstrip("/"):
        raise argparse.ArgumentTypeError("a folder needs a name")
    return text.rstrip("/")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    labels = [analysis.label for analysis in ALL_ANALYSES]
    watch = commands.add_parser("watch", help="publish the four reports as polls land")
    watch.set_defaults(command=_run_watch)
    watch.add_argument("input_dir", type=_normalize_dir, help="where polls land")
    watch.add_argument(
        "output_dir", type=_normalize_dir, help="for the reports and the checkpoint"
    )
    watch.add_argument(
        "--layout", choices=["files", "json", "parquet"], default="files"
    )
    watch.add_argument("--analyses", nargs="+", choices=labels, default=labels)
    watch.add_argument(
        "--every",
        type=float,
        default=LIVE.every_seconds,
        metavar="SECONDS",
        help="how often to look for polls (default: %(default)s)",
    )
    watch.add_argument(
        "--stop-after",
        type=float,
        default=LIVE.run_seconds,
        metavar="SECONDS",
        help="how long to run, or 'inf' (default: %(default)s)",
    )
    mode = watch.add_mutually_exclusive_group()
    mode.add_argument(
        "--catch-up", action="store_true", help="work off what has landed and stop"
    )
    mode.add_argument(
        "--from-now",
        action="store_true",
        help="skip earlier polls and count windows from now",
    )

    run = commands.add_parser("run", help="run a job on a folder of tables")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=jobs.__all__, metavar="job", help="see 'quotemill list'"
    )
    run.add_argument("data_dir", type=_normalize_dir)
    run.add_argument(
        "--output-dir",
        type=_normalize_dir,
        metavar="DIR",
        help="where a job that writes keeps its tables and checkpoint",
    )

    query = commands.add_parser(
        "sql", help="query the views bars, sma, profit, rsi and volume"
    )
    query.set_defaults(command=_run_query)
    query.add_argument("data_dir", type=_normalize_dir)
    query.add_argument("statement")

    for command in (run, query):
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--save", type=_normalize_dir, metavar="DIR", help="new folder for all rows"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )

    commands.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)
    return parser
