"""Command-line interface to list jobs, run a job or preview a saved table."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from oddspend.jobs import discover_jobs
from oddspend.session import build_session
from oddspend.sources.tables import open_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to the process arguments."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(format_job_help(jobs[args.job]) if args.job else format_job_list(jobs))
        return

    try:
        options = (
            parse_job_options(jobs[args.job], dict(args.set))
            if args.command == "run"
            else {}
        )
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("oddspend").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    if args.command == "show":
        _show_preview(
            open_table(spark, args.table, args.format).read(), args.rows, is_stored=True
        )
    elif args.save:
        saved_df = open_table(spark, args.save, args.format).replace(
            jobs[args.job](spark, args.data_dir, **options)
        )
        _show_preview(saved_df, args.rows, is_stored=True)
    else:
        _show_preview(
            jobs[args.job](spark, args.data_dir, **options), args.rows, is_stored=False
        )


def format_job_list(jobs: dict[str, Callable]) -> str:
    """Format each job's name and the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )


def format_job_help(job: Callable) -> str:
    """Format a job's docstring and command-line options as help text."""
    options = [
        f"  --set {name}={'...' if default is None else default}"
        for name, default in _get_option_defaults(job).items()
    ]
    return "\n".join([inspect.getdoc(job), "", *options])


def parse_job_options(job: Callable, raw_options: dict[str, str]) -> dict:
    """Parse options into a job's keyword arguments. Values are JSON unless the option's default is a string or None."""
    defaults = _get_option_defaults(job)
    if unknown := sorted(raw_options.keys() - defaults.keys()):
        raise ValueError(
            f"{job.__name__} has no option {unknown[0]}; it takes: {', '.join(defaults) or 'none'}"
        )
    return {
        name: text if isinstance(defaults[name], str | None) else json.loads(text)
        for name, text in raw_options.items()
    }


def _get_option_defaults(job: Callable) -> dict:
    """Return the defaults of the job options settable from the CLI, which excludes those that take a model."""
    params = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: (
            list(param.default) if isinstance(param.default, tuple) else param.default
        )
        for param in params
        if param.default is not None or param.annotation == str | None
    }


def _show_preview(df: DataFrame, n_rows: int, is_stored: bool) -> None:
    """Print the first rows. Print the size only for stored tables, where counting does not rerun the job."""
    df.show(n_rows, truncate=40)
    if is_stored:
        print(f"{df.count()} rows, {len(df.columns)} columns")


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser(job_names: list[str]) -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    spark_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    spark_parser.add_argument(
        "--format",
        help="the format of the table to show or save; folders default to Parquet",
    )
    spark_parser.add_argument(
        "--rows", type=int, default=10, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="oddspend", description="Find unusual purchases with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.add_argument("job", nargs="?", choices=job_names, metavar="JOB")

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run a job on a data folder"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument("--set", help="an option of the job", **key_value_kwargs)
    run_parser.add_argument(
        "--save", metavar="TABLE", help="save the job's result in this table"
    )

    show_parser = subparsers.add_parser(
        "show", parents=[spark_parser], help="print a table's first rows and its size"
    )
    show_parser.add_argument("table", metavar="TABLE")
    return parser
