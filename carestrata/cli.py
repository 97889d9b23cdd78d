"""Command-line interface: ``python -m carestrata COMMAND``. Commands exit with status 1 when a check fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carestrata.catalog import DEFAULT_LABEL
from carestrata.gold.vocabulary import DEFAULT_AS_OF, MEASURE_NAMES
from carestrata.jobs import JOBS
from carestrata.landing.copy import copy_batch, plan_folder_batches
from carestrata.landing.drift import find_folder_drift
from carestrata.landing.plan import (
    BATCHES,
    SAMPLE_SIZE,
    batch_progress,
    with_landing_state,
)
from carestrata.plans import count_check
from carestrata.plans.backfill import backfill
from carestrata.plans.medallion import Run, Warehouse
from carestrata.plans.recovery import KEPT, recover
from carestrata.plans.status import run_history, source_gate_history
from carestrata.profiling.document import profile_bundles
from carestrata.profiling.files import SystematicSizeSample
from carestrata.profiling.source import profile_source, section_rows
from carestrata.quality.rules import results_table
from carestrata.reports.export import export_model, relationship_health
from carestrata.reports.measures import MEASURES, chart
from carestrata.reports.pages import REPORTS, get_sorted_report
from carestrata.session import checkpoint, start_session
from carestrata.sources.feed import Feed
from carestrata.sources.folders import list_folder, read_folder
from carestrata.sources.store import TableStore
from carestrata.streaming.jobs import STREAMS
from carestrata.streaming.runner import start_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], bool | None]

_OPTIONS = {
    "--source": {"required": True, "help": "folder of source bundle files"},
    "--landing": {
        "required": True,
        "help": "folder that files are copied to and loaded from",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the bronze, silver and gold tables",
    },
    "--data": {"required": True, "help": "folder of feed tables"},
    "--output": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": DEFAULT_AS_OF,
        "help": "day on which ages are taken",
    },
    "--label": {"default": DEFAULT_LABEL, "help": "what table comments call the data"},
}


def _copy(spark: SparkSession, args: Arguments) -> None:
    """Copy one planned batch of source files into the landing folder."""
    plan = plan_folder_batches(spark, args.source)
    report = copy_batch(plan, args.batch, args.source, args.landing, args.plan_only)
    print(
        f"{report.copied} {'to copy' if args.plan_only else 'copied'}, {report.skipped} already there"
    )
    landed_files = list_folder(spark, args.landing, missing_ok=True).files
    _show_rows(
        batch_progress(with_landing_state(plan, landed_files)).orderBy("batch"), args
    )


def _announce(spark: SparkSession, args: Arguments) -> None:
    """Record a delivery's source control totals, so that updates are published only when the loaded data matches."""
    Warehouse(spark, args.warehouse).announce(
        read_folder(spark, args.source), args.delivery
    )


def _update(spark: SparkSession, args: Arguments) -> bool:
    """Load new files, rebuild the affected tables, and publish if all blocking rules pass."""
    warehouse = Warehouse(spark, args.warehouse, args.label)
    if args.full_refresh:
        run = warehouse.full_refresh(args.landing, args.as_of)
    else:
        warehouse.bronze.load(args.landing)
        run = warehouse.build(args.as_of, from_start=args.rebuild)
    _show_rows(run.summary(), args)
    _show_rows(results_table(spark, run.rule_results), args)
    return _report_outcome(run)


def _backfill(spark: SparkSession, args: Arguments) -> bool:
    """Copy, load and validate batches in order until the source is fully ingested."""
    warehouse = Warehouse(spark, args.warehouse, args.label)
    _show_rows(
        backfill(warehouse, args.source, args.landing, args.as_of, args.through), args
    )
    return warehouse.store.latest().is_published


def _recover(spark: SparkSession, args: Arguments) -> bool:
    """Exclude files that block publication or have been superseded, and rebuild from the remaining files."""
    recovery = recover(Warehouse(spark, args.warehouse, args.label), args.as_of)
    _show_rows(recovery.outcomes.filter(f"outcome <> '{KEPT}'"), args)
    return _report_outcome(recovery.run)


def _issues(spark: SparkSession, args: Arguments) -> None:
    """List open issues from the latest update, published or not, newest first."""
    _show_rows(
        Warehouse(spark, args.warehouse)
        .issues()
        .sort("found_at", "file_name", ascending=[False, True]),
        args,
    )


def _history(spark: SparkSession, args: Arguments) -> None:
    """Show the run history and the published state after each run."""
    get_history = source_gate_history if args.source_gates else run_history
    _show_rows(get_history(Warehouse(spark, args.warehouse)), args)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List folders referenced only by older table versions. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _drift(spark: SparkSession, args: Arguments) -> bool:
    """List files that differ between the landing folder and the bronze table."""
    bronze_df = Warehouse(spark, args.warehouse).bronze.store.published()[
        "bronze_bundles"
    ]
    drift = checkpoint(find_folder_drift(bronze_df, read_folder(spark, args.landing)))
    _show_rows(drift, args)
    return drift.filter("drift <> 'new'").isEmpty()


def _check_counts(spark: SparkSession, args: Arguments) -> bool:
    """Reconcile loaded record counts by type against an independent count of the source."""
    expected_counts = count_check.save_expected_counts(
        read_folder(spark, args.source), args.output
    )
    results = count_check.compare_counts(
        expected_counts, Warehouse(spark, args.warehouse).store.latest(), args.table
    )
    _show_rows(results, args)
    return results.filter("verdict <> 'MATCH'").isEmpty()


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Profile a folder of bundles and write the results as one JSON document."""
    if args.overview:
        profile = profile_source(spark, args.source, args.output)
        _show_rows(section_rows(profile), args)
        print(profile.facts["document"])
    else:
        print(profile_bundles(read_folder(spark, args.source), args.output))


def _sample(spark: SparkSession, args: Arguments) -> None:
    """Write a systematic sample of files by size to a folder, and compare it with the full source."""
    sample = SystematicSizeSample(read_folder(spark, args.source), args.size)
    sample.write_to(args.output)
    _show_rows(sample.compare_with_source(), args)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a dashboard query over the published tables."""
    parameters = _validate_options(
        REPORTS[args.name], year=args.year, measure=args.measure
    )
    _show_rows(
        get_sorted_report(
            args.name, Warehouse(spark, args.warehouse).published(), **parameters
        ),
        args,
    )


def _chart(spark: SparkSession, args: Arguments) -> None:
    """Aggregate dashboard measures by the specified columns."""
    include, exclude = (
        {column: values for column, *values in filters}
        for filters in (args.only, args.without)
    )
    tables = Warehouse(spark, args.warehouse).published()
    _show_rows(
        chart(tables, args.measures, args.by, include, exclude, args.top).sort(
            args.measures[0], ascending=False
        ),
        args,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query over the published tables, with :name parameters."""
    Warehouse(spark, args.warehouse).create_views()
    _show_rows(spark.sql(args.query, args=dict(args.parameter)), args)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the published gold tables as the dashboard's star schema."""
    model = export_model(
        Warehouse(spark, args.warehouse).published(), TableStore(spark, args.output)
    )
    _show_rows(relationship_health(model), args)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update tables from a feed, either processing the available data once or running continuously."""
    read_source, process_batch = STREAMS[args.name]
    start_stream(
        read_source(Feed(spark, args.data)),
        TableStore(spark, args.output),
        process_batch,
        args.every,
    ).awaitTermination()


def _job(spark: SparkSession, args: Arguments) -> None:
    """Run a single job directly on a folder of feed tables."""
    job = JOBS[args.name]
    options = _validate_options(
        job, output=args.output, as_of=args.as_of, year=args.year, measure=args.measure
    )
    _show_rows(job(spark, args.data, **options), args)


def _report_outcome(run: Run) -> bool:
    print(
        "Published."
        if run.published
        else f"Not published: {', '.join(run.failed_rules)}"
    )
    return run.published


def _validate_options(
    function: Callable[..., DataFrame], **options: object
) -> dict[str, object]:
    """Return the options that are not None, exiting if any of them is not a parameter of `function`."""
    provided = {name: value for name, value in options.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(
            f"{function.__name__} does not take: {', '.join(sorted(unsupported))}"
        )
    return provided


def _show_rows(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=False)


def _format_descriptions(functions: Mapping[str, Callable[..., DataFrame]]) -> str:
    return "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carestrata", description="Health-record bundles on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit was given"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of each result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *shared_options: str, epilog: str | None = None
    ) -> Callable[..., object]:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(run=handler)
        for flag in shared_options:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser.add_argument

    add_argument = add_command("copy", _copy, "--source", "--landing")
    add_argument("--batch", type=int, choices=BATCHES, required=True)
    add_argument("--plan-only", action="store_true", help="copy nothing")

    add_argument = add_command(
        "update", _update, "--landing", "--warehouse", "--as-of", "--label"
    )
    add_argument(
        "--full-refresh",
        action="store_true",
        help="forget what was loaded and read the whole folder again",
    )
    add_argument(
        "--rebuild",
        action="store_true",
        help="derive all tables from bronze again, after changing a definition",
    )

    add_argument = add_command(
        "backfill",
        _backfill,
        "--source",
        "--landing",
        "--warehouse",
        "--as-of",
        "--label",
    )
    add_argument(
        "--through",
        type=int,
        choices=BATCHES,
        default=BATCHES[-1],
        help="last batch to do in this run",
    )

    add_argument = add_command("announce", _announce, "--source", "--warehouse")
    add_argument(
        "--delivery",
        type=int,
        required=True,
        help="number of the delivery that the source folder holds",
    )

    add_argument = add_command("history", _history, "--warehouse")
    add_argument(
        "--source-gates",
        action="store_true",
        help="show each run against what was announced instead",
    )

    add_command("issues", _issues, "--warehouse")
    add_command("recover", _recover, "--warehouse", "--as-of", "--label")
    add_command("unused", _unused, "--warehouse")
    add_command("drift", _drift, "--landing", "--warehouse")

    add_argument = add_command(
        "check-counts", _check_counts, "--source", "--warehouse", "--output"
    )
    add_argument("--table", default="silver_entries", help="loaded table to count")

    add_argument = add_command("profile", _profile, "--source", "--output")
    add_argument(
        "--overview",
        action="store_true",
        help="only a summary and five quick sections, resumable after a stop",
    )

    add_argument = add_command("sample", _sample, "--source", "--output")
    add_argument("--size", type=int, default=SAMPLE_SIZE)

    add_argument = add_command(
        "report", _report, "--warehouse", epilog=_format_descriptions(REPORTS)
    )
    add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    add_argument("--year", type=int)
    add_argument("--measure", choices=MEASURE_NAMES.values())

    add_argument = add_command("chart", _chart, "--warehouse")
    add_argument(
        "measures",
        nargs="+",
        choices=MEASURES,
        metavar="MEASURE",
        help=", ".join(MEASURES),
    )
    add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    add_argument(
        "--only", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    add_argument(
        "--without", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    add_argument(
        "--top", type=int, help="keep this many leading values of the first --by column"
    )

    add_argument = add_command("sql", _sql, "--warehouse")
    add_argument("query")
    add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command("export", _export, "--warehouse", "--output")

    add_argument = add_command("stream", _stream, "--data", "--output")
    add_argument("name", choices=STREAMS)
    add_argument(
        "--every",
        help='keep running, looking for new rows this often, such as "1 minute"',
    )

    add_argument = add_command("job", _job, "--data", epilog=_format_descriptions(JOBS))
    add_argument("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    add_argument(
        "--output", help="folder to write to; by default a new one in the shared folder"
    )
    add_argument("--as-of", type=date.fromisoformat)
    add_argument("--year", type=int)
    add_argument("--measure", choices=MEASURE_NAMES.values())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carestrata").setLevel(logging.INFO)
    return 1 if args.run(start_session(args.master), args) is False else 0
