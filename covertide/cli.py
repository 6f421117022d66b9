"""Run the reports, the load, the streams and the queries from the command line."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertide import plans, schemas
from covertide.functions.measures import SeverityLimits
from covertide.plans.load import job
from covertide.plans.load.enrichment import Enricher
from covertide.plans.reports.suite import (
    REPORTS,
    ReportFailed,
    ReportSettings,
    run_reports,
)
from covertide.plans.upkeep.backfill import backfill
from covertide.session import build_session
from covertide.sources.companies import Companies
from covertide.sources.csv_files import RawFiles
from covertide.sources.providers import CallableProvider, Provider, RecordedProvider
from covertide.sources.tables import Tables
from covertide.storage.batches import DEFAULT_BUCKETS, BatchStore, UnreadableState
from covertide.streaming import costs, coverage, feeds, load, roster
from covertide.streaming.runner import read_source_stream, read_sender_files

# Each streaming job's inputs are injected by parameter name.
STREAMS = {
    "load": load.start_load,
    "sender_files": feeds.start_sender_load,
    "clean_claims": load.start_clean_claims,
    "error_counts": load.start_error_counts,
    "daily_costs": costs.start_daily_costs,
    "spike_alerts": costs.start_spike_alerts,
    "coverage_gaps": coverage.start_coverage_gaps,
    "coverage_check": coverage.start_coverage_check,
    "roster_status": roster.start_roster_status,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions under `covertide.plans` that take `(spark, data_dir)`, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.run(spark or build_session(options.master), options)
    except (ReportFailed, UnreadableState, job.UnreadableLookup) as error:
        print(error, error.__cause__ or "", sep="\n", file=sys.stderr)
        return 1
    return 0


def _reports(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.companies.endswith(".json"):
        companies = Companies.from_json(spark, options.companies)
    else:
        companies = Tables(spark, options.companies).companies
    settings = ReportSettings(
        options.grace_days,
        options.window_days,
        options.spike_limit,
        SeverityLimits(*options.severity_limits),
    )
    files = _get_raw_files(options, schemas.SOURCES)
    for name in run_reports(
        spark, files, companies, options.output, options.only, settings
    ):
        print(f"Wrote {options.output}/{name}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    files = _get_raw_files(options, options.sources)
    provider = _build_provider(spark, options)
    inputs = (options.lookup, options.template, provider)
    batch = job.run_load(
        spark, files, options.output, *inputs, time_formats=options.time_formats
    )
    summaries = job.run_summaries(BatchStore(spark, options.output))
    summaries.filter(F.col("run_no") == batch.number).show(truncate=False)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    lookup, _ = job.load_lookup(spark, options.lookup)
    enricher = job.load_enricher(
        spark, options.template, _build_provider(spark, options)
    )
    for source, raw_df in (
        _get_raw_files(options, options.sources).read_for_load(spark).items()
    ):
        store = BatchStore(spark, options.output)
        backfilled_df = backfill(
            store, source, raw_df, lookup, enricher, options.time_formats
        )
        print(f"Recovered {backfilled_df.count()} rows of {source}")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    def read_stream(source: str) -> DataFrame:
        path = f"{options.landing}/{source}"
        return read_source_stream(
            spark, source, path, options.format, options.files_per_batch
        )

    tables = Tables(spark, options.tables)
    start_stream = STREAMS[options.job]
    factories = {
        "store": lambda: BatchStore(spark, options.output, options.buckets),
        "time_formats": lambda: options.time_formats,
        "every": lambda: options.every,
        "employees": lambda: read_stream("employees"),
        "plans": lambda: read_stream("plans"),
        "claims": lambda: read_stream("claims"),
        "sources": lambda: {source: read_stream(source) for source in options.sources},
        "sender_files": lambda: read_sender_files(
            spark, options.landing, options.sources, options.files_per_batch
        ),
        "names": lambda: tables.company_names,
        "companies": lambda: tables.companies,
        "lookup": lambda: tables.lookup,
        "enricher": lambda: Enricher(tables.provider),
    }
    params = inspect.signature(start_stream).parameters
    start_stream(
        **{name: factory() for name, factory in factories.items() if name in params}
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = find_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        query = partial(query, output=options.store)
    _write_or_show(query(spark, options.tables), options)


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot = BatchStore(spark, options.store).latest()
    if options.table in snapshot.tables:
        _write_or_show(snapshot.read(snapshot.tables[options.table]), options)
    else:
        raise SystemExit(
            f"The committed tables are: {', '.join(snapshot.tables) or 'none'}"
        )


def _marks(spark: SparkSession, options: argparse.Namespace) -> None:
    store = BatchStore(spark, options.store)
    if options.set:
        job.save_marks(
            store, {source: datetime.fromisoformat(ts) for source, ts in options.set}
        )
    for source, high_water_mark in job.saved_marks(store.latest()).items():
        print(source, high_water_mark.isoformat())


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _get_raw_files(options: argparse.Namespace, sources: Sequence[str]) -> RawFiles:
    return RawFiles.in_folder(
        options.input, sources, missing_values=options.missing_values
    )


def _build_provider(
    spark: SparkSession, options: argparse.Namespace
) -> Provider | None:
    if options.provider:
        return CallableProvider(pkgutil.resolve_name(options.provider))
    return (
        RecordedProvider(spark.read.parquet(options.responses))
        if options.responses
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covertide", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, *parents
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    io_parser = argparse.ArgumentParser(add_help=False)
    add = io_parser.add_argument
    add("--input", required=True, help="folder with <source>_raw.csv files or folders")
    add("--output", required=True)
    add(
        "--missing-values", nargs="+", default=(), help="field contents to read as null"
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    add = source_parser.add_argument
    add("--sources", nargs="+", choices=schemas.SOURCES, default=schemas.SOURCES)
    add(
        "--time-formats",
        nargs="+",
        default=(),
        help="more patterns, like 'yyyy-MM-dd HH:mm'",
    )

    cleaning_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    add = cleaning_parser.add_argument
    add("--lookup", help="JSON files that map email domains to EINs")
    add("--template", help="JSON file whose sample_response names the company facts")
    add = cleaning_parser.add_mutually_exclusive_group().add_argument
    add(
        "--provider",
        metavar="MODULE:FUNCTION",
        help="function from a domain to its facts",
    )
    add("--responses", help="Parquet table of recorded provider responses")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )

    defaults = ReportSettings()
    add = add_command(
        "reports", _reports, "write the gap, spike and roster reports", io_parser
    )
    add(
        "--companies",
        required=True,
        help="JSON file of company lists, or folder of their tables",
    )
    add("--only", nargs="+", choices=REPORTS, default=tuple(REPORTS))
    add("--grace-days", type=int, default=defaults.grace_days)
    add("--window-days", type=int, default=defaults.window_days)
    add("--spike-limit", type=float, default=defaults.spike_limit)
    add("--severity-limits", type=float, nargs=3, default=defaults.severity_limits)

    add_command(
        "load",
        _load,
        "clean and commit the rows that are new",
        io_parser,
        cleaning_parser,
    )
    add_command(
        "backfill",
        _backfill,
        "recover rows that the load skipped",
        io_parser,
        cleaning_parser,
    )

    add = add_command(
        "stream", _stream, "keep tables current from arriving files", source_parser
    )
    add("job", choices=STREAMS)
    add("--landing", required=True, help="folder with one subfolder per source")
    add(
        "--tables",
        required=True,
        help="folder with the company, lookup and provider tables",
    )
    add("--output", required=True)
    add("--format", choices=("parquet", "csv"), default="parquet")
    add("--files-per-batch", type=int)
    add(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="per stored table; fixed at first run",
    )
    add("--every", help="keep running at this interval, such as '1 minute'")

    add = add_command(
        "query", _query, "run one query over a folder of Parquet tables", output_parser
    )
    add("name", choices=sorted(find_queries()), metavar="NAME")
    add("--tables", required=True)
    add(
        "--store",
        help="new folder for the query's logs and stored tables, instead of scratch",
    )

    add = add_command(
        "read", _read, "get a committed table of a load or stream", output_parser
    )
    add("table")
    add("--store", required=True, help="the output folder of that job")

    add = add_command("marks", _marks, "show or set the load's high-water marks")
    add("--store", required=True, help="the output folder of the load")
    add(
        "--set",
        nargs=2,
        action="append",
        metavar=("SOURCE", "TIME"),
        help="ISO time, UTC if bare",
    )

    add_command("list", None, "name and describe the queries")
    return parser
