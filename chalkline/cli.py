"""School assessment analytics on Apache Spark.

The exit status is 1 if data quality checks aborted or failed the run, and 2 if the arguments or input were invalid.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from chalkline import rules
from chalkline.catalog import discover_queries
from chalkline.dashboard.datasets import apply_filters
from chalkline.plans import build, export, incremental
from chalkline.plans.hardened import build_hardened
from chalkline.quality.checks import ChecksFailedError
from chalkline.quality.suites import evaluate_gate, evaluate_without_build
from chalkline.session import build_session
from chalkline.sources.csv_files import load_extracts
from chalkline.sources.schemas import EXTRACTS
from chalkline.sources.store import Store
from chalkline.sources.tables import (
    ParquetSources,
    publish_view,
    read_parquet_stream,
    read_table,
    row_counts,
)
from chalkline.streaming import alerts, corrections, fact, monitor, proficiency, roster
from chalkline.uploads.loading import load_uploads
from chalkline.uploads.parsing import build_alias_map
from chalkline.warehouse.models import Warehouse

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_row_counts(store: Store) -> None:
    if store.tables:
        _show(row_counts({name: store.read(name) for name in store.tables}))


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    if options.format == "parquet":
        sources = ParquetSources(spark, options.source)
    else:
        sources = load_extracts(
            spark, options.source, line_breaks_in_values=not options.stray_quotes
        )
    cutoffs = rules.GrowthCutoffs(*options.growth_cuts)
    points = rules.PriorityPoints(*options.priority_points)
    period = rules.GrowthPeriod(options.baseline, options.latest)
    return Warehouse(
        sources, options.school_year, cutoffs, points, options.half_even, period
    )


def _run_build(spark: SparkSession, options: Options) -> int:
    """Build the staging views, the star schema and the reports from the five extracts."""
    # Fingerprint the sources before reading them so that changes made during the run are detected on resume.
    paths = [f"{options.source}/{name}.{options.format}" for name in EXTRACTS]
    fingerprint = build.fingerprint(spark, paths) if options.mode == "resume" else None
    warehouse = _create_warehouse(spark, options)
    store = Store(spark, options.target)
    match options.mode:
        case "full":
            _show(build.build_all(warehouse, store))
        case "gated":
            outcome = build.build_gated(warehouse, store, options.allowed_pct)
            _show(outcome.to_frame(spark))
            if outcome.failed:
                print(
                    "Checks failed on " + ", ".join(sorted(outcome.failed)),
                    file=sys.stderr,
                )
                return 1
        case "resume":
            build.build_resumable(warehouse, store, fingerprint)
            _show(build.summarize_completed_tables(store))
        case "hardened":
            build_hardened(warehouse, store)
            _show_row_counts(store)
        case "dashboard":
            print(build.build_with_dashboard(warehouse, store))
    return 0


def _run_export(spark: SparkSession, options: Options) -> int:
    """Validate the five extracts, then write the tables as CSV and the dashboard document as JSON."""
    warehouse = _create_warehouse(spark, options)
    outcome = export.run_export(warehouse, options.target, options.publish_anyway)
    _show(outcome.to_frame(spark))
    _show(export.summarize_export(warehouse, options.target, outcome))
    return export.exit_status(outcome)


def _run_check(spark: SparkSession, options: Options) -> int:
    """Run the data quality checks on the five extracts without publishing anything."""
    warehouse = _create_warehouse(spark, options)
    outcome = (
        evaluate_gate(warehouse) if options.gate else evaluate_without_build(warehouse)
    )
    _show(outcome.to_frame(spark))
    return export.exit_status(outcome)


def _run_load(spark: SparkSession, options: Options) -> int:
    """Incrementally load a directory of raw Parquet tables into the published target tables."""
    store = Store(spark, options.target)
    read_source = partial(read_table, spark, options.source)
    match options.job:
        case "fact":
            incremental.load_fact(
                store,
                read_source("assessment_results"),
                read_source("students"),
                read_source("benchmark_windows"),
            )
        case "corrections":
            incremental.load_originals(store, read_source("assessment_results"))
            incremental.apply_corrections(store, read_source("result_corrections"))
        case "history":
            if incremental.HISTORY_TABLE not in store:
                incremental.backfill_history(store, read_source("assessment_history"))
            incremental.backfill_history(store, read_source("assessment_results"))
        case "trends":
            incremental.refresh_trends(
                store, ParquetSources(spark, options.source), options.school_year
            )
        case "uploads":
            load_uploads(
                store,
                read_source("extract_files"),
                build_alias_map(read_source("column_aliases")),
            )
    _show_row_counts(store)
    return 0


def _run_stream(spark: SparkSession, options: Options) -> int:
    """Update a table by streaming the Parquet files that arrive in INBOX/<raw table name>."""
    store = Store(spark, options.target)
    read_source = partial(read_table, spark, options.source)

    def read_stream(name: str = "assessment_results") -> DataFrame:
        return read_parquet_stream(spark, f"{options.inbox}/{name}", name)

    match options.job:
        case "fact":
            start = partial(
                fact.ingest_results,
                read_stream(),
                read_source("students"),
                read_source("benchmark_windows"),
            )
        case "proficiency":
            start = partial(proficiency.track_proficiency, read_stream())
        case "monitor":
            start = partial(
                monitor.monitor_feed, read_stream(), read_source("students")
            )
        case "alerts":
            start = partial(
                alerts.raise_risk_alerts, read_stream(), school_year=options.school_year
            )
        case "roster":
            start = partial(roster.maintain_roster, read_stream("enrollment_changes"))
        case _:
            start = partial(
                corrections.match_corrections,
                read_stream("result_corrections"),
                read_stream(),
            )
    start(store, every=options.every).awaitTermination()
    _show_row_counts(store)
    return 0


def _run_query(spark: SparkSession, options: Options) -> int:
    """Run a built-in query on a directory of raw Parquet tables."""
    query = discover_queries()[options.name]
    filters = {"district_name": options.district, "subject_id": options.subject}
    candidate_kwargs = {
        "school_year": options.school_year,
        "target": options.target,
        **filters,
    }
    query_kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    # Ranking queries accept the filters as arguments so they can filter before ranking.
    post_filters = {
        name: value for name, value in filters.items() if name not in query_kwargs
    }
    result_df = apply_filters(
        query(spark, options.source, **query_kwargs), **post_filters
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)
    return 0


def _run_inspect(spark: SparkSession, options: Options) -> int:
    """Show row counts for the published tables, query them, or list their superseded data directories."""
    store = Store(spark, options.target)
    if not store.tables:
        raise ValueError(f"Nothing has been published in {options.target}")
    if options.superseded:
        print(*store.superseded_folders(), sep="\n")
    elif options.sql:
        for name in store.tables:
            publish_view(store.read(name), name)
        _show(spark.sql(options.sql))
    else:
        _show_row_counts(store)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chalkline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], int], **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    year_parser = argparse.ArgumentParser(add_help=False)
    year_parser.add_argument(
        "--school-year", default=rules.SCHOOL_YEAR, help="default: %(default)s"
    )
    extracts_parser = argparse.ArgumentParser(add_help=False, parents=[year_parser])
    extracts_parser.add_argument(
        "source",
        help="folder with students.csv, schools.csv and so on, as files or folders",
    )
    extracts_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    extracts_parser.add_argument(
        "--half-even",
        action="store_true",
        help="take halves to the even digit, as pandas does",
    )
    extracts_parser.add_argument(
        "--stray-quotes",
        action="store_true",
        help="allow quotes in unquoted CSV values, but no line breaks in values",
    )
    extracts_parser.add_argument(
        "--baseline",
        default=rules.FALL,
        help="window that growth starts from; default: %(default)s",
    )
    extracts_parser.add_argument(
        "--latest",
        default=rules.SPRING,
        help="window to report on; default: %(default)s",
    )
    for flag, value_type, defaults in [
        ("--growth-cuts", float, rules.GrowthCutoffs()),
        ("--priority-points", int, rules.PriorityPoints()),
    ]:
        metavars = tuple(map(str.upper, asdict(defaults)))
        extracts_parser.add_argument(
            flag,
            nargs=3,
            type=value_type,
            default=astuple(defaults),
            metavar=metavars,
            help="default: %(default)s",
        )

    build_parser = add_command("build", _run_build, parents=[extracts_parser])
    build_parser.add_argument("target")
    build_parser.add_argument(
        "--mode",
        choices=["full", "gated", "resume", "hardened", "dashboard"],
        default="full",
    )
    build_parser.add_argument(
        "--allowed-pct",
        type=float,
        default=0,
        help="violations that a gated build tolerates",
    )

    export_parser = add_command("export", _run_export, parents=[extracts_parser])
    export_parser.add_argument("target")
    export_parser.add_argument(
        "--publish-anyway",
        action="store_true",
        help="write the files even if checks fail",
    )

    check_parser = add_command("check", _run_check, parents=[extracts_parser])
    check_parser.add_argument(
        "--gate",
        action="store_true",
        help="only the strict checks that guard an export",
    )

    load_parser = add_command("load", _run_load, parents=[year_parser])
    load_parser.add_argument(
        "job", choices=["fact", "corrections", "history", "trends", "uploads"]
    )
    load_parser.add_argument("source")
    load_parser.add_argument("target")

    stream_parser = add_command("stream", _run_stream, parents=[year_parser])
    stream_parser.add_argument(
        "job",
        choices=["fact", "proficiency", "monitor", "alerts", "roster", "corrections"],
    )
    stream_parser.add_argument(
        "source", help="folder of raw Parquet tables, for the roster and the lookups"
    )
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("target")
    stream_parser.add_argument(
        "--every",
        help="such as '1 minute'; by default stop when the inbox is worked off",
    )

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query_parser = add_command(
        "query",
        _run_query,
        parents=[year_parser],
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("source")
    query_parser.add_argument(
        "--target", help="where a query that publishes tables or models puts them"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default show its first rows",
    )
    query_parser.add_argument(
        "--district", help="keep the rows with this district_name"
    )
    query_parser.add_argument("--subject", help="keep the rows with this subject_id")

    inspect_parser = add_command("inspect", _run_inspect)
    inspect_parser.add_argument("target")
    inspect_parser.add_argument(
        "--sql", help="a Spark SQL statement over the published tables"
    )
    inspect_parser.add_argument(
        "--superseded",
        action="store_true",
        help="list folders that can be cleared away",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("chalkline").setLevel(logging.INFO)
    try:
        return options.run(SparkSession.getActiveSession() or build_session(), options)
    except ChecksFailedError as exc:
        print(exc, file=sys.stderr)
        return 1
    except (AnalysisException, SparkRuntimeException, ValueError) as error:
        print(f"chalkline: error: {error}", file=sys.stderr)
        return 2
