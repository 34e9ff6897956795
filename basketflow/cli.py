"""Retail demand analytics on Spark. Each command runs one job to completion, so it works with any scheduler."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basketflow.errors import BasketflowError, EmptyTableError
from basketflow.forecasting.shared_model import SHARED_BOOSTING
from basketflow.operators import anomalies
from basketflow.operators.checks import GateThresholds
from basketflow.operators.series import HOLDOUT_DAYS
from basketflow.plans import monitor, saved_queries, snapshot, warehouse
from basketflow.plans.lakehouse import (
    dashboard,
    forecast,
    gold,
    incremental,
    parity,
    stages,
)
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.session import get_spark_session
from basketflow.sources import landing
from basketflow.sources.files import Location
from basketflow.sources.inputs import Warehouse, open_tables
from basketflow.sources.tables import TABLE_FORMATS, TableStore, count_rows
from basketflow.streaming import feeds, jobs

ALL_STAGES = "all"

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def _create_lakehouse(spark: SparkSession, args: Arguments) -> Lakehouse:
    if not args.managed and args.table_format not in TABLE_FORMATS:
        raise BasketflowError(
            f"Tables in the format {args.table_format} need --managed."
        )
    return Lakehouse(
        spark,
        args.root,
        args.catalog,
        args.schema_prefix,
        args.table_format,
        args.run_id,
        managed=args.managed,
    )


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse | None:
    return (
        Warehouse(open_tables(spark, args.warehouse).read) if args.warehouse else None
    )


def _get_selected_stages(all_stages: Sequence[str], args: Arguments) -> Sequence[str]:
    if args.from_stage:
        return all_stages[all_stages.index(args.from_stage) :]
    return all_stages if args.stage == ALL_STAGES else [args.stage]


def run_lakehouse(spark: SparkSession, args: Arguments) -> None:
    """Run the lakehouse pipeline on landed CSV files: bronze, silver, quality gate, gold, forecasts and anomalies."""
    thresholds = GateThresholds(
        args.min_orders,
        args.max_quarantine_pct,
        args.expected_departments,
        args.expected_aisles,
    )
    selected_stages = _get_selected_stages(stages.STAGES, args)
    params = replace(SHARED_BOOSTING, trees=args.trees, bins=args.bins)
    stages.run_stages(
        _create_lakehouse(spark, args),
        selected_stages,
        args.landing,
        thresholds,
        args.holdout_days,
        params,
    )


def refresh_demand(spark: SparkSession, args: Arguments) -> None:
    """Merge the bronze rows loaded since the last refresh into the gold daily demand table."""
    lakehouse = _create_lakehouse(spark, args)
    raw_tables = lakehouse.raw_tables()
    last_load_time = raw_tables.last_load_time()
    if last_load_time is None:
        raise EmptyTableError(landing.ORDERS.table)
    incremental.refresh_daily_demand(lakehouse.gold, raw_tables, last_load_time)


def score_demand(spark: SparkSession, args: Arguments) -> None:
    """Score the gold daily demand table with the saved champion model and assign severities, without retraining."""
    lakehouse = _create_lakehouse(spark, args)
    forecast.score(
        lakehouse,
        lakehouse.gold.read(gold.DAILY_DEMAND.name),
        args.model_version,
        args.last_days,
    )


def check_parity(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the gold tables against the saved queries run on the silver tables, value by value."""
    mismatch_count = (
        parity.reconcile(_create_lakehouse(spark, args)).filter("NOT agrees").count()
    )
    print(f"{mismatch_count} values disagree; see the table {parity.PARITY.name}")


def export_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Export the dashboard datasets from the gold tables as JSON Lines."""
    print(
        dashboard.export(
            _create_lakehouse(spark, args).gold, Location(spark, args.target)
        ).path
    )


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming files into a lakehouse table, resuming from the last checkpoint."""

    def read_stream(table: str) -> DataFrame:
        return feeds.read_feed(
            spark,
            f"{args.feeds}/{table}",
            table,
            args.feed_format,
            args.files_per_batch,
        )

    jobs.await_all(
        jobs.start_job(
            args.job,
            _create_lakehouse(spark, args),
            read_stream,
            _open_warehouse(spark, args),
            args.interval,
        )
    )


def run_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load the star schema, build features, run model selection, then detect and explain anomalies."""
    selected_stages = [
        stage
        for stage in _get_selected_stages(warehouse.STAGES, args)
        if not (stage == "load" and args.warehouse)
    ]
    warehouse.run_stages(
        TableStore(spark, args.store),
        selected_stages,
        args.landing,
        _open_warehouse(spark, args),
    )


def run_monitor(spark: SparkSession, args: Arguments) -> None:
    """Compare actuals with forecasts and write an alert for each department whose latest day has HIGH severity."""
    alerts = monitor.run_monitor(
        open_tables(spark, args.input), TableStore(spark, args.store), args.table
    )
    print(f"{alerts.count()} alerts in the table {monitor.ALERTS.name}")


def show_status(spark: SparkSession, args: Arguments) -> None:
    """Print a one-line summary of a department's deviation from its forecast."""
    print(
        anomalies.describe_department(
            open_tables(spark, args.input).read(args.table), args.department
        )
    )


def publish_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Atomically publish the derived tables and saved query results, excluding order-level rows."""
    derived = open_tables(spark, args.input)
    star_schema = open_tables(spark, args.warehouse or args.input)
    print(
        snapshot.publish_snapshot(
            star_schema, args.target, derived, args.table, args.queries
        ).location.path
    )


def run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a read-only query, or all saved queries if none is given, and print the first rows."""
    source = open_tables(spark, args.input)
    if args.query:
        print(saved_queries.run_ad_hoc_query(source, args.query))
        return
    for summary in saved_queries.summarize_saved_queries(source, args.queries):
        print(f"{summary.query_name}: {summary.row_count} rows\n{summary.preview}\n")


def list_tables(spark: SparkSession, args: Arguments) -> None:
    """List the tables in a directory with their row counts and unused version directories."""
    source = open_tables(spark, args.input)
    for name, row_count in count_rows(
        {name: source.read(name) for name in source.names()}
    ).items():
        print(f"{name}: {row_count} rows")
        for path in (
            source.unused_folders(name) if isinstance(source, TableStore) else []
        ):
            print(f"  unused: {path}")


def _add_lakehouse_options(parser: Parser, may_be_managed: bool = True) -> None:
    parser.add_argument("--root", required=True, help="folder of the lakehouse")
    parser.add_argument(
        "--catalog",
        default=Lakehouse.catalog,
        help="catalog in which SQL users find the tables",
    )
    parser.add_argument(
        "--schema-prefix",
        default=Lakehouse.schema_prefix,
        help="put before bronze, silver and gold",
    )
    parser.add_argument(
        "--table-format",
        default=Lakehouse.table_format,
        help="parquet or orc; any if managed",
    )
    parser.add_argument(
        "--run-id",
        default=Lakehouse.run_id,
        help="stamped on loaded rows, rejects and results",
    )
    parser.set_defaults(managed=False)
    if may_be_managed:
        parser.add_argument(
            "--managed",
            action="store_true",
            help="keep the tables as the catalog's own",
        )


def _add_stage_options(parser: Parser, all_stages: Sequence[str]) -> None:
    parser.add_argument("--landing", help="folder of the six CSV sources")
    stage_group = parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage",
        default=ALL_STAGES,
        choices=[*all_stages, ALL_STAGES],
        help="run only this stage",
    )
    stage_group.add_argument(
        "--from-stage", choices=all_stages, help="restart here, from the stored tables"
    )


def _add_gate_options(parser: Parser) -> None:
    parser.add_argument(
        "--min-orders",
        type=int,
        default=GateThresholds.min_orders,
        help="fewer orders close the gate",
    )
    parser.add_argument(
        "--max-quarantine-pct",
        type=float,
        default=GateThresholds.max_quarantine_pct,
        help="more rejects close the gate",
    )
    parser.add_argument(
        "--expected-departments",
        type=int,
        default=GateThresholds.departments,
        help="else a warning",
    )
    parser.add_argument(
        "--expected-aisles",
        type=int,
        default=GateThresholds.aisles,
        help="else a warning",
    )


def _add_input_options(parser: Parser, with_evaluation: bool) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="a table store, a snapshot or a folder of NAME.parquet tables",
    )
    if with_evaluation:
        parser.add_argument(
            "--table",
            default=monitor.EVALUATION.name,
            help="its table of actuals and forecasts",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> Parser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = Parser(prog="basketflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="for Spark",
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("lakehouse", run_lakehouse)
    _add_lakehouse_options(command)
    _add_stage_options(command, stages.STAGES)
    _add_gate_options(command)
    command.add_argument(
        "--holdout-days",
        type=int,
        default=HOLDOUT_DAYS,
        help="last days kept out of training",
    )
    command.add_argument(
        "--trees",
        type=int,
        default=SHARED_BOOSTING.trees,
        help="boosted trees of the shared model",
    )
    command.add_argument(
        "--bins",
        type=int,
        default=SHARED_BOOSTING.bins,
        help="bins per feature in which they split",
    )

    _add_lakehouse_options(
        add_command("refresh-demand", refresh_demand), may_be_managed=False
    )
    _add_lakehouse_options(add_command("parity", check_parity))

    command = add_command("score", score_demand)
    _add_lakehouse_options(command)
    command.add_argument(
        "--model-version", type=int, help="use this version in place of the champion"
    )
    command.add_argument(
        "--last-days", type=int, help="score only so many of the last steady days"
    )

    command = add_command("dashboard", export_dashboard)
    _add_lakehouse_options(command)
    command.add_argument("--target", required=True, help="folder for the export")

    command = add_command("stream", run_stream)
    command.add_argument("job", choices=jobs.JOBS)
    _add_lakehouse_options(command, may_be_managed=False)
    command.add_argument(
        "--feeds",
        required=True,
        help="folder with one folder of arriving files per input table",
    )
    command.add_argument("--feed-format", default="parquet", choices=feeds.FEED_FORMATS)
    command.add_argument(
        "--files-per-batch", type=int, help="most files to take in one micro-batch"
    )
    command.add_argument(
        "--interval",
        help='such as "1 minute"; without it, the job ends once it has caught up',
    )
    command.add_argument("--warehouse", help="the star schema, for the demand job")

    command = add_command("warehouse", run_warehouse)
    command.add_argument("--store", required=True, help="folder for the tables")
    _add_stage_options(command, warehouse.STAGES)
    command.add_argument(
        "--warehouse", help="an existing star schema, to use in place of loading one"
    )

    command = add_command("monitor", run_monitor)
    _add_input_options(command, with_evaluation=True)
    command.add_argument(
        "--store", required=True, help="folder for the scan and the alerts"
    )

    command = add_command("status", show_status)
    command.add_argument("department")
    _add_input_options(command, with_evaluation=True)

    command = add_command("snapshot", publish_snapshot)
    _add_input_options(command, with_evaluation=True)
    command.add_argument("--target", required=True, help="folder for the snapshot")
    command.add_argument(
        "--warehouse", help="the star schema, if it is not part of the input"
    )
    command.add_argument(
        "--queries", help="folder of .sql files, in place of the built-in analyses"
    )

    command = add_command("sql", run_sql)
    command.add_argument("query", nargs="?")
    _add_input_options(command, with_evaluation=False)
    command.add_argument(
        "--queries", help="folder of .sql files, in place of the built-in analyses"
    )

    _add_input_options(add_command("tables", list_tables), with_evaluation=False)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, reusing ``spark`` if given. On ``BasketflowError``, print a one-line message and return 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketflow").setLevel(logging.INFO)
    try:
        args.run(
            spark or get_spark_session(f"basketflow {args.command}", dict(args.conf)),
            args,
        )
    except BasketflowError as error:
        print(f"basketflow {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
