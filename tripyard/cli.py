"""Command-line interface with one subcommand per job, for use from a shell, a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs import compaction, enrichment, lake_loads, warehouse_loads
from tripyard.jobs.backfill import Backfill
from tripyard.jobs.database_loads import ingest
from tripyard.jobs.quarantine import load_or_quarantine
from tripyard.jobs.reissues import merge_reissues
from tripyard.jobs.revenue_reports import StoredRevenueReport, write_service_revenue
from tripyard.jobs.staging import stage_csv, stage_trips
from tripyard.models import tips
from tripyard.models.drift import feature_drift, feature_statistics
from tripyard.models.linear import LinearModel
from tripyard.models.metrics import evaluate, evaluate_on_new_rows
from tripyard.models.scoring import explain, predict
from tripyard.models.store import ModelStore
from tripyard.models.tuning import trial_table
from tripyard.operators.conform import conform
from tripyard.operators.zones import zone_names
from tripyard.plans.listing import all_plans
from tripyard.services import SERVICES, Service
from tripyard.session import get_or_create_session
from tripyard.sources.csv_files import export_months, read_exported_months, read_lines
from tripyard.sources.database import Database
from tripyard.sources.deliveries import find_deliveries, read_lookup_table, read_trips
from tripyard.sources.external import define_csv_table, define_parquet_table
from tripyard.sources.lake import Lake
from tripyard.sources.warehouse import Layout, Table
from tripyard.streaming import trip_streams
from tripyard.streaming.arrivals import watch_csv, watch_parquet
from tripyard.streaming.sinks import StreamRun, await_queries
from tripyard.workspace import Workspace

Command = Callable[[SparkSession, Namespace], None]

# argparse keyword arguments for each option. Options without a default are required by the commands that use them.
_OPTIONS = {
    "source": {"help": "path or wildcard pattern of the input files"},
    "landing": {"help": "folder of CSV deliveries"},
    "patterns": {"nargs": "+", "help": "wildcard patterns of file names"},
    "lake": {"help": "address of the lake"},
    "output": {"help": "folder to create"},
    "table": {"help": "table name"},
    "text": {"help": "SQL query"},
    "set-aside": {"help": "table for the trips that come outside their month"},
    "database": {"help": "warehouse database for the tables"},
    "zones": {"help": "zone list, as Parquet or as CSV with a header"},
    "green": {"help": "path or pattern of the green trips"},
    "yellow": {"help": "path or pattern of the yellow trips"},
    "service": {"choices": SERVICES},
    "services": {"choices": SERVICES, "nargs": "+"},
    "years": {"type": int, "nargs": "+", "default": None, "help": "default: all"},
    "months": {"type": int, "nargs": "+", "default": None, "help": "default: all"},
    "files": {"type": int, "default": None, "help": "number of even files"},
    "rows-per-file": {
        "type": int,
        "default": None,
        "help": "the most rows that a file should hold",
    },
    "any-time-format": {
        "action": "store_true",
        "default": False,
        "help": "also read ISO and month-first times",
    },
    "no-header": {
        "action": "store_true",
        "default": False,
        "help": "the files have no header line",
    },
    "partition-by": {
        "default": None,
        "help": "time column whose day partitions the table",
    },
    "cluster-by": {
        "nargs": "+",
        "default": (),
        "help": "columns to sort each partition by",
    },
    "url": {"help": "JDBC URL"},
    "schema": {"default": "public", "help": "database schema"},
    "user": {"default": None},
    "password-file": {
        "type": Path,
        "default": None,
        "help": "file that holds the password",
    },
    "connections": {"type": int, "default": 8, "help": "most simultaneous connections"},
    "clean": {
        "action": "store_true",
        "default": False,
        "help": "drop trips without passengers",
    },
    "positions": {
        "action": "store_true",
        "default": False,
        "help": "add each row's file name and index",
    },
    "models": {"help": "folder of stored models"},
    "model": {"default": "tip_model", "help": "model name"},
    "explain": {
        "type": int,
        "default": 0,
        "metavar": "N",
        "help": "name each prediction's N strongest features",
    },
    "checkpoint": {"help": "folder for the stream's progress"},
    "interval": {
        "default": None,
        "help": "such as '1 minute'; default: take what has arrived and stop",
    },
    "plan": {"choices": all_plans(), "metavar": "NAME", "help": "one of: %(choices)s"},
    "data-dir": {"help": "folder of trip tables"},
    "save-to": {
        "default": None,
        "help": "folder to write the result to; default: show its first rows",
    },
}

_STREAM_OPTIONS = ("source", "service", "table", "checkpoint", "interval")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripyard").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    # Use the Hive metastore because Spark's default in-memory catalog does not persist tables between commands.
    uses_warehouse = ("table" in args and "url" not in args) or "database" in args
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if uses_warehouse else {}
    handler(get_or_create_session(f"tripyard {args.command}", spark_conf), args)


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_trips(spark, args.source, SERVICES[args.service].csv_schema)


def _prepare_training_split(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> DataFrame:
    """Materialize the features before splitting, since the source may be CSV and training reads them repeatedly."""
    features_df = workspace.materialize(tips.labelled_features(_trips(spark, args)))
    if features_df.isEmpty():
        raise SystemExit(
            f"{args.source} has no trip with a fare and a tip; the stored model stays as it is"
        )
    return tips.split_tips(features_df)


def _load_model(spark: SparkSession, args: Namespace) -> LinearModel:
    return ModelStore(spark, args.models).load(args.model)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(truncate=False)


def _read_source_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Service]:
    return watch_parquet(spark, args.source), SERVICES[args.service]


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval)


@_register_command("run", "plan", "data-dir", "save-to")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a directory of trip tables."""
    _write_or_show(all_plans()[args.plan](spark, args.data_dir), args)


@_register_command(
    "clean-csv", "landing", "lake", "services", "years", "months", "any-time-format"
)
def _clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish monthly CSV files to the lake, casting columns and dropping trips without passengers."""
    lake = Lake(spark, args.lake)
    lake_loads.clean_csv_months(
        args.landing, lake, args.services, args.years, args.months, args.any_time_format
    )


@_register_command("land-csv", "landing", "lake", "services", "years", "months")
def _land_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish raw monthly CSV files to the lake."""
    lake_loads.land_csv_months(
        args.landing, Lake(spark, args.lake), args.services, args.years, args.months
    )


@_register_command("copy-parquet", "source", "lake", "services", "years", "months")
def _copy_parquet(spark: SparkSession, args: Namespace) -> None:
    """Publish monthly Parquet files to the lake unchanged. The source may contain a {service} placeholder."""
    lake_loads.copy_parquet_months(
        args.source, Lake(spark, args.lake), args.services, args.years, args.months
    )


@_register_command("backfill", "source", "lake", "services")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Clean and load all pending months into the lake. The source may contain a {service} placeholder."""
    patterns = {name: args.source.replace("{service}", name) for name in args.services}
    source_dfs = [
        read_trips(spark, pattern, SERVICES[name].csv_schema)
        for name, pattern in patterns.items()
    ]
    Backfill(Lake(spark, args.lake)).run(source_dfs)


@_register_command("check-csv", "source", "service", "output")
def _check_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files with strict validation and quarantine malformed lines."""
    with Workspace(spark) as workspace:
        lines_df = read_lines(spark, find_deliveries(spark, args.source), workspace)
        load_result = load_or_quarantine(
            lines_df, SERVICES[args.service].csv_schema, args.output
        )
    load_result.quarantined.groupBy("reason").count().show()


@_register_command("stage", "source", "service", "output", "files", "rows-per-file")
def _stage(spark: SparkSession, args: Namespace) -> None:
    """Stage monthly Parquet data as evenly sized files with the declared schema."""
    stage_trips(
        _trips(spark, args),
        SERVICES[args.service],
        args.output,
        args.files,
        args.rows_per_file,
    )


@_register_command(
    "stage-csv",
    "source",
    "service",
    "output",
    "files",
    "rows-per-file",
    "any-time-format",
)
def _stage_csv(spark: SparkSession, args: Namespace) -> None:
    """Stage monthly CSV data as evenly sized files with the declared CSV schema."""
    service = SERVICES[args.service]
    stage_csv(
        spark,
        args.source,
        service,
        args.output,
        args.files,
        args.rows_per_file,
        args.any_time_format,
    )


@_register_command("export-csv", "source", "service", "output", "no-header")
def _export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export each month as CSV that round-trips without data loss."""
    schema = SERVICES[args.service].schema
    trips_df = _trips(spark, args)
    export_months(
        conform(trips_df, {**schema, **dict(trips_df.dtypes)}),
        schema,
        args.output,
        not args.no_header,
    )


@_register_command(
    "stage-export", "source", "service", "output", "files", "rows-per-file", "no-header"
)
def _stage_export(spark: SparkSession, args: Namespace) -> None:
    """Stage monthly CSV exports as evenly sized files with the declared schema."""
    service = SERVICES[args.service]
    trips_df = read_exported_months(
        spark, args.source, service.schema, not args.no_header
    )
    stage_trips(trips_df, service, args.output, args.files, args.rows_per_file)


@_register_command(
    "register-csv", "landing", "lake", "database", "services", "years", "months"
)
def _register_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish raw monthly CSV files to the lake and register an external table for each month."""
    lake = Lake(spark, args.lake)
    warehouse_loads.register_csv_months(
        args.landing, lake, args.database, args.services, args.years, args.months
    )


@_register_command("append-months", "lake", "table", "service", "years", "months")
def _append_months(spark: SparkSession, args: Namespace) -> None:
    """Append monthly lake datasets to a warehouse table, filling null passenger counts with 0."""
    lake = Lake(spark, args.lake)
    table = Table(spark, args.table)
    warehouse_loads.append_lake_months(
        lake, table, args.service, args.years, args.months
    )


@_register_command("append-files", "source", "service", "table")
def _append_files(spark: SparkSession, args: Namespace) -> None:
    """Append source files to a warehouse table, adding columns and widening types as needed."""
    Table(spark, args.table).append_widening(_trips(spark, args))


@_register_command("define-csv", "landing", "patterns", "service", "table")
def _define_csv(spark: SparkSession, args: Namespace) -> None:
    """Define an external table over CSV files."""
    define_csv_table(
        Table(spark, args.table),
        args.landing,
        args.patterns,
        SERVICES[args.service].csv_schema,
    )


@_register_command("define-parquet", "source", "table")
def _define_parquet(spark: SparkSession, args: Namespace) -> None:
    """Define an external table over Parquet files."""
    define_parquet_table(Table(spark, args.table), args.source)


@_register_command(
    "materialize", "source", "service", "table", "partition-by", "cluster-by"
)
def _materialize(spark: SparkSession, args: Namespace) -> None:
    """Create or replace a warehouse table, optionally partitioned by day and clustered."""
    if args.cluster_by and not args.partition_by:
        raise SystemExit("--cluster-by needs --partition-by")
    layout = (
        Layout(args.partition_by, cluster_by=tuple(args.cluster_by))
        if args.partition_by
        else None
    )
    Table(spark, args.table).replace(_trips(spark, args), layout)


@_register_command("sql", "table", "text", "save-to")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query. Use TABLE_between(first, last) to scan only the partitions in that date range."""
    Table(spark, args.table).define_range_function()
    _write_or_show(spark.sql(args.text), args)


@_register_command("compact", "table", "rows-per-file", "save-to")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a partitioned table."""
    _write_or_show(
        compaction.compact_table(
            Table(spark, args.table), args.rows_per_file or compaction.ROWS_PER_FILE
        ),
        args,
    )


@_register_command("merge-reissues", "source", "service", "table")
def _merge_reissues(spark: SparkSession, args: Namespace) -> None:
    """Replace re-delivered months in a partitioned table."""
    merge_reissues(Table(spark, args.table), _trips(spark, args))


@_register_command(
    "ingest",
    "source",
    "table",
    "url",
    "schema",
    "user",
    "password-file",
    "connections",
    "clean",
    "positions",
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a relational database table with data from CSV or Parquet files."""
    password = (
        args.password_file.read_text().rstrip("\n") if args.password_file else None
    )
    credentials = {
        key: value
        for key, value in (("user", args.user), ("password", password))
        if value
    }
    database = Database(spark, args.url, args.schema, credentials, args.connections)
    ingest(database, args.table, args.source, args.clean, args.positions)


@_register_command(
    "enrich-to-parquet",
    "source",
    "service",
    "zones",
    "output",
    "files",
    "rows-per-file",
)
def _enrich_to_parquet(spark: SparkSession, args: Namespace) -> None:
    """Write trips with pickup and dropoff zone names to evenly sized Parquet files."""
    file_sizing_args = args.files or enrichment.DEFAULT_FILES, args.rows_per_file
    enrichment.enrich_to_parquet(
        spark,
        args.source,
        args.zones,
        args.output,
        SERVICES[args.service],
        *file_sizing_args,
    )


@_register_command("enrich-to-table", "source", "service", "zones", "table")
def _enrich_to_table(spark: SparkSession, args: Namespace) -> None:
    """Save trips with dates and zone names as a new warehouse table."""
    enrichment.enrich_to_table(
        spark, args.source, args.zones, Table(spark, args.table), SERVICES[args.service]
    )


@_register_command("service-revenue", "green", "yellow", "output")
def _service_revenue(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly revenue report over both taxi services."""
    write_service_revenue(spark, args.green, args.yellow, args.output)


@_register_command("refresh-revenue", "source", "service", "table")
def _refresh_revenue(spark: SparkSession, args: Namespace) -> None:
    """Refresh a stored revenue report with new or re-delivered months, or build it if it does not exist."""
    report = StoredRevenueReport(Table(spark, args.table), SERVICES[args.service])
    update_report = report.refresh if report.table.exists() else report.build
    update_report(_trips(spark, args))


@_register_command("train-tips", "source", "service", "models", "model")
def _train_tips(spark: SparkSession, args: Namespace) -> None:
    """Train the tip model, save it under the given name and show its metrics."""
    store = ModelStore(spark, args.models)
    with Workspace(spark) as workspace:
        split_df = _prepare_training_split(spark, args, workspace)
        tips.train_tip_model(split_df, store, args.model)
        evaluate(split_df, store.load(args.model), workspace).show(vertical=True)


@_register_command("evaluate-tips", "source", "service", "models", "model")
def _evaluate_tips(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a stored model on labelled trips and show its metrics."""
    with Workspace(spark) as workspace:
        labelled_df = tips.labelled_features(_trips(spark, args))
        evaluate_on_new_rows(labelled_df, _load_model(spark, args), workspace).show(
            vertical=True
        )


@_register_command("describe-model", "models", "model")
def _describe_model(spark: SparkSession, args: Namespace) -> None:
    """Show statistics for a stored model's training features."""
    feature_statistics(spark, _load_model(spark, args)).show()


@_register_command("check-drift", "source", "service", "models", "model", "save-to")
def _check_drift(spark: SparkSession, args: Namespace) -> None:
    """Report each dataset's feature drift relative to a stored model's training data."""
    features_df = tips.tip_features(_trips(spark, args), "dataset")
    _write_or_show(
        feature_drift(features_df, _load_model(spark, args), "dataset"), args
    )


@_register_command("tune-tips", "source", "service", "models", "model")
def _tune_tips(spark: SparkSession, args: Namespace) -> None:
    """Tune the tip model's regularization, save the best model under the given name and show the trials."""
    with Workspace(spark) as workspace:
        split_df = _prepare_training_split(spark, args, workspace)
        trial_table(
            spark,
            tips.tune_tip_model(split_df, ModelStore(spark, args.models), args.model),
        ).show()


@_register_command(
    "predict-tips", "source", "service", "models", "model", "output", "explain"
)
def _predict_tips(spark: SparkSession, args: Namespace) -> None:
    """Write the predicted tip for each trip."""
    model = ModelStore(spark, args.models).load(args.model)
    features_df = tips.tip_features(_trips(spark, args), SERVICES[args.service].pickup)
    scored_df = (
        explain(features_df, model, args.explain)
        if args.explain
        else predict(features_df, model)
    )
    scored_df.write.parquet(args.output)


@_register_command("watch-csv", "landing", "lake", "service", "checkpoint", "interval")
def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean each incoming CSV file and load it into the lake exactly once."""
    trips_df = watch_csv(spark, args.landing, SERVICES[args.service])
    await_queries(
        trip_streams.clean_into_lake(
            trips_df, Lake(spark, args.lake), _build_stream_run(args)
        )
    )


@_register_command("watch-new-trips", *_STREAM_OPTIONS)
def _watch_new_trips(spark: SparkSession, args: Namespace) -> None:
    """Append incoming trips to a table, skipping those already present."""
    await_queries(
        trip_streams.append_new_trips(
            *_read_source_stream(spark, args),
            Table(spark, args.table),
            _build_stream_run(args),
        )
    )


@_register_command("watch-zones", *_STREAM_OPTIONS, "zones")
def _watch_zones(spark: SparkSession, args: Namespace) -> None:
    """Enrich incoming trips with dates and zone names and append them to a table."""
    zones = zone_names(read_lookup_table(spark, args.zones))
    table = Table(spark, args.table)
    await_queries(
        trip_streams.append_enriched(
            *_read_source_stream(spark, args), zones, table, _build_stream_run(args)
        )
    )


@_register_command("watch-tips", *_STREAM_OPTIONS, "models", "model")
def _watch_tips(spark: SparkSession, args: Namespace) -> None:
    """Append incoming trips to a table with their predicted tips."""
    store = ModelStore(spark, args.models)
    table = Table(spark, args.table)
    await_queries(
        trip_streams.append_predicted_tips(
            *_read_source_stream(spark, args),
            store,
            args.model,
            table,
            _build_stream_run(args),
        )
    )


@_register_command("watch-daily-counts", *_STREAM_OPTIONS)
def _watch_daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of trip counts by pickup date."""
    await_queries(
        trip_streams.keep_daily_counts(
            *_read_source_stream(spark, args),
            Table(spark, args.table),
            _build_stream_run(args),
        )
    )


@_register_command("watch-hourly-counts", *_STREAM_OPTIONS, "set-aside")
def _watch_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of on-time trip counts by hour and pickup location."""
    tables = Table(spark, args.table), Table(spark, args.set_aside)
    await_queries(
        trip_streams.maintain_hourly_counts(
            *_read_source_stream(spark, args), *tables, _build_stream_run(args)
        )
    )


@_register_command("watch-revenue", *_STREAM_OPTIONS)
def _watch_revenue(spark: SparkSession, args: Namespace) -> None:
    """Keep the monthly revenue report current."""
    await_queries(
        trip_streams.keep_monthly_revenue(
            *_read_source_stream(spark, args),
            Table(spark, args.table),
            _build_stream_run(args),
        )
    )
