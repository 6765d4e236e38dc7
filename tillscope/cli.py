"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tillscope.operators.conversion import cast_columns
from tillscope.operators.membership import build_membership_periods
from tillscope.operators.prediction import DEFAULT_MAX_DEPTH
from tillscope.operators.segmentation import CLUSTER_COUNT, MAX_K, SEED, Clustering
from tillscope.operators.stored_centres import StoredCentres
from tillscope.plans import ingest, loads, prediction, reports, segmentation
from tillscope.plans.incremental import IncrementalFeatures
from tillscope.plans.resumable import STAGES, ResumableRun
from tillscope.plans.snapshots import backfill_snapshots
from tillscope.queries import find_queries
from tillscope.schema import CLUSTERS_SCHEMA, MEASURES, standard_name
from tillscope.session import build_session
from tillscope.sources.catalog import stream_parquet
from tillscope.sources.csv_files import write_report
from tillscope.sources.database import Database
from tillscope.sources.inputs import (
    Location,
    read_customers,
    read_lines,
    read_rows,
    stream_exports,
)
from tillscope.sources.models import load_pipeline
from tillscope.sources.tables import ParquetTable, Table, publish
from tillscope.streaming.clusters import (
    CentreUpdateJob,
    ClusterAssignmentJob,
    LiveSummary,
)
from tillscope.streaming.features import LiveFeatures
from tillscope.streaming.ingest import FileIngestJob
from tillscope.streaming.lapses import LiveSpells
from tillscope.streaming.runner import StreamingJob
from tillscope.streaming.segments import run_streaming_segmentation
from tillscope.streaming.spend import DailySpend

log = logging.getLogger("tillscope")

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]


def _cluster_count(text: str) -> int | None:
    if text != "auto" and not (text.isdecimal() and int(text) > 0):
        raise argparse.ArgumentTypeError("must be a positive number or 'auto'")
    return None if text == "auto" else int(text)


# An option without a default is required by the commands that take it.
_OPTIONS = {
    "exports": {
        "help": "raw invoice CSV file, folder of them, or Parquet table of files"
    },
    "lines": {"help": "typed invoice lines, as Parquet or a table"},
    "features": {"help": "customer features, as CSV, Parquet or a table"},
    "segments": {"help": "features with clusters, as CSV, Parquet or a table"},
    "updates": {
        "help": "cluster rows; with an update_id, each customer's greatest wins"
    },
    "data": {"help": "folder of Parquet tables, such as invoice_lines.parquet"},
    "query": {
        "choices": sorted(find_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "model": {"help": "folder of a saved model"},
    "output": {"help": "folder under which the job writes"},
    "table": {"help": "the table to change"},
    "features-table": {"help": "the stored features table"},
    "clusters-table": {"help": "the stored clusters table"},
    "batch": {"help": "name of this delivery; a name is merged only once"},
    "jdbc-url": {
        "default": None,
        "help": "keep tables in this database instead of in folders",
    },
    "jdbc-properties": {
        "default": None,
        "type": Path,
        "help": "JSON file with user and password",
    },
    "clusters": {
        "default": CLUSTER_COUNT,
        "type": _cluster_count,
        "help": "how many, or 'auto'",
    },
    "seed": {"default": SEED, "type": int, "help": "seed of the k-means start"},
    "max-k": {
        "default": MAX_K,
        "type": int,
        "help": "the elbow runs from 2 to one below this",
    },
    "measures": {
        "default": MEASURES,
        "nargs": "+",
        "type": standard_name,
        "help": "to cluster on",
    },
    "max-depth": {
        "default": DEFAULT_MAX_DEPTH,
        "type": int,
        "help": "depth of the forest's trees",
    },
    "stop-after": {
        "default": STAGES[-1],
        "choices": STAGES,
        "help": "the last stage to run",
    },
    "months": {
        "default": (),
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "as 2025-01-01",
    },
    "interval": {
        "default": None,
        "help": "keep running, with a batch every, say, '5 minutes'",
    },
}
_JDBC_OPTIONS = ("jdbc-url", "jdbc-properties")
_CLUSTERING_OPTIONS = ("clusters", "seed", "max-k", "measures")
_COMMANDS: dict[Job, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Job], Job]:
    """Register a subcommand with these options. The function's name and docstring are user-facing."""

    def register(job: Job) -> Job:
        _COMMANDS[job] = options
        return job

    return register


@_register_command("exports")
def _inspect(spark: SparkSession, args: Arguments) -> None:
    """Show the columns, types and first records of raw exports."""
    preview = ingest.inspect_exports(spark, args.exports)
    preview.columns.orderBy("column_name").show(preview.num_columns, truncate=False)
    for record in preview.first_records:
        print(
            record.file_name, record.record_no, dict(zip(record.names, record.fields))
        )


@_register_command("exports", "output")
def _features(spark: SparkSession, args: Arguments) -> None:
    """Build the features CSV from raw exports."""
    ingest.build_features(spark, args.exports, args.output)


@_register_command(
    "exports",
    "output",
    "features-table",
    "clusters-table",
    *_CLUSTERING_OPTIONS,
    *_JDBC_OPTIONS,
)
def _full_run(spark: SparkSession, args: Arguments) -> None:
    """Build features and clusters from raw exports, and refresh both tables."""
    tables = (
        _table(spark, args, name) for name in (args.features_table, args.clusters_table)
    )
    segmentation.run_full_segmentation(
        spark, args.exports, args.output, *tables, _build_clustering(args)
    )


@_register_command(
    "features", "output", "clusters-table", *_CLUSTERING_OPTIONS, *_JDBC_OPTIONS
)
def _segment(spark: SparkSession, args: Arguments) -> None:
    """Cluster a features file and upsert the result into the clusters table."""
    table = _table(spark, args, args.clusters_table)
    segmentation.run_segmentation_upsert(
        spark, args.features, args.output, table, _build_clustering(args)
    )


@_register_command("features", "output", "clusters", "seed", "max-k")
def _segment_file(spark: SparkSession, args: Arguments) -> None:
    """Cluster a features file on all of its columns."""
    config = Clustering(args.clusters, args.seed, args.max_k)
    segmentation.segment_on_all_columns(spark, args.features, args.output, config)


@_register_command("features", "model", "output")
def _label(spark: SparkSession, args: Arguments) -> None:
    """Assign customers to clusters with a saved segmentation model."""
    segmentation.label_customers(spark, args.features, args.model, args.output)


@_register_command("lines", "output", "stop-after", "clusters", "seed")
def _run(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a run from typed lines to features, segments and summaries."""
    ResumableRun(spark, args.lines, args.output, args.clusters, args.seed).run(
        args.stop_after
    )


@_register_command("features", "table", "output", *_JDBC_OPTIONS)
def _append(spark: SparkSession, args: Arguments) -> None:
    """Append features to a table without checking for duplicate keys."""
    table = _table(spark, args, args.table)
    loads.append_features(spark, args.features, table, f"{args.output}/rejected_rows")


@_register_command("features", "table", *_JDBC_OPTIONS)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Replace all rows of a table with features or segments."""
    loads.refresh_table(spark, args.features, _table(spark, args, args.table))


@_register_command("updates", "table", *_JDBC_OPTIONS)
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert cluster rows into the clusters table."""
    loads.upsert_clusters(spark, args.updates, _table(spark, args, args.table))


@_register_command("table", *_JDBC_OPTIONS)
def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Remove exact duplicate rows left in a table by repeated appends."""
    loads.remove_copies(_table(spark, args, args.table))


@_register_command("table")
def _locate(spark: SparkSession, args: Arguments) -> None:
    """Print the Parquet folders that hold a table's current rows, for other tools to read."""
    table = ParquetTable(spark, args.table)
    if not table.exists():
        raise FileNotFoundError(f"no table has been published at {table}")
    print(*table.data_folders(), sep="\n")


@_register_command("segments", "updates", "output")
def _history(spark: SparkSession, args: Arguments) -> None:
    """Write each customer's cluster membership history."""
    schema = {**CLUSTERS_SCHEMA, "update_id": "bigint", "written_on": "date"}
    updates_df = cast_columns(read_rows(spark, args.updates), schema)
    periods_df = build_membership_periods(
        read_customers(spark, args.segments), updates_df
    )
    publish(periods_df, f"{args.output}/membership_history")


@_register_command("lines", "batch", "output")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Incrementally merge a batch of invoice lines into the stored features."""
    IncrementalFeatures(spark, args.output).merge(
        read_lines(spark, args.lines), args.batch
    )


@_register_command("lines", "output", "months")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Write month-end feature snapshots, for all months or only the given ones."""
    backfill_snapshots(read_lines(spark, args.lines), args.output, args.months)


@_register_command("segments", "output")
def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Write the cluster and segment summaries."""
    reports.export_summaries(spark, args.segments, args.output)


@_register_command("lines", "output")
def _rfm(spark: SparkSession, args: Arguments) -> None:
    """Score customers on recency, frequency and spend, and summarise the resulting segments."""
    reports.export_rfm_segments(read_lines(spark, args.lines), args.output)


@_register_command("segments", "output")
def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's metrics and chart tables."""
    reports.refresh_dashboard(spark, args.segments, args.output)


@_register_command("features-table", "clusters-table", "output", *_JDBC_OPTIONS)
def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Write profiles, distributions and correlations of the stored tables."""
    tables = (
        _resolve_input(spark, args, name)
        for name in (args.features_table, args.clusters_table)
    )
    reports.analyse_clusters(spark, *tables, args.output)


@_register_command("query", "data", "output")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the result of a predefined query as CSV."""
    write_report(
        find_queries()[args.query](spark, args.data), f"{args.output}/{args.query}"
    )


@_register_command("lines", "output", "max-depth")
def _train_churn(spark: SparkSession, args: Arguments) -> None:
    """Train the random forest churn model and evaluate it on held-out customers."""
    prediction.train_churn_model(
        read_lines(spark, args.lines), args.output, args.max_depth
    )


@_register_command("features", "model", "output")
def _score_churn(spark: SparkSession, args: Arguments) -> None:
    """Score features or segments with a saved churn model."""
    customers_df = read_customers(spark, args.features)
    prediction.score_customers(
        customers_df, load_pipeline(spark, args.model), args.output
    )


@_register_command("lines", "output")
def _train_spend(spark: SparkSession, args: Arguments) -> None:
    """Train a model to forecast spend over the next 90 days."""
    prediction.train_spend_forecast(read_lines(spark, args.lines), args.output)


@_register_command("features", "model", "output")
def _forecast_value(spark: SparkSession, args: Arguments) -> None:
    """Forecast lifetime value from features or segments with a saved spend model."""
    customers_df = read_customers(spark, args.features)
    prediction.forecast_customer_value(
        customers_df, load_pipeline(spark, args.model), args.output
    )


@_register_command("exports", "output", "interval")
def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load raw exports into a table of typed lines as they arrive."""
    files_df = stream_exports(spark, args.exports)
    FileIngestJob(spark, args.output, args.exports).start(
        files_df, args.interval
    ).awaitTermination()


@_register_command("exports", "segments", "table", "output", "interval", *_JDBC_OPTIONS)
def _stream_segments(spark: SparkSession, args: Arguments) -> None:
    """Update a segments table as raw exports arrive, using the existing clusters."""
    clusters_df = read_customers(spark, args.segments)
    table = _table(spark, args, args.table)
    run_streaming_segmentation(
        spark, args.exports, args.output, clusters_df, table, args.interval
    )


@_register_command("lines", "output", "interval")
def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Update customer features as Parquet files of invoice lines arrive."""
    _run_streaming_job(spark, args, args.lines, LiveFeatures(spark, args.output))


@_register_command("lines", "output", "interval")
def _stream_lapses(spark: SparkSession, args: Arguments) -> None:
    """Track customer lapses and reactivations."""
    _run_streaming_job(spark, args, args.lines, LiveSpells(spark, args.output))


@_register_command("lines", "segments", "output", "interval")
def _stream_spend(spark: SparkSession, args: Arguments) -> None:
    """Update daily spend per cluster as invoice lines arrive."""
    clusters_df = read_customers(spark, args.segments)
    _run_streaming_job(
        spark, args, args.lines, DailySpend(spark, args.output, clusters_df)
    )


@_register_command("updates", "segments", "output", "interval")
def _stream_clusters(spark: SparkSession, args: Arguments) -> None:
    """Apply incoming updates to the clusters and refresh their summary."""
    clusters_df = read_customers(spark, args.segments)
    _run_streaming_job(
        spark, args, args.updates, LiveSummary(spark, args.output, clusters_df)
    )


@_register_command("updates", "segments", "output", "interval")
def _stream_centres(spark: SparkSession, args: Arguments) -> None:
    """Recompute cluster centres as updates arrive."""
    clusters_df = read_customers(spark, args.segments)
    _run_streaming_job(
        spark, args, args.updates, CentreUpdateJob(spark, args.output, clusters_df)
    )


@_register_command("features", "segments", "output", "interval")
def _stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Assign incoming feature rows to the nearest existing cluster."""
    model = StoredCentres.from_labels(read_customers(spark, args.segments))
    _run_streaming_job(
        spark, args, args.features, ClusterAssignmentJob(spark, args.output, model)
    )


def _build_clustering(args: Arguments) -> Clustering:
    return Clustering(args.clusters, args.seed, args.max_k, args.measures)


def _run_streaming_job(
    spark: SparkSession, args: Arguments, path: str, job: StreamingJob
) -> None:
    job.start(stream_parquet(spark, path), args.interval).awaitTermination()


def _table(spark: SparkSession, args: Arguments, name: str) -> Table:
    if not args.jdbc_url:
        return ParquetTable(spark, name)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.jdbc_url, properties).table(name)


def _resolve_input(spark: SparkSession, args: Arguments, name: str) -> Location:
    return _table(spark, args, name) if args.jdbc_url else name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        "tillscope", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        name = job.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success or 1 on an input error; other exceptions propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
