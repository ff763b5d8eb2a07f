"""Command-line interface: ``python -m callsieve <command>``, with one command per job."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from callsieve import schemas
from callsieve.jobs import loading, merging, scoring
from callsieve.jobs.chain import TopicPipeline
from callsieve.jobs.daily import DailyPipeline
from callsieve.jobs.file_chain import FilePipeline
from callsieve.jobs.retention import DEFAULT_KEEP_DAYS, RetentionJob
from callsieve.jobs.warehouse import WarehouseLoader
from callsieve.models.knn import DEFAULT_K
from callsieve.operators.discovery import discover_schema
from callsieve.operators.messages import encode_messages
from callsieve.plans.catalog import all_queries
from callsieve.session import build_session
from callsieve.sources.landed import LandedFiles, LandedMessages
from callsieve.sources.landing import LandingFolder
from callsieve.sources.tables import (
    ConnectorTable,
    DailyTable,
    KeyedTable,
    Table,
    open_table,
)
from callsieve.sources.topics import BATCH_BYTES, BATCH_MESSAGES, open_topic
from callsieve.streaming import ingest, monitors
from callsieve.streaming.alerts import alert_on_scams
from callsieve.streaming.arrival import OrderedJob
from callsieve.streaming.runner import DEFAULT_INTERVAL, StreamJob
from callsieve.streaming.scoring import score_stream, score_topic

# Streaming jobs that monitor a deliveries folder, each paired with the key of its output table.
_STREAM_MONITORS = {
    "traffic": (monitors.count_traffic, monitors.TRAFFIC_KEY),
    "bursts": (monitors.alert_on_bursts, monitors.ALERT_KEY),
    "callers": (monitors.total_callers, monitors.CALLER_KEY),
}

# All CLI options. Each command accepts the options that match its function's parameter names.
_CLI_OPTIONS = {
    "name": {"help": "name of a ready-made query; see the queries command"},
    "data": {"help": "folder that holds the input tables"},
    "output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "topic": {
        "help": "kafka://<servers>/<topic>, or a folder that stands in for a topic"
    },
    "alerts": {"help": "topic to publish alerts to, in the same form as --topic"},
    "warehouse": {"help": "connector://<format>?<option>=<value>&..."},
    "deliveries": {"help": "Parquet of raw calls with ingested_at"},
    "history": {
        "help": "Parquet of past raw calls to score before the stream starts, unless that has been done"
    },
    "files": {"help": "landing folder of JSON array files"},
    "landed": {"help": "folder of landed records and their quarantine"},
    "records": {"help": "table of compacted records"},
    "calls": {"help": "calls table"},
    "quarantine": {"help": "table for what is rejected"},
    "labels": {"help": "Parquet of verdicts; without it, synthetic labels are drawn"},
    "model": {"help": "folder of saved model versions"},
    "predictions": {"help": "predictions table"},
    "views": {"help": "table that the dashboard reads"},
    "table": {"help": "folder of the table"},
    "to": {
        "help": "connector://<format>?<option>=<value>&..., or the folder of a table"
    },
    "measure": {"help": "what to keep track of", "choices": list(_STREAM_MONITORS)},
    "home": {"help": "folder for the job's own tables and checkpoints"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "days": {
        "help": "ingest days, as yyyy-mm-dd",
        "nargs": "+",
        "type": datetime.date.fromisoformat,
    },
    "reload": {
        "help": "rebuild days from only the files that are present now",
        "action": "store_true",
    },
    "keep_days": {"help": "days for which rows are kept", "type": int},
    "strict": {
        "help": "fail if a message is rejected or a file comes too late",
        "action": "store_true",
    },
    "k": {"help": "number of neighbours", "type": int},
    "rows": {"help": "number of rows to show", "type": int},
    "batch_messages": {"help": "most messages in one batch", "type": int},
    "interval": {"help": "time between batches"},
    "follow_model": {
        "help": "score with each new version of the model as soon as it is saved",
        "action": "store_true",
    },
    "once": {"help": "process what has arrived and stop", "action": "store_true"},
}


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DELIVERY_SCHEMA).parquet(path)


def _read_history(spark: SparkSession, path: str | None) -> DataFrame | None:
    return _read_deliveries(spark, path) if path else None


def _read_labels(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.schema(schemas.LABEL_SCHEMA).parquet(path) if path else None


def _open_source(spark: SparkSession, uri: str) -> Table | ConnectorTable:
    is_connector = uri.startswith(ConnectorTable.SCHEME)
    return ConnectorTable.at(spark, uri) if is_connector else open_table(spark, uri)


def _open_target(spark: SparkSession, uri: str) -> Table | ConnectorTable:
    is_connector = uri.startswith(ConnectorTable.SCHEME)
    return ConnectorTable.at(spark, uri) if is_connector else Table(spark, uri)


def _run_streaming_job(job: StreamJob | OrderedJob, interval: str, once: bool) -> None:
    if once:
        job.catch_up()
    else:
        job.start(interval)
        job.spark.streams.awaitAnyTermination()


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(spark, name, data, output=None, rows=20) -> None:
    """Run a predefined query over a folder of input tables."""
    if name not in all_queries():
        raise SystemExit(
            f"there is no query named {name}; the queries command lists them"
        )
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(rows)


def publish(spark, deliveries, topic) -> None:
    """Publish a table of calls to the topic, one JSON message per row."""
    open_topic(spark, topic).publish(
        encode_messages(_read_deliveries(spark, deliveries))
    )


def check_topic(spark, topic, quarantine, strict=False) -> None:
    """Validate the topic's messages and quarantine invalid ones with their rejection reason."""
    loading.quarantine_rejects(
        open_topic(spark, topic).read(), Table(spark, quarantine), strict
    )


def ingest_topic(
    spark, topic, landed, checkpoint, interval=DEFAULT_INTERVAL, once=False
) -> None:
    """Consume the topic and land its records as JSON, partitioned by ingest date."""
    stream_df = open_topic(spark, topic).read_stream()
    _run_streaming_job(
        ingest.ingest_messages(stream_df, LandedMessages(spark, landed), checkpoint),
        interval,
        once,
    )


def ingest_files(
    spark, files, landed, checkpoint, interval=DEFAULT_INTERVAL, once=False
) -> None:
    """Stream a landing folder and append each file's records to a table exactly once."""
    stream_df = LandingFolder(spark, files).read_stream()
    _run_streaming_job(
        ingest.ingest_files(stream_df, LandedFiles(spark, landed), checkpoint),
        interval,
        once,
    )


def load_files(spark, files, calls, quarantine, days=None, reload=False) -> None:
    """Enrich a landing folder's records by ingest date and load them into the calls table."""
    tables = DailyTable(spark, calls), DailyTable(spark, quarantine)
    print(
        "loaded days:",
        *loading.load_days(
            LandingFolder(spark, files).read(days), *tables, days, reload
        ),
    )


def load_warehouse(spark, files, warehouse, home) -> None:
    """Append unprocessed landing files to a warehouse table."""
    print(
        "load",
        WarehouseLoader(ConnectorTable.at(spark, warehouse), home).run(
            LandingFolder(spark, files).read()
        ),
    )


def daily(spark, files, home, days=None, k=DEFAULT_K, strict=False) -> None:
    """Load files by ingest date, update the model and score the calls for those dates."""
    print(
        "days run:",
        *DailyPipeline(spark, home, k).run(
            LandingFolder(spark, files).read(days), days, strict
        ),
    )


def update(spark, files, home, k=DEFAULT_K) -> None:
    """Load new landing files from any ingest date, then update the model and predictions."""
    FilePipeline(spark, home, k).run(LandingFolder(spark, files).read())


def discover(spark, files, days=None, rows=100) -> None:
    """Show the fields and types observed in the landing files, most recently added first."""
    schema_df = discover_schema(LandingFolder(spark, files).read(days))
    schema_df.sort(
        schema_df.first_date.desc(), "path", "json_type", "ingest_date"
    ).show(rows, truncate=False)


def load_landed(spark, landed, calls, days=None, reload=False) -> None:
    """Enrich ingest days that ingest-topic has landed and add them to the calls table."""
    loaded_days = loading.load_landed_days(
        LandedMessages(spark, landed), DailyTable(spark, calls), days, reload
    )
    print("loaded days:", *loaded_days)


def compact_files(spark, files, records, days=None) -> None:
    """Compact a landing folder's small files into a few large files per ingest date."""
    loading.compact_days(
        LandingFolder(spark, files).read(days), DailyTable(spark, records), days
    )


def enrich(spark, deliveries, calls) -> None:
    """Build the calls table from all raw calls at once, so repeat calls are detected across days."""
    loading.build_calls_table(_read_deliveries(spark, deliveries), Table(spark, calls))


def merge(spark, deliveries, calls) -> None:
    """Merge new and late-arriving calls into a table keyed by call and correct the affected repeat flags."""
    changes_df = merging.merge_calls(
        _read_deliveries(spark, deliveries), merging.FlaggedCalls(spark, calls)
    )
    changes_df.groupBy("action").count().show()


def train(spark, calls, model, labels=None, k=DEFAULT_K) -> None:
    """Fit and save the classifier, and show its metrics on the training set."""
    scoring.train_and_report(
        _open_source(spark, calls), model, _read_labels(spark, labels), k
    ).show()


def evaluate(spark, calls, labels=None, k=DEFAULT_K) -> None:
    """Fit the classifier on an 80/20 train/test split and show its metrics on the test set."""
    scoring.report_on_holdout(
        _open_source(spark, calls), _read_labels(spark, labels), k
    ).show()


def score(spark, calls, model, predictions) -> None:
    """Score every row of the calls table and append the results to the predictions table."""
    scoring.score(_open_source(spark, calls), model, _open_target(spark, predictions))


def score_new(spark, deliveries, model, predictions) -> None:
    """Score and append only the calls missing from a predictions table keyed by call."""
    merging.score_unscored(
        _read_deliveries(spark, deliveries),
        model,
        merging.FlaggedCalls(spark, predictions),
    )


def rescore(spark, model, predictions) -> None:
    """Rescore a predictions table keyed by call with the latest model."""
    changed_df = scoring.rescore(merging.FlaggedCalls(spark, predictions), model)
    changed_df.groupBy("old_flag", "new_flag").count().show()


def score_live(
    spark,
    topic,
    model,
    predictions,
    home,
    history=None,
    follow_model=False,
    interval=DEFAULT_INTERVAL,
    once=False,
) -> None:
    """Consume the topic and upsert one prediction per call, updating it when late calls arrive."""
    stream_df = open_topic(spark, topic).read_stream()
    table = merging.FlaggedCalls(spark, predictions)
    job = score_topic(
        stream_df,
        model,
        table,
        home,
        _read_history(spark, history),
        prepare=not once,
        follow_model=follow_model,
    )
    _run_streaming_job(job, interval, once)


def score_arrivals(
    spark,
    deliveries,
    model,
    predictions,
    checkpoint,
    history=None,
    follow_model=False,
    interval=DEFAULT_INTERVAL,
    once=False,
) -> None:
    """Stream a deliveries folder and upsert one prediction per call, updating it when late calls arrive."""
    stream_df = (
        spark.readStream.schema(schemas.DELIVERY_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(deliveries)
    )
    table = merging.FlaggedCalls(spark, predictions)
    _run_streaming_job(
        score_stream(
            stream_df,
            model,
            table,
            checkpoint,
            _read_history(spark, history),
            follow_model,
        ),
        interval,
        once,
    )


def alert(
    spark,
    topic,
    model,
    alerts,
    home,
    batch_messages=BATCH_MESSAGES,
    interval=DEFAULT_INTERVAL,
    once=False,
) -> None:
    """Consume the topic and publish an alert for every call classified as a scam."""
    stream_df = open_topic(spark, topic).read_stream()
    _run_streaming_job(
        alert_on_scams(
            stream_df, model, open_topic(spark, alerts), home, batch_messages
        ),
        interval,
        once,
    )


def watch_topic(
    spark, topic, table, home, interval=DEFAULT_INTERVAL, once=False
) -> None:
    """Consume the topic and maintain hourly counts of accepted, blank and rejected messages."""
    health_table = KeyedTable(spark, table, monitors.HEALTH_KEY)
    _run_streaming_job(
        monitors.watch_topic(
            open_topic(spark, topic).read_stream(), health_table, home
        ),
        interval,
        once,
    )


def watch_calls(
    spark, deliveries, measure, table, home, interval=DEFAULT_INTERVAL, once=False
) -> None:
    """Stream a deliveries folder and maintain hourly traffic, burst alerts or per-caller totals."""
    build_job, key_columns = _STREAM_MONITORS[measure]
    stream_df = spark.readStream.schema(schemas.DELIVERY_SCHEMA).parquet(deliveries)
    _run_streaming_job(
        build_job(stream_df, KeyedTable(spark, table, key_columns), home),
        interval,
        once,
    )


def chain(spark, topic, home) -> None:
    """Ingest, enrich, train and score in a single resumable run."""
    pipeline = TopicPipeline(spark, open_topic(spark, topic), home)
    pipeline.run()
    pipeline.report.read().show()


def dashboard(spark, predictions, views) -> None:
    """Refresh the dashboard's views from the predictions table."""
    scoring.refresh_dashboard(_open_source(spark, predictions), Table(spark, views))


def show(spark, table, rows=20) -> None:
    """Preview the rows of a table."""
    _open_source(spark, table).read().show(rows)


def export(spark, table, to) -> None:
    """Append the current rows of a table to a target table, such as a warehouse table."""
    _open_target(spark, to).append(_open_source(spark, table).read())


def compact_table(spark, table) -> None:
    """Compact a table's commits into one. Safe to run concurrently with the table's writer."""
    target_table = open_table(spark, table)
    target_table.compact()
    print("superseded folders:", *target_table.commits.superseded(), sep="\n")


def expire(spark, table, home, keep_days=DEFAULT_KEEP_DAYS) -> None:
    """Roll up expired deliveries into daily totals, compact the rest and list the folders that can be deleted."""
    if superseded := RetentionJob(Table(spark, table), home, keep_days).run():
        print(
            "The expired rows are still stored, until these superseded folders are removed:",
            *superseded,
            sep="\n",
        )


_COMMANDS: tuple[Callable, ...] = (
    queries,
    query,
    publish,
    check_topic,
    ingest_topic,
    ingest_files,
    load_files,
    load_warehouse,
    daily,
    update,
    discover,
    load_landed,
    compact_files,
    enrich,
    merge,
    train,
    evaluate,
    score,
    score_new,
    rescore,
    score_live,
    score_arrivals,
    alert,
    watch_topic,
    watch_calls,
    chain,
    dashboard,
    show,
    export,
    compact_table,
    expire,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callsieve", description="Scam detection for telephone call records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command_fn in _COMMANDS:
        summary = inspect.getdoc(command_fn)
        subparser = subparsers.add_parser(
            command_fn.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(function=command_fn)
        for name, parameter in inspect.signature(command_fn).parameters.items():
            if name != "spark":
                required = parameter.default is parameter.empty
                default = None if required else parameter.default
                flag = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    flag, required=required, default=default, **_CLI_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if it needs one and none is given."""
    options = vars(_build_parser().parse_args(argv))
    command_fn = options.pop("function")
    if "spark" in inspect.signature(command_fn).parameters:
        options["spark"] = spark or build_session()
    command_fn(**options)
