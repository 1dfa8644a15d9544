"""Command-line interface with one subcommand per job."""

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offblock.jobs import modelling, preparing
from offblock.model.store import load_model
from offblock.model.training import DEFAULT_SETTINGS, TreeSettings
from offblock.operators.cleaning import AIRPORTS, CARRIERS, Codes
from offblock.plans.catalog import get_all_queries, format_query_list
from offblock.session import build_session
from offblock.sources.tables import write_table
from offblock.sources.topics import Broker, FolderBroker, KafkaBroker
from offblock.streaming import (
    consuming,
    downloads,
    publishing,
    reporting,
    retrying,
    scoring,
    upserting,
)
from offblock.streaming.job import BATCH_INTERVAL, BatchCounts, StreamJob, log_batch

KAFKA_PREFIX = "kafka://"


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean CSV downloads into a JSON folder."""
    print(
        preparing.clean_csv(
            spark, args.input, args.output, args.airports, args.carriers
        )
    )


def assign_ids(spark: SparkSession, args: Namespace) -> None:
    """Give cleaned flights their ids."""
    preparing.assign_ids(spark, args.input, args.output)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn CSV downloads into a training and a test folder."""
    dataset_paths = preparing.prepare_model_input(
        spark, args.input, args.output, args.split_date, args.airports, args.carriers
    )
    print(*dataset_paths.values(), sep="\n")


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of flights as a JSON folder."""
    preparing.export_flights(spark, args.input, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Explore delays, train and save a model, and evaluate it."""
    job = modelling.train_from_tables if args.typed else modelling.train_from_files
    reports = job(
        spark,
        args.train,
        args.test,
        args.model,
        args.reports,
        _build_tree_settings(args),
    )
    for name, report_df in reports.items():
        print(name)
        _show_sorted(report_df, args.rows)


def train_csv(spark: SparkSession, args: Namespace) -> None:
    """Go from CSV downloads to a saved model and its accuracy."""
    filters = (args.airports, args.carriers)
    summary_df = modelling.train_from_csv(
        spark,
        args.input,
        args.split_date,
        args.model,
        args.flights,
        _build_tree_settings(args),
        *filters,
    )
    summary_df.show(vertical=True)


def train_mllib(spark: SparkSession, args: Namespace) -> None:
    """Train a model, save it in MLlib's own format, and print its folder."""
    print(
        modelling.export_pipeline(
            spark, args.train, args.model, _build_tree_settings(args)
        )
    )


def show_model(spark: SparkSession, args: Namespace) -> None:
    """Print the nodes of a saved model's tree, and the depth trials that chose it."""
    model = load_model(spark, args.model)
    _show_sorted(model.tree.node_table(spark).drop("category"), args.rows)
    if model.trials:
        _show_sorted(model.trial_table(spark), args.rows)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score flight files with a saved model."""
    print(modelling.score_files(spark, args.model, args.input, args.output))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result_df = get_all_queries()[args.name](spark, args.tables)
    (write_table(result_df, args.output) if args.output else result_df).show(
        args.rows, truncate=False
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Clean downloads as they land, into a folder per month."""
    job = _create_stream_job(args)
    streaming_query = downloads.start_cleaning(
        spark, args.input, job, args.airports, args.carriers
    )
    streaming_query.awaitTermination()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay flight files into a topic, a message per line, and stop."""
    job = StreamJob(args.job_folder, drain=True)
    publishing.start_replay(
        args.input, _create_broker(spark, args), args.topic, job
    ).awaitTermination()


def publish_table(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of flights as messages, and print their number."""
    print(
        publishing.publish_flights(args.input, _create_broker(spark, args), args.topic)
    )


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score flight messages into a second topic."""

    def read_scored(spark: SparkSession, job: StreamJob, batch_id: int) -> DataFrame:
        return scoring.read_sent(spark, job, batch_id).drop("sent_payload")

    def read_sample_payloads(
        spark: SparkSession, job: StreamJob, batch_id: int
    ) -> DataFrame:
        return scoring.read_sent(spark, job, batch_id).select("sent_payload").limit(2)

    broker = _create_broker(spark, args)
    job = _with_console_output(
        spark,
        args,
        _create_stream_job(args),
        read_scored,
        scoring.read_outcomes,
        read_sample_payloads,
    )
    streaming_query = scoring.start_scoring(
        args.model,
        broker,
        args.topics,
        broker,
        args.output_topic,
        job,
        keep_sent=args.show,
    )
    streaming_query.awaitTermination()


def retry(spark: SparkSession, args: Namespace) -> None:
    """Publish the quarantined messages that another model can score, and print their number."""
    job = StreamJob(args.job_folder)
    broker = _create_broker(spark, args)
    print(retrying.retry_quarantine(job, args.model, broker, args.output_topic))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a job's batches into few files, and print the superseded folders that may now go."""
    for folder in StreamJob(args.job_folder).compact(spark, upserting.REDUCERS):
        print(folder)


def report_stream(spark: SparkSession, args: Namespace) -> None:
    """Store the eight reports for each batch of scored messages."""
    job = _with_console_output(
        spark, args, _create_stream_job(args), reporting.read_reports
    )
    reporting.start_reporting(
        _create_broker(spark, args), args.topics, job
    ).awaitTermination()


def evaluate_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the running accuracy of scored messages."""
    broker = _create_broker(spark, args)
    job = _create_stream_job(args)
    reporting.start_evaluating(broker, args.topics, job).awaitTermination()


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Keep the latest scored message of each flight."""
    broker = _create_broker(spark, args)
    job = _create_stream_job(args)
    upserting.start_upserting(broker, args.topics, job).awaitTermination()


def drain(spark: SparkSession, args: Namespace) -> None:
    """Store a topic's unread messages, print their number, and stop."""
    job = _with_console_output(
        spark, args, StreamJob(args.job_folder), consuming.read_drained
    )
    print(consuming.drain_topic(_create_broker(spark, args), args.topics, job))


def _codes(text: str) -> Codes:
    return None if text == "all" else text.split(",")


def _numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split(",")))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


# Argument definitions shared across subcommands.
_ARGUMENTS = {
    "input": {"help": "input file, folder or glob pattern"},
    "output": {"help": "output folder, which must not exist"},
    "train": {"help": "JSON-lines files to train on"},
    "test": {"help": "JSON-lines files to evaluate on"},
    "model": {"help": "folder of the saved model"},
    "reports": {"help": "folder for the reports, which must not exist"},
    "split_date": {
        "type": date.fromisoformat,
        "help": "first day of the test set, as yyyy-mm-dd",
    },
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "tables": {"help": "folder of Parquet tables"},
    "broker": {
        "help": f"{KAFKA_PREFIX}host:port[,host:port], or a folder that stands in"
    },
    "topic": {"help": "topic to publish to"},
    "topics": {"help": "comma-separated topics to read"},
    "output_topic": {"help": "topic to publish to"},
    "job_folder": {
        "help": "folder for the read position and outputs; reuse it to resume"
    },
    "--output": {"help": "also store the whole result in this new Parquet folder"},
    "--flights": {"help": "new Parquet folder for the cleaned flights"},
    "--typed": {
        "action": "store_true",
        "help": "read Parquet tables of flights, not JSON lines",
    },
    "--airports": {
        "type": _codes,
        "default": AIRPORTS,
        "help": "comma-separated codes, or all",
    },
    "--carriers": {
        "type": _codes,
        "default": CARRIERS,
        "help": "comma-separated codes, or all",
    },
    "--depths": {
        "type": _numbers,
        "default": DEFAULT_SETTINGS.depths,
        "help": "depths to try",
    },
    "--folds": {
        "type": int,
        "default": DEFAULT_SETTINGS.folds,
        "help": "cross-validation folds",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SETTINGS.seed,
        "help": "seed of sample and folds",
    },
    "--on-time-share": {
        "type": float,
        "default": DEFAULT_SETTINGS.on_time_share,
        "help": "share of the on-time flights to train on",
    },
    "--category-sets": {
        "action": "store_true",
        "help": "let a test name several categories",
    },
    "--kafka-option": {
        "type": _setting,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "an option of Spark's Kafka connector; may be repeated",
    },
    "--interval": {"default": BATCH_INTERVAL, "help": "time between batches"},
    "--drain": {"action": "store_true", "help": "stop after reading what is there now"},
    "--show": {"action": "store_true", "help": "print what each batch has stored"},
    "--rows": {"type": int, "default": 200, "help": "rows to print of each table"},
}
_FILTER_ARGS = ("--airports", "--carriers")
_TRAINING_ARGS = ("--depths", "--folds", "--seed", "--on-time-share", "--category-sets")
_BROKER_ARGS = ("broker", "--kafka-option")
_STREAM_ARGS = ("job_folder", "--interval", "--drain")
_SHOW_ARGS = ("--show", "--rows")

# Maps each handler to its arguments. The subcommand name is derived from the function name.
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, ...]] = {
    clean: ("input", "output", *_FILTER_ARGS),
    assign_ids: ("input", "output"),
    prepare: ("input", "output", "split_date", *_FILTER_ARGS),
    export: ("input", "output"),
    train: ("train", "test", "model", "reports", "--typed", *_TRAINING_ARGS, "--rows"),
    train_csv: (
        "input",
        "split_date",
        "model",
        "--flights",
        *_FILTER_ARGS,
        *_TRAINING_ARGS,
    ),
    train_mllib: ("train", "model", *_TRAINING_ARGS),
    show_model: ("model", "--rows"),
    score: ("model", "input", "output"),
    query: ("name", "tables", "--output", "--rows"),
    watch: ("input", *_STREAM_ARGS, *_FILTER_ARGS),
    publish: ("input", *_BROKER_ARGS, "topic", "job_folder"),
    publish_table: ("input", *_BROKER_ARGS, "topic"),
    score_stream: (
        "model",
        *_BROKER_ARGS,
        "topics",
        "output_topic",
        *_STREAM_ARGS,
        *_SHOW_ARGS,
    ),
    retry: ("job_folder", "model", *_BROKER_ARGS, "output_topic"),
    compact: ("job_folder",),
    report_stream: (*_BROKER_ARGS, "topics", *_STREAM_ARGS, *_SHOW_ARGS),
    evaluate_stream: (*_BROKER_ARGS, "topics", *_STREAM_ARGS),
    upsert: (*_BROKER_ARGS, "topics", *_STREAM_ARGS),
    drain: (*_BROKER_ARGS, "topics", "job_folder", *_SHOW_ARGS),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="offblock", description="Flight-delay analytics.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        if handler is query:
            subparser.epilog, subparser.formatter_class = (
                format_query_list(),
                RawDescriptionHelpFormatter,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    args.run(build_session(), args)


def _create_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.broker.startswith(KAFKA_PREFIX):
        servers = args.broker.removeprefix(KAFKA_PREFIX)
        return KafkaBroker(spark, servers, dict(args.kafka_option or ()))
    return FolderBroker(spark, args.broker)


def _create_stream_job(args: Namespace) -> StreamJob:
    return StreamJob(args.job_folder, args.drain, args.interval)


def _with_console_output(
    spark: SparkSession,
    args: Namespace,
    job: StreamJob,
    *readers: Callable[[SparkSession, StreamJob, int], DataFrame],
) -> StreamJob:
    """Return the job, configured to print each reader's output per batch if `--show` is set."""

    def show_batch(batch_id: int, counts: BatchCounts) -> None:
        log_batch(batch_id, counts)
        for reader in readers:
            _show_sorted(reader(spark, job, batch_id), args.rows)

    return replace(job, on_batch=show_batch) if args.show else job


def _show_sorted(df: DataFrame, num_rows: int) -> None:
    df.orderBy(df.columns).show(num_rows, truncate=False)


def _build_tree_settings(args: Namespace) -> TreeSettings:
    return TreeSettings(
        depths=args.depths,
        folds=args.folds,
        on_time_share=args.on_time_share,
        seed=args.seed,
        category_sets=args.category_sets,
    )
