"""Command-line interface: `python -m stormsieve <command> ...`."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormsieve.errors import StormsieveError
from stormsieve.operators.boosting import Boosting
from stormsieve.operators.splits import DEFAULT_SPLIT_SEED
from stormsieve.plans.malware.classifier import DECISION_THRESHOLD
from stormsieve.plans.malware.explain import explain_verdicts
from stormsieve.plans.malware.run import STAGES, RunConfig, refresh_verdicts, run_stages
from stormsieve.plans.malware.score import score_lines, score_payloads
from stormsieve.plans.malware.train import recall_by_split, train_classifier
from stormsieve.plans.reports import discover_reports
from stormsieve.plans.retail.forecast import forecast_demand, save_demand_models
from stormsieve.plans.retail.quality import register_views
from stormsieve.plans.retail.steps import table_sizes
from stormsieve.plans.retail.study import retail_demand_study
from stormsieve.plans.retail.tables import RetailTables
from stormsieve.plans.telemetry.prepare import describe_splits, prepare_splits
from stormsieve.plans.telemetry.store import merge_new_logs, build_merge_report
from stormsieve.session import build_session
from stormsieve.sources.csv import read_dictionary
from stormsieve.sources.logs import read_logs, require_plain_names, stream_logs
from stormsieve.sources.outputs import read_published
from stormsieve.sources.sqlite import import_sqlite
from stormsieve.sources.tables import read_table, stream_table
from stormsieve.streaming import retail, telemetry

# How often a running log stream checks for unreadable files.
INPUT_CHECK_INTERVAL_SECONDS = 60
ARGUMENTS = {
    "source": {"help": "folder with the source tables as <table>.parquet"},
    "database": {"help": "SQLite file with the tables train, key and weather"},
    "output": {"help": "folder to write to"},
    "logs": {"help": "folder of *.txt logs"},
    "dictionary": {"help": "CSV file with feature_number and feature_name"},
    "splits": {"help": "folder that 'prepare' wrote"},
    "csv": {
        "nargs": 3,
        "help": "CSV files or folders for training, validation and testing",
    },
    "models": {"help": "folder of the saved demand models"},
    "model": {"help": "folder of the saved classifier"},
    "payloads": {"help": "Parquet file or folder of payloads"},
    "sales": {"help": "folder in which Parquet files of sales arrive"},
    "weather": {"help": "folder in which Parquet files of station reports arrive"},
    "statement": {"help": "SQL over daily_units, store_stations and station_weather"},
    "report": {
        "choices": discover_reports(),
        "metavar": "report",
        "help": "a name from 'reports'",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the result as Parquet to a new folder",
    },
    "--items": {
        "type": int,
        "nargs": "+",
        "help": "the items to study (default: best sellers)",
    },
    "--seed": {"type": int, "default": DEFAULT_SPLIT_SEED},
    "--strict": {"action": "store_true", "help": "fail on a malformed line"},
    "--trees": {"type": int, "default": Boosting.n_trees},
    "--threshold": {"type": float, "default": DECISION_THRESHOLD},
    "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "--redo": {"action": "store_true", "help": "run finished stages again"},
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--files-per-batch": {"type": int},
}
# Maps each command to its argument names and help text.
COMMANDS = {
    "reports": ("", "list the reports"),
    "report": ("report source --save", "run one report"),
    "import-sqlite": ("database source", "copy the retail tables out of a SQLite file"),
    "sql": ("source statement", "query the retail tables"),
    "study": ("source output --items --seed", "run the retail demand study"),
    "fit-demand": ("source models", "fit and save every item's demand models"),
    "forecast": ("models source output", "forecast units for the days without sales"),
    "prepare": ("logs dictionary output --strict", "turn logs into CSV splits"),
    "train": (
        "splits model --trees --threshold",
        "train, evaluate and save the classifier",
    ),
    "train-csv": ("csv model --trees", "train from three CSV splits of your own"),
    "score": ("model payloads output --threshold", "give payloads a verdict"),
    "explain": ("model payloads output", "list the reasons for each payload's verdict"),
    "score-logs": ("model logs output --threshold", "give log lines a verdict"),
    "run": (
        "logs dictionary payloads output --strict --trees --threshold --stages --redo",
        "prepare, train and score, continuing where an earlier run stopped",
    ),
    "refresh": (
        "logs dictionary payloads output --strict --trees --threshold",
        "retrain and rescore if the inputs have changed, and compare the verdicts",
    ),
    "merge": ("logs output", "merge new log files into a store of distinct samples"),
}
STREAMS = {
    "stream-item-days": (
        "sales source output",
        "keep daily units and temperature per item",
    ),
    "stream-item-models": ("sales source output", "keep a linear model per item"),
    "stream-top-items": ("sales output", "keep each month's best sellers"),
    "stream-matches": ("sales weather source output", "match sales with reports"),
    "stream-samples": ("logs output", "store each distinct sample once"),
    "stream-usage": (
        "logs dictionary output",
        "keep the vocabulary of APIs and their use",
    ),
    "stream-verdicts": (
        "model payloads output --threshold",
        "give each payload one verdict",
    ),
    "stream-hours": ("payloads output", "keep payload activity per hour"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "reports":
        for name, report in discover_reports().items():
            print(f"{name:28}{inspect.getdoc(report).splitlines()[0]}")
        return 0
    spark = build_session(args.master)
    try:
        if args.command in STREAMS:
            _await_stream(spark, args)
        else:
            _run_job(spark, args).show(args.rows, truncate=False)
    except StormsieveError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stormsieve")
    parser.add_argument(
        "--master", help="Spark master URL, if not started by spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, (arg_names, help_text) in (COMMANDS | STREAMS).items():
        stream_options = (
            ["--interval", "--files-per-batch"] if command in STREAMS else []
        )
        subparser = subparsers.add_parser(
            command, help=help_text, description=help_text
        )
        for name in [*arg_names.split(), *stream_options]:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a batch command and return the DataFrame to display."""
    match args.command:
        case "report":
            result = discover_reports()[args.report](spark, args.source)
            if not args.save:
                return result
            result.write.parquet(args.save)
            return spark.read.parquet(args.save)
        case "import-sqlite":
            import_sqlite(spark, args.database, args.source)
            return table_sizes(spark, args.source)
        case "sql":
            register_views(spark, args.source)
            return spark.sql(args.statement)
        case "study":
            return retail_demand_study(
                spark, args.source, args.output, args.items, args.seed
            )
        case "fit-demand":
            save_demand_models(spark, args.source, args.models)
            return read_published(spark, args.models, "linear_models")
        case "forecast":
            return forecast_demand(spark, args.models, args.source, args.output)
        case "prepare":
            prepare_splits(spark, args.logs, args.dictionary, args.output, args.strict)
            return describe_splits(spark, args.output)
        case "train":
            settings = Boosting(args.trees)
            train_classifier(spark, args.splits, args.model, settings, args.threshold)
            return read_published(spark, args.model, "test_report")
        case "train-csv":
            train_classifier(spark, args.csv, args.model, Boosting(args.trees))
            return recall_by_split(spark, args.csv, args.model)
        case "explain":
            return explain_verdicts(spark, args.model, args.payloads, args.output)
        case "score":
            score_payloads(
                spark, args.model, args.payloads, args.output, args.threshold
            )
            return read_published(spark, args.output, "verdicts")
        case "score-logs":
            lines = read_logs(spark, args.logs)
            return score_lines(lines, args.model, args.output, args.threshold)
        case "merge":
            merge_new_logs(spark, args.logs, args.output)
            return build_merge_report(spark, args.output)
        case _:
            paths = (args.logs, args.dictionary, args.payloads, args.output)
            config = RunConfig(
                *paths, args.strict, Boosting(args.trees), args.threshold
            )
            if args.command == "refresh":
                return refresh_verdicts(spark, config)
            return run_stages(spark, config, args.stages, args.redo)


def _await_stream(spark: SparkSession, args: Namespace) -> None:
    query = _start_stream(spark, args)
    try:
        while not query.awaitTermination(INPUT_CHECK_INTERVAL_SECONDS):
            if "logs" in args:
                require_plain_names(spark, args.logs)
    finally:
        query.stop()


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    sink_args = (args.output, args.interval)

    def read_stream(input_dir: str, table: str) -> DataFrame:
        return stream_table(spark, input_dir, table, args.files_per_batch)

    def load_retail_tables(weather: DataFrame | None = None) -> RetailTables:
        if weather is None:
            weather = read_table(spark, args.source, "station_weather")
        stations = read_table(spark, args.source, "store_stations")
        return RetailTables(read_stream(args.sales, "daily_units"), stations, weather)

    match args.command:
        case "stream-item-days":
            return retail.maintain_item_days(load_retail_tables(), *sink_args)
        case "stream-item-models":
            return retail.maintain_item_models(load_retail_tables(), *sink_args)
        case "stream-top-items":
            return retail.maintain_month_ranking(
                read_stream(args.sales, "daily_units"), *sink_args
            )
        case "stream-matches":
            tables = load_retail_tables(read_stream(args.weather, "station_weather"))
            return retail.match_sales_with_weather(tables, *sink_args)
        case "stream-samples":
            lines = stream_logs(spark, args.logs, args.files_per_batch)
            return telemetry.collect_samples(lines, *sink_args)
        case "stream-usage":
            lines = stream_logs(spark, args.logs, args.files_per_batch)
            dictionary = read_dictionary(spark, args.dictionary)
            return telemetry.maintain_feature_usage(lines, dictionary, *sink_args)
        case "stream-verdicts":
            payloads = read_stream(args.payloads, "scoring_payloads")
            return telemetry.score_arriving_payloads(
                payloads, args.model, *sink_args, args.threshold
            )
        case _:
            payloads = read_stream(args.payloads, "scoring_payloads")
            return telemetry.maintain_payload_hours(payloads, *sink_args)
