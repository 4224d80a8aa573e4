"""Command-line interface. Each command is a thin wrapper around a job; ``--help`` lists them."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from wingtally.dataflow import materialize
from wingtally.functions.draws import DEFAULT_SEED
from wingtally.jobs import prepare, train
from wingtally.jobs.end_to_end import raw_to_submission
from wingtally.jobs.ingest import ChecklistStore
from wingtally.jobs.score import score_file
from wingtally.jobs.species_models import species_forests_job
from wingtally.jobs.upserts import CurrentChecklists, FillHistory, LatestPredictions
from wingtally.layout import SCORING_SLICES, TRAINING_SLICES
from wingtally.models import presets
from wingtally.models.classifier import PRESENCE_CLASSES
from wingtally.models.stored import export_nodes, load_model
from wingtally.models.tuning import DepthSearch
from wingtally.operators.imputation import with_fill_value
from wingtally.operators.metrics import accuracy_and_baseline
from wingtally.operators.parsing import cast_features
from wingtally.operators.profiling import infer_types
from wingtally.operators.sampling import (
    NUM_FOLDS,
    LARGE_FRACTION,
    TEST,
    TRIAL_FRACTION,
    filter_by_split,
)
from wingtally.operators.validation import (
    check_feature_list,
    check_file_headers,
    screen_lines,
)
from wingtally.plans.catalog import QUERIES
from wingtally.session import build_session
from wingtally.sources.file_table import LineStore
from wingtally.sources.lines import LineTable, read_lines
from wingtally.sources.names import read_features
from wingtally.sources.tables import SCHEMAS
from wingtally.storage import remove_scratch
from wingtally.streaming.files import run_streams, read_folder_stream
from wingtally.streaming.lines import PreparedLinesSink
from wingtally.streaming.tables import (
    DailyAccuracy,
    LabelBalance,
    LivePredictions,
    RunningFillValues,
)

# Map each stored table name to its class and input schema name.
_MERGE_TABLES = {
    "checklists": (CurrentChecklists, "checklists"),
    "predictions": (LatestPredictions, "prediction_log"),
    "fill-history": (FillHistory, "checklists"),
}
_MONITORS = {
    "fill-values": (RunningFillValues, "checklists"),
    "label-balance": (LabelBalance, "checklists"),
    "daily-accuracy": (DailyAccuracy, "prediction_log"),
}
_STORED_TABLES = {
    name: table_cls for name, (table_cls, _) in (_MERGE_TABLES | _MONITORS).items()
} | {"live-predictions": LivePredictions}

_LINES_HELP = "text file, folder or glob, or a Parquet table of lines"
_ARGUMENTS = {
    "source": {"help": f"raw checklists: {_LINES_HELP}"},
    "labeled": {"help": f"raw checklists to train on: {_LINES_HELP}"},
    "unlabeled": {"help": f"raw checklists to score: {_LINES_HELP}"},
    "header": {"help": f"where to find the header line: {_LINES_HELP}"},
    "names": {"help": "names file with one 'name: kind.' per feature"},
    "model": {"help": "folder of the model"},
    "output": {"help": "new folder for the result"},
    "prepared": {"help": "new folder for the prepared input"},
    "root": {"help": "folder that the job keeps from run to run"},
    "delivery": {"help": "Parquet file or folder"},
    "folder": {"help": "folder of plain or compressed text files"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "tables": {"help": "folder of NAME.parquet tables"},
    "table": {"choices": _MERGE_TABLES},
    "stored": {"choices": _STORED_TABLES},
    "monitor": {"choices": _MONITORS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--allow": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "further columns the names file may list",
    },
    "--audit": {
        "action": "store_true",
        "help": "add each row's source line and filled positions",
    },
    "--classes": {
        "nargs": 2,
        "type": int,
        "choices": PRESENCE_CLASSES,
        "default": PRESENCE_CLASSES,
        "help": "the classes behind indexes 0 and 1 of a forest that plain Spark saved (default: 0 1)",
    },
    "--classifier": {
        "choices": presets.CLASSIFIER_KINDS,
        "help": "fit this once instead of tuning a forest",
    },
    "--depths": {
        "nargs": "+",
        "type": int,
        "default": presets.FOREST_DEPTHS,
        "help": "forest depths to try",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '5 minutes', instead of catching up once",
    },
    "--first-line-header": {
        "action": "store_const",
        "dest": "read",
        "const": LineTable.read_by_first_line,
        "help": "take each file's first line as its header, as in the output of other commands",
    },
    "--for-scoring": {
        "action": "store_true",
        "help": "the file has no labels and keeps its leading ids",
    },
    "--fraction": {
        "type": float,
        "help": "share of the records to use (default: %(default)s)",
    },
    "--many-files": {
        "action": "store_true",
        "help": "write a file per task instead of one file",
    },
    "--max-fit-rows": {
        "type": int,
        "help": "fit each forest on a sample of about this many rows (default: all)",
    },
    "--output": {"help": "store the result as Parquet in this new folder"},
    "--parallel-folds": {
        "type": int,
        "default": NUM_FOLDS,
        "help": "forests to build at a time (default: %(default)s)",
    },
    "--replace": {
        "action": "store_true",
        "help": "let a changed file replace its earlier lines instead of failing",
    },
    "--rows": {
        "type": int,
        "default": 100,
        "help": "rows to print of each table (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the sample (default: %(default)s)",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file instead of a file per task",
    },
    "--species": {
        "type": int,
        "default": 5,
        "help": "how many species to model (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a feature cell that is no number, naming it",
    },
}

_SEARCH_OPTIONS = "--depths --parallel-folds --max-fit-rows"

type Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Command, list[str], dict]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session and clean up its scratch data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wingtally").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            args.run(spark, args)
        except (
            AnalysisException,
            FileExistsError,
            SparkRuntimeException,
            ValueError,
        ) as error:
            sys.exit(f"wingtally: {error}")
        finally:
            remove_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wingtally", description="From raw bird checklists to presence predictions."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments, defaults) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler, read=LineTable.read_headed, **defaults)
    return parser


def _register_command(usage: str, **defaults) -> Callable[[Command], Command]:
    """Register a command. ``usage`` is the command name followed by its ``_ARGUMENTS`` keys."""

    def register(handler: Command) -> Command:
        name, *arguments = usage.split()
        _COMMANDS[name] = (handler, arguments, defaults)
        return handler

    return register


def _show(title: str, df: DataFrame, num_rows: int) -> None:
    print(title)
    df.show(num_rows, truncate=False)


def _output_result(title: str, df: DataFrame, args: Namespace) -> None:
    """Print a result, and write it as plain Parquet if ``--output`` was given."""
    _show(title, materialize(df, args.output) if args.output else df, args.rows)


def _source(spark: SparkSession, args: Namespace) -> LineTable:
    return args.read(spark, args.source)


def _build_depth_search(args: Namespace) -> DepthSearch:
    return DepthSearch(args.depths, args.parallel_folds, args.max_fit_rows)


def _load_feature_names(spark: SparkSession, args: Namespace) -> tuple[str, ...]:
    if features := read_features(spark, args.names, args.allow):
        return features
    raise ValueError(f"{args.names} lists no known feature")


@_register_command("check source names --for-scoring --strict --allow --rows")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate the input and report unusable files, feature names and lines."""
    table = _source(spark, args)
    features = _load_feature_names(spark, args)
    invalid_files_df = check_file_headers(table).where(
        "header_status <> 'same' OR n_rejected > 0"
    )
    _show(
        "Files with another header or with lines of the wrong width",
        invalid_files_df.orderBy("file_name"),
        args.rows,
    )
    names_df = check_feature_list(
        read_lines(spark, args.names), {"col_pos": table.header}, features
    )
    invalid_names_df = names_df.where("status = 'unknown' OR col_pos IS NULL").orderBy(
        "line_id"
    )
    _show("Names that are no feature or not in the header", invalid_names_df, args.rows)
    lines_df = screen_lines(table, features, labeled=not args.for_scoring)
    _show(
        "Lines by status",
        lines_df.groupBy("status").count().orderBy("status"),
        args.rows,
    )
    if args.strict:
        print(
            cast_features(table.records(), features, strict=True).count(),
            "records pass the strict cast",
        )


@_register_command("schema source --first-line-header")
def _schema(spark: SparkSession, args: Namespace) -> None:
    """Print each column's inferred type, missing count, mean and fill value."""
    records = _source(spark, args).records()
    profile_df = with_fill_value(infer_types(records, presence_is_one=True))
    _show("Columns", profile_df.orderBy("col_pos"), records.header.width)


@_register_command("load-lines source output")
def _load_lines(spark: SparkSession, args: Namespace) -> None:
    """Store raw text as a line table, which other commands read faster."""
    print(
        prepare.store_lines(spark, args.source, args.output).count(),
        "lines in",
        args.output,
    )


@_register_command("follow-lines folder root --output")
def _sync_lines(spark: SparkSession, args: Namespace) -> None:
    """Sync a stored table of numbered lines with the new and modified files in a directory."""
    line_store = LineStore(spark, args.root)
    line_store.follow(args.folder)
    print(
        (
            materialize(line_store.read(), args.output)
            if args.output
            else line_store.read()
        ).count(),
        "lines in",
        args.root,
    )


@_register_command("ingest source names root --replace --allow --rows")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each labeled file once into a typed table, quarantining invalid lines."""
    checklist_store = ChecklistStore(spark, args.root)
    checklist_store.load(
        LineTable.read(spark, args.source),
        _load_feature_names(spark, args),
        replace=args.replace,
    )
    _show(
        "Stored lines by status",
        checklist_store.statuses().groupBy("status").count().orderBy("status"),
        args.rows,
    )


@_register_command(
    "prepare source output --for-scoring --fraction --seed --single-file", fraction=1.0
)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Replace the missing-value and presence markers in a wide file and drop its ID columns."""
    spans = SCORING_SLICES if args.for_scoring else TRAINING_SLICES
    prepare.prepare_file(
        spark,
        args.source,
        args.output,
        spans,
        fraction=args.fraction,
        seed=args.seed,
        single_file=args.single_file,
    )


@_register_command("impute source output --first-line-header --single-file --audit")
def _impute(spark: SparkSession, args: Namespace) -> None:
    """Infer column types, impute missing values by type and write CSV."""
    source = _source(spark, args)
    imputed_df, _ = prepare.impute_file(
        spark, source, args.output, single_file=args.single_file, audit=args.audit
    )
    imputed_df.printSchema()


@_register_command("load-doubles source output --first-line-header")
def _load_doubles(spark: SparkSession, args: Namespace) -> None:
    """Store a file as Parquet with one double column per header name."""
    prepare.load_as_doubles(spark, _source(spark, args), args.output).printSchema()


@_register_command("recover source output")
def _recover_headers(spark: SparkSession, args: Namespace) -> None:
    """Rewrite headerless files using the header from the other files."""
    prepare.recover_headless_files(spark, _source(spark, args), args.output)


@_register_command("compact source output --first-line-header")
def _compact_files(spark: SparkSession, args: Namespace) -> None:
    """Merge files into one with a single header."""
    prepare.compact_files(spark, _source(spark, args), args.output)


@_register_command(
    f"train source prepared names model --first-line-header --classifier --allow {_SEARCH_OPTIONS}"
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune a forest by cross-validation, save it and report its hold-out accuracy."""
    job_args = (
        spark,
        _source(spark, args),
        args.prepared,
        _load_feature_names(spark, args),
        args.model,
    )
    if args.classifier:
        predictions_df = train.classifier_job(*job_args, args.classifier)
    else:
        predictions_df = train.tuned_forest_job(*job_args, _build_depth_search(args))
    if predictions_df.isEmpty():
        raise ValueError(f"{args.source} has no lines to train on")


@_register_command(f"train-prepared folder names model --rows {_SEARCH_OPTIONS}")
def _train_prepared(spark: SparkSession, args: Namespace) -> None:
    """Tune and save a forest on CSV files with headers, using only the names file to select features."""
    features_df = train.prepared_forest_job(
        spark, args.folder, args.names, args.model, _build_depth_search(args)
    )
    if features_df.isEmpty():
        raise ValueError(f"{args.folder} has no listed columns or no lines to train on")
    _show("Inputs of the model", features_df.orderBy("feature_pos"), args.rows)


@_register_command(
    "train-quick source prepared names --fraction --allow", fraction=TRIAL_FRACTION
)
def _train_quick(spark: SparkSession, args: Namespace) -> None:
    """Fit a 10-tree forest on a small sample and report its weighted precision."""
    train.quick_forest_job(
        spark,
        _source(spark, args),
        args.prepared,
        _load_feature_names(spark, args),
        args.fraction,
    )


@_register_command(
    "train-large source names --first-line-header --fraction --allow",
    fraction=LARGE_FRACTION,
)
def _train_large(spark: SparkSession, args: Namespace) -> None:
    """Fit a 300-tree forest on a sample of an all-numeric file and report its weighted precision."""
    train.large_forest_job(
        spark, _source(spark, args), _load_feature_names(spark, args), args.fraction
    )


@_register_command("train-species source names output --species --allow")
def _train_species(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a presence model for each of the most frequently observed species."""
    predictions_df = species_forests_job(
        spark,
        _source(spark, args),
        _load_feature_names(spark, args),
        args.output,
        args.species,
    )
    metrics_df = accuracy_and_baseline(
        filter_by_split(predictions_df, TEST), ["col_pos", "species"]
    )
    _show("Hold-out accuracy", metrics_df.orderBy("col_pos"), args.species)


@_register_command("export-nodes names model output --classes --allow")
def _export_nodes(spark: SparkSession, args: Namespace) -> None:
    """Export a saved forest as a table with one row per node."""
    export_nodes(
        spark,
        load_model(spark, args.model, _load_feature_names(spark, args), args.classes),
        args.output,
    )


@_register_command(
    "score names model source output --first-line-header --classes --many-files --allow"
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a raw file with a saved model and write the IDs and predictions as CSV."""
    job_args = (
        _load_feature_names(spark, args),
        args.model,
        _source(spark, args),
        args.output,
    )
    predictions_df = score_file(
        spark, *job_args, classes=args.classes, single_file=not args.many_files
    )
    print(predictions_df.count(), "answers in", f"{args.output}/submission")


@_register_command(
    "run labeled unlabeled names root --first-line-header --many-files --allow"
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train, save, load and score in one resumable job."""
    job_args = (
        args.labeled,
        args.unlabeled,
        _load_feature_names(spark, args),
        args.root,
    )
    predictions_df, output_dir = raw_to_submission(
        spark, *job_args, single_file=not args.many_files, read=args.read
    )
    print(predictions_df.count(), "answers in", output_dir)


@_register_command("merge table delivery root --output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an input batch into a stored table. The merge is idempotent."""
    table_cls, schema_name = _MERGE_TABLES[args.table]
    table = table_cls(spark, args.root)
    table.merge(spark.read.schema(SCHEMAS[schema_name]).parquet(args.delivery))
    if args.output:
        materialize(table.read(), args.output)


@_register_command("tidy stored root")
def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into one directory and print the unused directories, which can be deleted."""
    for table in _STORED_TABLES[args.stored](spark, args.root).parts:
        table.compact()
        for unused_dir in table.unused_folders():
            print(unused_dir)


@_register_command("stream-prepare header inbox root --every")
def _stream_prepare(spark: SparkSession, args: Namespace) -> None:
    """Prepare unlabeled lines for scoring as their files arrive."""
    lines_df = read_folder_stream(spark, args.inbox, "unlabeled_lines")
    header = LineTable.read(spark, args.header).header
    run_streams(
        PreparedLinesSink(spark, args.root).follow(lines_df, header), args.every
    )


@_register_command(
    "stream-score names model inbox root --classes --allow --every --output --rows",
    rows=20,
)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest prediction for each event as typed checklists arrive."""
    model = load_model(
        spark, args.model, _load_feature_names(spark, args), args.classes
    )
    predictions = LivePredictions(spark, args.root)
    run_streams(
        predictions.follow(
            read_folder_stream(spark, args.inbox, "new_checklists"), model
        ),
        args.every,
    )
    _output_result("Current predictions", predictions.read(), args)


@_register_command("stream-monitor monitor inbox root --every --output --rows")
def _stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Update fill values, label balance or daily accuracy as files arrive."""
    monitor_cls, schema_name = _MONITORS[args.monitor]
    monitor = monitor_cls(spark, args.root)
    run_streams(
        monitor.follow(read_folder_stream(spark, args.inbox, schema_name)), args.every
    )
    _output_result(args.monitor, monitor.read(), args)


@_register_command("query query tables --output --rows", rows=20)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of tables."""
    query = QUERIES[args.query]
    _output_result(inspect.getdoc(query), query(spark, args.tables), args)
