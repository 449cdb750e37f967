"""Command-line interface for running jobs from a scheduler or terminal: ``python -m reelworks <command> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.ml import forecasts, scoring, training, tuning
from reelworks.ml.learners import DEFAULT_MODEL, MODELS
from reelworks.ml.registry import ModelRegistry
from reelworks.ml.samples import TARGETS
from reelworks.plans import (
    backfill,
    csv_export,
    csv_load,
    ingest,
    landing,
    quarantine,
    refresh,
    serving,
    tables,
    weekly,
)
from reelworks.plans.discovery import INGEST_YEARS
from reelworks.schema import MOVIES, ROLES, TABLES, Table
from reelworks.session import build_session
from reelworks.sources.catalog import Catalog
from reelworks.sources.csv_files import CsvFolder
from reelworks.sources.logs import CALL_LOG, RESPONSE_LOG, read_log, stream_log
from reelworks.sources.responses import Responses
from reelworks.streaming import monitors
from reelworks.streaming.ingest import (
    STREAM_TABLES,
    start_catalog_ingest,
    start_movie_ingest,
)
from reelworks.streaming.predictions import start_predictions
from reelworks.streaming.refresh import TRACKED_MOVIES, start_movie_refresh

# The ten catalogue tables plus the auxiliary tables maintained by the jobs.
KNOWN_TABLES = {
    table.name: table
    for table in (
        *TABLES,
        *(
            landing.BAD_RESPONSES,
            landing.CHECKED_FILES,
            quarantine.QUARANTINED_LINKS,
            ingest.INGEST_AUDIT,
        ),
        *(
            csv_load.LOAD_LOG,
            csv_load.REJECTED_RECORDS,
            scoring.PREDICTIONS,
            scoring.PREDICTION_RESPONSES,
        ),
        *STREAM_TABLES,
        *(TRACKED_MOVIES, monitors.READINESS_LOG, monitors.FETCH_HEALTH),
    )
}
RESPONSE_STREAMS = {
    "catalog": start_catalog_ingest,
    "movies": start_movie_ingest,
    "refresh": start_movie_refresh,
    "readiness": monitors.start_readiness_monitor,
    "health": monitors.start_health_monitor,
}
BACKFILLS = {"keywords": backfill.backfill_keywords, "people": backfill.backfill_people}
REFRESH_STAGES = ("genres", "movies", "people")
TABLE_NAMES = [table.name for table in TABLES]


def parse_years(text: str) -> list[int]:
    """Parse comma-separated years and inclusive year ranges, such as '2005,2026-2028'."""
    years = []
    for part in text.split(","):
        first, _, last = part.partition("-")
        year_range = range(int(first), int(last or first) + 1)
        if not year_range:
            raise ValueError(f"the range {part} is empty")
        years += year_range
    return sorted(set(years))


def parse_table_file(text: str) -> tuple[Table, str]:
    """Parse a ``<table>=<path>`` argument, such as 'movies=/data/films.csv'."""
    name, _, path = text.partition("=")
    if name not in TABLE_NAMES or not path:
        raise ValueError(f"expected <table>=<path>, got {text}")
    return KNOWN_TABLES[name], path


_ARGUMENTS = {
    "--catalog": {"required": True, "help": "location of the catalogue"},
    "--landing": {"required": True, "help": "location of the response log"},
    "--calls": {"required": True, "help": "location of the call log"},
    "--csv": {"required": True, "help": "folder of the CSV data sets"},
    "--registry": {"required": True, "help": "location of the saved models"},
    "--to": {"required": True, "help": "a location that does not exist yet"},
    "--years": {
        "type": parse_years,
        "default": INGEST_YEARS,
        "help": "such as 2005,2026-2028; default 2026-2036",
    },
    "--first-day": {"type": date.fromisoformat, "required": True},
    "--last-day": {"type": date.fromisoformat, "required": True},
    "--stages": {"nargs": "+", "choices": REFRESH_STAGES, "default": ["genres"]},
    "--model": {"choices": MODELS, "default": DEFAULT_MODEL},
    "--models": {"nargs": "+", "choices": MODELS, "default": MODELS},
    "--target": {"choices": TARGETS, "default": "revenue"},
    "--targets": {"nargs": "+", "choices": TARGETS, "default": TARGETS},
    "--scaling": {"choices": scoring.SCALINGS, "default": "fixed"},
    "--run-id": {
        "help": "name of the run to start or continue; default: the last unfinished one"
    },
    "--partitions": {
        "type": int,
        "help": "tasks per fit, by default as the samples call for; saved with the model",
    },
    "--records": {
        "required": True,
        "help": "Parquet files of movie records with their id lists",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '10 minutes'; default: catch up and end"
    },
    "--files-per-batch": {"type": int},
    "--tables": {
        "nargs": "+",
        "choices": TABLE_NAMES,
        "default": TABLE_NAMES,
        "metavar": "table",
    },
    "files": {
        "nargs": "+",
        "type": parse_table_file,
        "metavar": "table=path",
        "help": "earlier files win",
    },
    "text": {},
    "links": {"choices": BACKFILLS},
    "stream": {"choices": RESPONSE_STREAMS},
    "table": {"choices": KNOWN_TABLES, "metavar": "table"},
}


class CommandContext:
    """A command's parsed arguments, with accessors for the resources they point to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.args.catalog)

    @property
    def responses(self) -> Responses:
        return Responses.read(self.spark, self.args.landing, self.args.log_format)

    @property
    def calls(self) -> DataFrame:
        return read_log(self.spark, CALL_LOG, self.args.calls, self.args.log_format)

    @property
    def csv(self) -> CsvFolder:
        return CsvFolder(self.spark, self.args.csv)

    @property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.args.registry)


Command = Callable[[CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


@_command("create", "--catalog")
def _create(ctx: CommandContext) -> None:
    """Create the ten catalogue tables, seeding only the roles table."""
    tables.create_catalog(ctx.catalog)


@_command("load-csv", "--csv", "--catalog", "--tables")
def _load_csv(ctx: CommandContext) -> DataFrame:
    """Run an initial or incremental load of the catalogue from CSV files."""
    missing = [
        name
        for name in ctx.args.tables
        if not ctx.csv.paths(name) and name != ROLES.name
    ]
    if missing:
        raise FileNotFoundError(
            f"{ctx.args.csv} has no data set for {', '.join(missing)}; name the others in --tables"
        )
    csv_load.load_csv(
        ctx.csv, ctx.catalog, [KNOWN_TABLES[name] for name in ctx.args.tables]
    )
    return csv_load.summarize_load(ctx.catalog.snapshot())


@_command("load-files", "files", "--catalog")
def _load_files(ctx: CommandContext) -> DataFrame:
    """Load tables from CSV files of any name and column order, matching fields by header."""
    paths_by_table: dict[Table, list[str]] = {}
    for table, path in ctx.args.files:
        paths_by_table.setdefault(table, []).append(path)
    csv_load.load_files(paths_by_table, ctx.catalog)
    return csv_load.summarize_load(ctx.catalog.snapshot())


@_command("export-csv", "--catalog", "--csv")
def _export_csv(ctx: CommandContext) -> None:
    """Export the catalogue as CSV files."""
    csv_export.export_catalog(ctx.catalog.snapshot(), ctx.csv)


@_command("export-window", "--landing", "--first-day", "--last-day", "--csv")
def _export_window(ctx: CommandContext) -> None:
    """Export the movies in a release window, with their leads, genres and companies, as CSV files."""
    csv_export.export_window(
        ctx.responses, ctx.args.first_day, ctx.args.last_day, ctx.csv
    )


@_command("worklist", "--landing", "--catalog", "--years")
def _worklist(ctx: CommandContext) -> DataFrame:
    """List the crawler's pending API calls for ingest, refresh and retries."""
    snapshot = ctx.catalog.snapshot()
    calls_df = ingest.build_fetch_worklist(
        ctx.responses, snapshot, ctx.args.years
    ).union(refresh.worklist(snapshot))
    return calls_df.union(
        landing.build_refetch_worklist(ctx.responses).select(*calls_df.columns)
    ).distinct()


@_command("ingest", "--landing", "--catalog", "--years")
def _ingest(ctx: CommandContext) -> DataFrame:
    """Run the monthly ingest of new movies."""
    return _count_outcomes(
        ingest.ingest(ctx.responses, ctx.catalog, ctx.args.years).outcomes()
    )


@_command("ingest-csv", "--landing", "--csv", "--years")
def _ingest_csv(ctx: CommandContext) -> DataFrame:
    """Run the monthly ingest, writing to CSV files."""
    return _count_outcomes(
        ingest.ingest_to_csv(ctx.responses, ctx.csv, ctx.args.years).outcomes()
    )


@_command("release-links", "--landing", "--catalog")
def _release_quarantined_links(ctx: CommandContext) -> DataFrame:
    """Insert the quarantined links whose referenced person, company, keyword or genre is now available."""
    return (
        quarantine.release_quarantined_links(ctx.responses, ctx.catalog)
        .groupBy("kind", "outcome")
        .count()
    )


@_command("refresh", "--landing", "--catalog", "--stages")
def _refresh(ctx: CommandContext) -> DataFrame:
    """Add new genres and optionally update established movies and their people."""
    stage_flags = {stage: stage in ctx.args.stages for stage in REFRESH_STAGES}
    return _count_outcomes(
        refresh.refresh_catalog(ctx.responses, ctx.catalog, **stage_flags).outcomes()
    )


@_command("recover", "--landing", "--catalog")
def _recover(ctx: CommandContext) -> DataFrame:
    """Backfill revenue and status for movies above the budget threshold."""
    return (
        refresh.recover_revenue_and_status(ctx.responses, ctx.catalog)
        .groupBy("outcome")
        .count()
    )


@_command("upsert", "--landing", "--catalog")
def _upsert(ctx: CommandContext) -> DataFrame:
    """Upsert fetched movies, inserting new ones only if they exceed the budget threshold."""
    return refresh.upsert_movies(ctx.responses, ctx.catalog).groupBy("action").count()


@_command("backfill", "links", "--landing", "--csv")
def _backfill(ctx: CommandContext) -> None:
    """Backfill keywords or people for the movies in the CSV files."""
    BACKFILLS[ctx.args.links](ctx.responses, ctx.csv)


@_command("compact-log", "--landing", "--to")
def _compact_log(ctx: CommandContext) -> None:
    """Write a compacted copy of the response log with only the current response for each id."""
    landing.compact_log(ctx.responses, ctx.args.to)


@_command("compact-table", "table", "--catalog")
def _compact_table(ctx: CommandContext) -> None:
    """Compact a table fragmented by many small appends."""
    tables.compact_table(ctx.catalog, KNOWN_TABLES[ctx.args.table])


@_command("unused-folders", "--catalog")
def _list_unused_folders(ctx: CommandContext) -> None:
    """List catalogue folders that are no longer referenced by any table."""
    for folder in ctx.catalog.unused_folders():
        print(folder)


@_command("train", "--catalog", "--registry", "--models", "--targets", "--partitions")
def _train(ctx: CommandContext) -> DataFrame:
    """Train, evaluate and save models."""
    training.train_models(
        ctx.catalog.snapshot(),
        ctx.registry,
        ctx.args.models,
        ctx.args.targets,
        ctx.args.partitions,
    )
    return ctx.registry.report()


@_command("tune", "--catalog", "--registry", "--model", "--target", "--partitions")
def _tune(ctx: CommandContext) -> DataFrame:
    """Tune a tree model's hyperparameters and save the best result."""
    return tuning.tune(
        ctx.catalog.snapshot(),
        ctx.registry,
        ctx.args.model,
        ctx.args.target,
        ctx.args.partitions,
    )


@_command("weekly", "--landing", "--catalog", "--registry", "--run-id", "--partitions")
def _run_weekly_pipeline(ctx: CommandContext) -> DataFrame:
    """Run the weekly pipeline: refresh the catalogue, then retrain all models."""
    weekly.refresh_and_retrain(
        ctx.responses,
        ctx.catalog,
        ctx.registry,
        ctx.args.run_id,
        partitions=ctx.args.partitions,
    )
    return ctx.registry.report()


@_command("models", "--registry")
def _models(ctx: CommandContext) -> DataFrame:
    """List the saved models with their test scores."""
    return ctx.registry.report()


@_command("score", "--catalog", "--registry", "--model", "--targets", "--scaling")
def _score(ctx: CommandContext) -> DataFrame:
    """Score every movie in the catalogue and overwrite the predictions table."""
    return scoring.score_catalog(
        ctx.catalog, ctx.registry, ctx.args.model, ctx.args.targets, ctx.args.scaling
    )


@_command("predict", "text", "--catalog", "--registry", "--model", "--targets")
def _predict(ctx: CommandContext) -> DataFrame:
    """Forecast the first movie whose title contains the search text."""
    return scoring.forecast_title(
        ctx.catalog.snapshot(),
        ctx.registry,
        ctx.args.text,
        ctx.args.model,
        ctx.args.targets,
    )


@_command("forecast", "--records", "--catalog", "--registry", "--model", "--targets")
def _forecast(ctx: CommandContext) -> DataFrame:
    """Forecast movies from input records, whether or not they are in the catalogue."""
    movies_df = ctx.spark.read.parquet(ctx.args.records)
    return forecasts.forecast_records(
        movies_df,
        ctx.catalog.snapshot(),
        ctx.registry,
        ctx.args.model,
        ctx.args.targets,
    )


@_command(
    "forecast-new",
    "--landing",
    "--catalog",
    "--registry",
    "--to",
    "--years",
    "--model",
    "--targets",
)
def _forecast_new(ctx: CommandContext) -> DataFrame:
    """Forecast the movies that the next ingest would add."""
    args = ctx.args
    return forecasts.forecast_new_movies(
        ctx.responses,
        ctx.catalog.snapshot(),
        ctx.registry,
        args.to,
        args.years,
        args.model,
        args.targets,
    )


@_command("verify", "--landing", "--catalog", "--registry", "--to")
def _verify(ctx: CommandContext) -> DataFrame:
    """Score the forecasts for movies in production against the figures fetched after their release."""
    forecasts.evaluate_forecasts(
        ctx.responses, ctx.catalog.snapshot(), ctx.registry, ctx.args.to
    )
    return ctx.spark.read.parquet(f"{ctx.args.to}/scores")


@_command("answer-calls", "--calls", "--catalog", "--registry")
def _process_prediction_requests(ctx: CommandContext) -> DataFrame:
    """Process the logged prediction requests that have no response yet."""
    return scoring.answer_calls(ctx.calls, ctx.catalog, ctx.registry)


@_command("search", "text", "--catalog")
def _search(ctx: CommandContext) -> DataFrame:
    """Find the movies whose title contains every search term."""
    return serving.search_titles(ctx.catalog.read(MOVIES), ctx.args.text)


@_command("in-production", "--catalog")
def _list_in_production(ctx: CommandContext) -> DataFrame:
    """List the ten most popular movies in production."""
    return serving.get_most_popular_in_production(ctx.catalog.read(MOVIES))


@_command("sql", "text", "--catalog")
def _run_sql(ctx: CommandContext) -> DataFrame:
    """Run Spark SQL over the catalogue's tables."""
    ctx.catalog.snapshot().create_views(KNOWN_TABLES.values())
    return ctx.spark.sql(ctx.args.text)


@_command("stream", "stream", "--landing", "--catalog", "--every", "--files-per-batch")
def _stream(ctx: CommandContext) -> None:
    """Start or resume a streaming job on the response log."""
    log_df = stream_log(
        ctx.spark,
        RESPONSE_LOG,
        ctx.args.landing,
        ctx.args.log_format,
        ctx.args.files_per_batch,
    )
    RESPONSE_STREAMS[ctx.args.stream](
        log_df, ctx.catalog, ctx.args.every
    ).awaitTermination()


@_command(
    "stream-answers",
    "--calls",
    "--catalog",
    "--registry",
    "--every",
    "--files-per-batch",
)
def _stream_predictions(ctx: CommandContext) -> None:
    """Start or resume the streaming job that processes prediction requests."""
    requests_df = stream_log(
        ctx.spark,
        CALL_LOG,
        ctx.args.calls,
        ctx.args.log_format,
        ctx.args.files_per_batch,
    )
    handler = scoring.PredictionRequestHandler(ctx.catalog.snapshot(), ctx.registry)
    start_predictions(
        requests_df, handler, ctx.catalog, ctx.args.every
    ).awaitTermination()


def _count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    return (
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--log-format",
        choices=("parquet", "json"),
        default="parquet",
        help="file format of the logs",
    )
    common.add_argument(
        "--output",
        help="write the whole result here as Parquet, instead of showing its first rows",
    )
    parser = argparse.ArgumentParser(
        prog="reelworks", description="Spark jobs for a movie catalogue."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=[common]
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelworks").setLevel(logging.INFO)
    result_df = args.command(CommandContext(build_session(), args))
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(100, truncate=60)
