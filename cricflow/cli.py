"""Run the cricket analytics jobs and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cricflow.analytics.boards import build_filtered_leaderboards
from cricflow.catalog import get_all_queries
from cricflow.models import score, win
from cricflow.models.registry import (
    SCORE_MODEL,
    WIN_MODEL,
    MissingModelError,
    ModelFolder,
    ModelRegistry,
)
from cricflow.models.training import SEED, Settings
from cricflow.plans import weekly
from cricflow.plans.daily import daily_refresh
from cricflow.plans.feature_store import build_features
from cricflow.plans.incremental import carry_ball_files
from cricflow.plans.load import load_warehouse
from cricflow.plans.star import StarSchema
from cricflow.plans.tables import Tables
from cricflow.quality import checks
from cricflow.quality.queries import feature_drift_psi
from cricflow.retrieval.passages import PassageIndex, pages_as_documents
from cricflow.retrieval.service import answer_with_sources
from cricflow.retrieval.vectors import VectorIndex, filter_valid_embeddings
from cricflow.session import build_session
from cricflow.sources import feed
from cricflow.sources.batch import SourceError, read_source, write_csv
from cricflow.sources.store import MissingTableError, TableStore
from cricflow.streaming import balls, messages
from cricflow.streaming.careers import FeedCareers
from cricflow.streaming.updates import UpdateIngest
from cricflow.warehouse.history import CombinedBalls, load_new_ball_files
from cricflow.warehouse.profiles import merge_profiles

log = logging.getLogger("cricflow")

FEED_JOBS = {
    "ingest": messages.BallIngest,
    "careers": FeedCareers,
    "updates": UpdateIngest,
    "board": messages.LiveBoard,
    "rate": messages.FeedRate,
}

EXPECTED_ERRORS = (
    SourceError,
    MissingTableError,
    MissingModelError,
    checks.QualityGateError,
)

# Shared argument definitions, matched to each command by its function's parameter names.
ARGUMENTS = {
    "data": {"help": "folder of source tables, each <table>.parquet or <table>.csv"},
    "warehouse": {"help": "folder of stored tables, reports and models"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "source": {"help": "folder in which files arrive, or kafka://host:port"},
    "folder": {"help": "folder to save the model in"},
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "name",
        "help": "see the command list",
    },
    "model": {"choices": list(weekly.PRIMARY_METRICS)},
    "target": {"choices": ["win", "score"]},
    "job": {"choices": list(FEED_JOBS)},
    "--seed": {"type": int, "default": SEED},
    "--event": {"help": "only this tournament"},
    "--team": {"help": "only this team"},
    "--since": {"type": date.fromisoformat, "help": "first day, as yyyy-mm-dd"},
    "--until": {"type": date.fromisoformat, "help": "last day, as yyyy-mm-dd"},
    "--if-drifted": {
        "action": "store_true",
        "help": "only if a key feature has drifted",
    },
    "--lines": {
        "action": "store_true",
        "help": "the files are JSON lines of ball events",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of ending once caught up",
    },
    "--win-model": {
        "action": "store_true",
        "help": "also score balls with the production model",
    },
}


def load(spark: SparkSession, data: str, warehouse: str) -> DataFrame:
    """Load the match files into the warehouse."""
    return load_warehouse(spark, data, warehouse)


def update(spark: SparkSession, data: str, warehouse: str) -> None:
    """Incrementally load new deliveries* files into the cleaned ball and career tables."""
    carry_ball_files(spark, data, warehouse)


def features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the training features from the warehouse."""
    return build_features(spark, warehouse)


def daily(spark: SparkSession, data: str, warehouse: str) -> DataFrame:
    """Load data, rebuild the features and enforce the quality gate; resumes an interrupted run."""
    return daily_refresh(spark, data, warehouse)


def retrain(
    spark: SparkSession, warehouse: str, seed: int, if_drifted: bool
) -> DataFrame | None:
    """Retrain all three models and promote the win model if it qualifies; resumes an interrupted run."""
    if if_drifted and feature_drift_psi(spark, warehouse).filter("retrain").isEmpty():
        log.info("No feature has drifted; the models stay as they are")
        return None
    return weekly.weekly_retrain(spark, warehouse, Settings(seed=seed))


def train(
    spark: SparkSession, model: str, warehouse: str, folder: str, seed: int
) -> DataFrame:
    """Train one model on the stored features without registering it."""
    store = TableStore(spark, warehouse)
    return weekly.train_model(
        model, store, ModelFolder(spark, folder), Settings(seed=seed)
    )


def predict(spark: SparkSession, target: str, data: str, warehouse: str) -> DataFrame:
    """Score the prediction requests with the production win model or the latest score model."""
    registry = ModelRegistry(spark, warehouse)
    requests = read_source(spark, data, "prediction_requests")
    if target == "score":
        return score.predict(registry.latest(SCORE_MODEL).load_model(), requests)
    model = registry.production(WIN_MODEL).load_model()
    return win.predict(
        model, requests, TableStore(spark, warehouse).read("agg_team_performance")
    )


def answer(spark: SparkSession, data: str, warehouse: str) -> DataFrame:
    """Answer the questions from the warehouse's statistics and passage index, with sources."""
    return answer_with_sources(
        read_source(spark, data, "questions"), warehouse, warehouse
    )


def gate(spark: SparkSession, data: str, warehouse: str) -> DataFrame:
    """Validate a raw batch before cleaning, and fail if the quality gate rejects it."""
    deliveries, matches = (
        read_source(spark, data, name) for name in ("deliveries", "matches")
    )
    return checks.gate_raw_batch(deliveries, matches, TableStore(spark, warehouse))


def check(spark: SparkSession, warehouse: str) -> None:
    """Run quality checks on the stored tables, save the report, and fail if any check fails."""
    report = checks.check_warehouse(TableStore(spark, warehouse))
    for check_result in report["checks"]:
        log.info("%(status)s %(check_name)s: %(detail)s", check_result)
    checks.enforce_gate(report["failed"])


def star(spark: SparkSession, warehouse: str) -> None:
    """Write both fact tables and their dimensions to the warehouse's 'star' folder."""
    schema = StarSchema(
        Tables(spark, warehouse), TableStore(spark, f"{warehouse}/star")
    )
    schema.store_ball_facts()
    schema.store_match_facts()


def add_balls(spark: SparkSession, inbox: str, warehouse: str) -> None:
    """Merge the ball files that have not been loaded yet into the raw ball table."""
    load_new_ball_files(spark, inbox, warehouse)


def add_profiles(spark: SparkSession, data: str, warehouse: str) -> None:
    """Merge a batch of player profile versions into the current profiles."""
    merge_profiles(read_source(spark, data, "player_profiles"), warehouse)


def add_documents(spark: SparkSession, data: str, warehouse: str) -> None:
    """Add new and changed documents and web pages to the passage index."""
    index = PassageIndex(spark, warehouse)
    index.add("document", read_source(spark, data, "documents"))
    index.add("page", pages_as_documents(read_source(spark, data, "pages")))


def index_vectors(spark: SparkSession, data: str, warehouse: str) -> None:
    """Rebuild the warehouse's vector index from the embeddings in the data folder."""
    VectorIndex.build(
        filter_valid_embeddings(read_source(spark, data, "embeddings"))
    ).save(warehouse)


def neighbours(spark: SparkSession, data: str, warehouse: str) -> DataFrame:
    """Search the vector index for five approximate nearest neighbours of each input embedding."""
    query_vectors = filter_valid_embeddings(
        read_source(spark, data, "embeddings")
    ).withColumnRenamed("vec_id", "query_id")
    return VectorIndex.load(spark, warehouse).search(query_vectors)


def live(
    spark: SparkSession, inbox: str, warehouse: str, win_model: bool, follow: bool
) -> None:
    """Stream live balls into the ball, scoreboard, result and player tables."""
    views = list(balls.SCOREBOARD_VIEWS)
    if win_model:
        model = ModelRegistry(spark, warehouse).production(WIN_MODEL).load_model()
        performance = TableStore(spark, warehouse).read("agg_team_performance")
        views.append(balls.win_probability_view(model, performance))
    job = balls.LiveBalls(spark, warehouse, views)
    (job.follow if follow else job.catch_up)(
        feed.file_stream(spark, inbox, "live_balls")
    )


def live_feed(
    spark: SparkSession,
    job: str,
    source: str,
    warehouse: str,
    lines: bool,
    follow: bool,
) -> None:
    """Stream raw feed messages into raw tables, career stats, the live board or the rate monitor."""
    if source.startswith("kafka://"):
        stream = feed.kafka_stream(spark, source.removeprefix("kafka://"))
    elif lines:
        stream = feed.event_log_stream(spark, source)
    else:
        stream = feed.file_stream(spark, source, "feed_messages")
    feed_job = FEED_JOBS[job](spark, warehouse)
    (feed_job.follow if follow else feed_job.catch_up)(stream)


def combine(spark: SparkSession, warehouse: str) -> None:
    """Merge the warehouse's historical and live balls into one table."""
    store = TableStore(spark, warehouse)
    combined = CombinedBalls(store)
    combined.store_history(store.read("silver_deliveries"))
    combined.merge_live(balls.LiveBalls(spark, warehouse, views=()).balls.read())


def report(
    spark: SparkSession,
    warehouse: str,
    event: str | None,
    team: str | None,
    since: date | None,
    until: date | None,
) -> DataFrame:
    """Show the batting and bowling leaderboards and the standings for the filtered matches."""
    store = TableStore(spark, warehouse)
    tables = map(store.read, ("silver_deliveries", "silver_matches", "silver_sides"))
    return build_filtered_leaderboards(*tables, event, team, since, until).orderBy(
        "board", "position"
    )


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a query on a data folder or on a warehouse."""
    return get_all_queries()[name](spark, data)


COMMANDS: tuple[Callable, ...] = (
    load,
    update,
    features,
    daily,
    retrain,
    train,
    predict,
    answer,
    gate,
    check,
    star,
    add_balls,
    add_profiles,
    add_documents,
    index_vectors,
    neighbours,
    live,
    live_feed,
    combine,
    report,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name:28}{inspect.getdoc(query_fn)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    output_path = options.pop("output")
    file_format = options.pop("format")
    try:
        result = command(SparkSession.getActiveSession() or build_session(), **options)
    except EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    if result is not None:
        _output_result(result, output_path, file_format)
    return 0


def _output_result(
    result: DataFrame, output_path: str | None, file_format: str
) -> None:
    if output_path is None:
        result.show(40, truncate=40)
    elif file_format == "csv":
        write_csv(result, output_path)
    else:
        result.write.format(file_format).save(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cricflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary
        )
        subparser.description = summary
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            argument = (
                parameter
                if parameter in ARGUMENTS
                else f"--{parameter.replace('_', '-')}"
            )
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--output", help="new folder for the result, instead of showing its start"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser
