"""The command line: build training tables, train a forecaster, and score with it."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.ml.forecaster import Forecaster
from panelcast.ml.local_models import forecast_folders
from panelcast.ml.trees import Boosting
from panelcast.ml.tuning import draw_candidates
from panelcast.ml.validation import make_holdout_fold
from panelcast.ml.workflow import train_and_publish
from panelcast.operators.dataset import build_dataset_from_folder
from panelcast.operators.folder_output import export_folder_tables, write_folder_tables
from panelcast.operators.folder_tables import merge_folders
from panelcast.operators.keys import canonicalize_keys
from panelcast.operators.merge import DUPLICATE_POLICIES
from panelcast.operators.panel import clean_reports, build_series_panel
from panelcast.operators.quality import profile_training_table
from panelcast.plans.inputs import read_reports
from panelcast.plans.listing import discover_jobs
from panelcast.scoring.batches import score_table
from panelcast.scoring.jobs import answer_json_requests, score_csv_uploads
from panelcast.session import build_session
from panelcast.sources import files
from panelcast.sources.csv_files import MAIN_FILE, read_csv_folder, read_deliveries
from panelcast.sources.sinks import write_csv, write_months, write_parquet
from panelcast.sources.tables import (
    SIDE_TABLES,
    read_table,
    create_small_dataframe,
    read_table_stream,
)
from panelcast.streaming.requests import RequestScoringJob
from panelcast.workspace import checkpoint


def build(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge one folder of CSV files into a training table."""
    dataset = build_dataset_from_folder(
        spark,
        given.folder,
        given.main_file,
        given.exclude,
        month_format=given.month_format,
        on_duplicate=given.on_duplicate,
    )
    table = dataset.table
    if given.output:
        table = checkpoint(table)
        write_csv(table.orderBy("month", "sector"), given.output)
    return profile_training_table(table, dataset.target)


def build_all(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge each of many folders of CSV files into a training table of its own."""
    delivered = read_deliveries(spark, given.root)
    tables = merge_folders(
        delivered, given.main_file, given.exclude, given.month_format
    )
    report = write_folder_tables(tables, given.output)
    if given.csv:
        export_folder_tables(spark, given.output)
    return report.groupBy("status").agg(
        F.count("*").alias("folders"), F.sum("n_rows").alias("rows")
    )


def train(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Compare and tune models on CSV files or Parquet tables, and save the final forecaster."""
    if files.exists(spark, f"{given.data_dir}/{given.main_file}"):
        folder = read_csv_folder(spark, given.data_dir, given.main_file, given.exclude)
        reports, raw_sides = clean_reports(folder.main), folder.sides
    else:
        reports = read_reports(spark, given.data_dir)
        raw_sides = {
            name: read_table(spark, given.data_dir, name) for name in SIDE_TABLES
        }
    sides = {
        name: canonicalize_keys(side, given.month_format)
        for name, side in raw_sides.items()
    }
    candidates = draw_candidates(given.candidates, base=Boosting(trees=given.trees))
    return train_and_publish(
        build_series_panel(reports),
        sides,
        make_holdout_fold(given.holdout_start),
        given.model,
        candidates,
    )


def forecast(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Forecast the months after those that a saved forecaster was trained on."""
    forecasts = checkpoint(Forecaster.load(spark, given.model).forecast(given.horizon))
    write_months(forecasts, given.output)
    return (
        forecasts.groupBy("month")
        .agg(F.sum("prediction").alias("total"))
        .orderBy("month")
    )


def forecast_all(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Fit a forecaster for each of many folders of CSV files, and forecast its coming month."""
    forecasts = forecast_folders(
        read_deliveries(spark, given.root), given.output, given.main_file
    )
    return forecasts.agg(
        F.count_distinct("folder").alias("folders"), F.count("*").alias("rows")
    )


def score(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Score a Parquet table or a CSV file of batches."""
    scored = score_table(
        spark, given.model, given.input, given.output, given.clean_sectors
    )
    return scored.agg(
        F.count("*").alias("n_rows_input"),
        F.count_if("to_predict").alias("n_rows_pred"),
    )


def answer(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Answer a Parquet log of JSON and CSV requests."""
    log = spark.read.parquet(given.log)
    answer_json_requests(log, given.model, f"{given.output}/json")
    score_csv_uploads(log, given.model, f"{given.output}/csv")
    outcomes = spark.read.schema("kind string, status string").json(
        f"{given.output}/*/outcomes"
    )
    return outcomes.groupBy("kind", "status").count().orderBy("kind", "status")


def follow(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Score requests as they arrive in scoring_requests, going on from the last run."""
    log = read_table_stream(spark, given.data_dir, "scoring_requests")
    scorer = RequestScoringJob(log, given.output, given.model)
    scorer.start(given.interval).awaitTermination()
    return scorer.outcomes.snapshot().read().groupBy("status").count()


def jobs(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """List the ready-made jobs."""
    listed = [(name, job.__doc__) for name, job in discover_jobs().items()]
    return create_small_dataframe(spark, listed, "job string, purpose string")


def run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on the housing tables and write its result as Parquet."""
    result = write_parquet(
        discover_jobs()[given.job](spark, given.data_dir), given.output
    )
    return result.agg(F.count("*").alias("rows"))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    parser.add_argument("--verbose", action="store_true", help="log each step")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(action=action)
        for path in paths:
            own.add_argument(path)
        return own

    one = command(build, "folder")
    many = command(build_all, "root", "output")
    training = command(train, "data_dir", "model")
    for own in (one, many, training):
        own.add_argument(
            "--main-file", default=MAIN_FILE, help="the file with the target"
        )
        own.add_argument(
            "--exclude", nargs="*", default=(), help="file names to leave out"
        )
        own.add_argument("--month-format", help="of the side files, such as %%m/%%Y")
    many.add_argument("--csv", action="store_true", help="also write each table as CSV")
    one.add_argument("--output", help="where to write the table as CSV")
    one.add_argument("--on-duplicate", choices=DUPLICATE_POLICIES, default="keep")

    training.add_argument("--candidates", type=int, default=4, help="settings to try")
    training.add_argument(
        "--trees",
        type=int,
        default=Boosting.trees,
        help="when untuned; slower learners get more",
    )
    training.add_argument(
        "--holdout-start",
        type=date.fromisoformat,
        required=True,
        help="such as 2024-01-01",
    )
    command(forecast, "model", "output").add_argument("--horizon", type=int, default=1)
    command(forecast_all, "root", "output").add_argument(
        "--main-file", default=MAIN_FILE
    )
    command(score, "model", "input", "output").add_argument(
        "--clean-sectors",
        action="store_true",
        help="ignore the case and padding of sectors",
    )
    command(answer, "model", "log", "output")
    command(follow, "model", "data_dir", "output").add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )

    command(jobs)
    running = command(run)
    running.add_argument("job", choices=discover_jobs(), metavar="job")
    running.add_argument("data_dir")
    running.add_argument("output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print its summary."""
    given = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(
        logging.INFO if given.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session()
    given.action(spark, given).show(n=100, truncate=False)
