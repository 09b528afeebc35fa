"""Command-line interface: run ``python -m roomtide <command> ...``, or pass the same arguments to spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roomtide import plans
from roomtide.jobs import forecast as forecast_jobs
from roomtide.jobs import ingest as ingest_jobs
from roomtide.jobs import reports, serving
from roomtide.jobs.feature_table import FeatureTable
from roomtide.jobs.forecast import read_readings
from roomtide.jobs.nightly import run_nightly_cycle
from roomtide.session import build_session
from roomtide.sources.tables import load_device_locations, load_readings, read_parquet
from roomtide.sources.versioned import publish
from roomtide.streaming import forecasts, hourly, live, retraining
from roomtide.streaming.feeds import read_stream

SENSOR_READING_STREAMS = {
    "hourly-rollup": hourly.HourlyRollup,
    "hourly-panel": hourly.HourlyPanel,
    "unexpected-activity": hourly.UnexpectedActivity,
    "sessions": live.OccupancySessions,
    "device-status": live.DeviceStatus,
    "rate-forecast": forecasts.RateForecast,
    "retraining": retraining.ModelRetraining,
}
STREAMS = (
    *SENSOR_READING_STREAMS,
    "building-occupancy",
    "forecast-scoring",
    "request-answers",
)


def forecast(
    spark: SparkSession,
    cutoff: str,
    readings: str,
    output: str,
    multiline: bool = False,
) -> None:
    """Train the default random forest and publish a 24-hour CSV forecast. --multiline allows line breaks in names."""
    forecast_jobs.run_forecast(spark, cutoff, readings, output, multiline=multiline)
    print(output)


def baseline(
    spark: SparkSession,
    cutoff: str,
    readings: str,
    output: str,
    multiline: bool = False,
) -> None:
    """Publish the random baseline forecast as CSV."""
    forecast_jobs.run_random_baseline(spark, cutoff, readings, output, multiline)
    print(output)


def train(spark: SparkSession, cutoff: str, readings: str, model: str) -> None:
    """Train and save the default random forest."""
    forecast_jobs.train_model(read_readings(spark, readings), cutoff, model)


def score(
    spark: SparkSession, cutoff: str, readings: str, model: str, output: str
) -> None:
    """Publish the occupancy probabilities predicted by a saved model."""
    forecast_jobs.score_with_saved_model(
        read_readings(spark, readings), cutoff, model, output
    )


def explore(spark: SparkSession, readings: str, output: str) -> None:
    """Show a column summary of the readings and publish their value counts and activity matrices."""
    reports.explore_readings(read_readings(spark, readings), output).show()


def evaluate(spark: SparkSession, readings: str, output: str) -> None:
    """Show the holdout ROC AUC of the calendar-only random forest and publish the holdout rows and ROC curve."""
    reports.evaluate_model(read_readings(spark, readings), output).show()


def features(spark: SparkSession, cutoff: str, readings: str, table: str) -> None:
    """Build and store the feature table for a cutoff."""
    FeatureTable(spark, table).build(read_readings(spark, readings), cutoff)


def refresh(spark: SparkSession, late_readings: str, table: str) -> None:
    """Update a stored feature table with late-arriving readings and show some of the changed rows."""
    FeatureTable(spark, table).apply_late_readings(
        read_readings(spark, late_readings)
    ).show()


def ingest(spark: SparkSession, upload_lines: str, store: str) -> None:
    """Ingest newly uploaded files and quarantine their invalid lines."""
    ingest_jobs.UploadStore(spark, store).load(
        read_parquet(spark, upload_lines, "activation_lines")
    )


def nightly(
    spark: SparkSession,
    cutoff: str,
    readings: str,
    upload_lines: str,
    work: str,
    output: str,
) -> None:
    """Ingest uploads, rebuild the features, retrain and publish. Rerun to resume an interrupted run."""
    lines = read_parquet(spark, upload_lines, "activation_lines")
    run_nightly_cycle(read_readings(spark, readings), lines, cutoff, work, output)


def backfill(
    spark: SparkSession,
    first_day: str,
    last_day: str,
    readings: str,
    output: str,
    redo: bool = False,
) -> None:
    """Backfill the weekly-rate forecast for each day, skipping completed days unless --redo is set."""
    serving.backfill_daily_forecasts(
        read_readings(spark, readings), first_day, last_day, output, redo
    )


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    state: str,
    every: str | None = None,
    tables: str | None = None,
) -> None:
    """Run a streaming job on the files that land in <landing>/<table name>, once or --every "5 minutes"."""
    if tables is None and job in ("building-occupancy", "request-answers"):
        raise SystemExit(f"{job} needs --tables, the folder of the stored input tables")

    def read_source(name: str = "device_activations") -> DataFrame:
        return read_stream(spark, f"{landing}/{name}", name)

    if job == "building-occupancy":
        query = live.BuildingOccupancy(
            spark, state, load_device_locations(spark, tables)
        ).start(read_source(), every)
    elif job == "forecast-scoring":
        scoring_job = forecasts.ForecastScoringJob(spark, state)
        query = scoring_job.start(
            scoring_job.combine(read_source("submitted_forecasts"), read_source()),
            every,
        )
    elif job == "request-answers":
        response_job = forecasts.RequestResponseJob(
            spark, state, load_readings(spark, tables)
        )
        query = response_job.start(read_source("forecast_requests"), every)
    else:
        query = SENSOR_READING_STREAMS[job](spark, state).start(read_source(), every)
    query.awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a directory of input tables. Show its first rows, or publish all rows to --output."""
    result_df = plans.get_all_queries()[name](spark, data_dir)
    if output:
        publish(result_df, output)
    else:
        result_df.show()


COMMANDS = (
    forecast,
    baseline,
    train,
    score,
    explore,
    evaluate,
    features,
    refresh,
    ingest,
    nightly,
    backfill,
    stream,
    query,
)


def parse(argv: Sequence[str] | None = None) -> tuple[Callable[..., None], dict]:
    """Parse ``argv`` into a command and its keyword arguments. Command parameters with a default become options."""
    choices = {"job": STREAMS, "name": sorted(plans.get_all_queries())}
    parser = argparse.ArgumentParser(
        "roomtide", description="Occupancy analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                allowed = choices.get(name)
                subparser.add_argument(
                    name,
                    metavar=name,
                    choices=allowed,
                    help=allowed and ", ".join(allowed),
                )
            else:
                subparser.add_argument(
                    f"--{name}",
                    action="store_true" if parameter.default is False else "store",
                )
    parsed_args = vars(parser.parse_args(argv))
    return parsed_args.pop("command"), parsed_args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    command, kwargs = parse(argv)
    command(spark or build_session(), **kwargs)
