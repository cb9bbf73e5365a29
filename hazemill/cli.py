"""Command-line interface with a subcommand for each job and one for running built-in queries."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazemill.analytics import summaries
from hazemill.errors import TableNotReady
from hazemill.functions.clock import Period, parse_date
from hazemill.models.forecast import HourlyForecast, UnhealthyDayWarning
from hazemill.models.gaps import GapModel
from hazemill.models.station_types import TypeClassifier, listed_station_features
from hazemill.operators.readings import parse_valid_readings
from hazemill.plans import (
    assurance,
    cleanse,
    elt,
    extract,
    load,
    raw,
    transform,
    validate,
)
from hazemill.plans.corrections import CorrectedReadings
from hazemill.plans.deliveries import DeliveredReadings
from hazemill.plans.refresh import DailyMetrics
from hazemill.queries import REPORTING_PERIOD
from hazemill.queries.catalog import get_all_queries
from hazemill.rules import PRESETS, STANDARD_RULES
from hazemill.session import build_session
from hazemill.sources.datasets import Network
from hazemill.sources.specs import read_specs
from hazemill.storage import exports
from hazemill.storage.warehouse import Warehouse
from hazemill.streaming import districts, ingest, stations
from hazemill.streaming.job import FILES_PER_BATCH

log = logging.getLogger("hazemill")

# Each streaming job's class and the static input tables that it requires.
_STREAMS = {
    "extracts": (ingest.ExtractIngest, ()),
    "feed": (ingest.FeedIngest, ()),
    "enrich": (ingest.LiveEnrichment, ("readings",)),
    "hourly": (stations.HourlyStats, ()),
    "status": (stations.StationStatus, ()),
    "summary": (stations.StationSummary, ()),
    "silence": (stations.SilenceAlerts, ()),
    "rolling": (districts.RollingLevels, ("stations",)),
    "advisories": (districts.Advisories, ("stations",)),
}
_FORECASTS = {"hourly_forecast": HourlyForecast, "day_warning": UnhealthyDayWarning}

# argparse settings by command parameter name. Parameters without a default are required options.
_OPTIONS = {
    "warehouse": {"help": "output root for tables, exports and job state"},
    "data": {"help": "folder of input tables"},
    "landing": {"help": "folder in which files arrive"},
    "rules": {"choices": PRESETS},
    "strict": {
        "action": "store_true",
        "help": "fail on bad data instead of setting it aside",
    },
    "infer": {"action": "store_true", "help": "keep all columns and infer their types"},
    "date": {"help": "only this date, as yyyy-MM-dd"},
    "start": {"type": parse_date, "help": "first date, as yyyy-MM-dd"},
    "before": {
        "type": parse_date,
        "help": "first date not to learn from, as yyyy-MM-dd",
    },
    "day": {"type": parse_date, "help": "date to forecast, as yyyy-MM-dd"},
    "days": {"type": int},
    "job": {"choices": _STREAMS},
    "files_per_batch": {"type": int},
    "interval": {
        "help": "keep running with this time between batches, such as '1 minute'"
    },
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "see the command list-queries",
    },
    "statement": {"help": "Spark SQL"},
    "output": {
        "help": "write the result to a subfolder of this, instead of showing it"
    },
    "output_format": {"choices": exports.WRITERS},
}


def init(warehouse: Warehouse) -> None:
    """Create an empty raw table if it does not exist."""
    load.init_raw_table(warehouse)


def write_extract(data: Network, warehouse: Warehouse, date: str | None = None) -> None:
    """Write the raw readings as a CSV extract."""
    extract.write_extract(data.readings, warehouse, date)


def load_raw(
    landing: str, warehouse: Warehouse, strict: bool = False, infer: bool = False
) -> None:
    """Overwrite the raw table with the CSV extracts in the landing directory."""
    (load.load_inferred if infer else load.load_declared)(landing, warehouse, strict)


def _read_transform_input(warehouse: Warehouse) -> DataFrame:
    """Refresh and read the corrected table if it exists; otherwise read the raw table."""
    corrected = CorrectedReadings(warehouse, raw.raw_table(warehouse))
    if not corrected.table.exists():
        return raw.raw_table(warehouse).read()
    corrected.apply()
    return corrected.read()


def transform_raw(
    warehouse: Warehouse, rules: str = STANDARD_RULES.name, strict: bool = False
) -> DataFrame:
    """Enrich the raw table, with any corrections, publish the views and write the exports."""
    job = (
        transform.transform_standard
        if rules == STANDARD_RULES.name
        else transform.transform_scheduled
    )
    return job(_read_transform_input(warehouse), warehouse, strict).summary


def validate_layers(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Reconcile the raw table, with any corrections, against the enriched table by date."""
    result = validate.validate_layers(
        warehouse, strict, _read_transform_input(warehouse)
    )
    return result.by_date.orderBy("counts_match", "date")


def run_standard(landing: str, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Load, transform and export under the standard rules."""
    return elt.run_standard(landing, warehouse, strict)


def run_scheduled(
    landing: str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Load, transform and validate under the scheduled rules, resuming any interrupted run."""
    return elt.run_scheduled(landing, warehouse, strict)


def run_log(warehouse: Warehouse) -> DataFrame:
    """Show the scheduled runs, latest first."""
    return elt.run_log(warehouse).read().orderBy("run_number", ascending=False)


def run_incremental(data: Network, warehouse: Warehouse) -> None:
    """Incrementally process live messages, deliveries and corrections into validated analytics."""
    elt.run_incremental(
        warehouse, data.readings, data.messages, data.deliveries, data.corrections
    )


def assure(
    data: Network,
    warehouse: Warehouse,
    start: dt.date = REPORTING_PERIOD.start,
    days: int = REPORTING_PERIOD.days,
) -> None:
    """Publish quality-assured hourly data for a period."""
    inputs = data.readings, data.stations, read_specs(data.measure_specs)
    assurance.publish_assured_record(*inputs, Period(start, days), warehouse)


def quarantine(data: Network, warehouse: Warehouse) -> None:
    """Split the raw readings into valid and quarantined rows."""
    cleanse.quarantine_faults(data.readings, read_specs(data.measure_specs), warehouse)


def resample(data: Network, warehouse: Warehouse) -> None:
    """Resample the readings to one row per station and hour, and write the result."""
    cleanse.resample_hourly(data.readings, warehouse)


def add_messages(data: Network, warehouse: Warehouse) -> None:
    """Append recorded live messages to the raw table, seeding it from stored readings if needed."""
    raw.ensure_partitioned_raw_table(warehouse, data.readings)
    raw.append_messages(warehouse, data.messages)


def merge_deliveries(data: Network, warehouse: Warehouse) -> None:
    """Merge delivered extracts into the raw table, seeding it from stored readings if needed."""
    DeliveredReadings(warehouse, data.readings).apply(data.deliveries)


def apply_corrections(data: Network, warehouse: Warehouse) -> None:
    """Apply corrections to a copy of the raw table, which subsequent transforms read."""
    table = raw.raw_table(warehouse)
    if not table.exists():
        table = raw.ensure_partitioned_raw_table(warehouse, data.readings)
    CorrectedReadings(warehouse, table).apply(data.corrections)


def refresh_daily(data: Network, warehouse: Warehouse) -> None:
    """Update the stored daily metrics with recorded live messages."""
    job = DailyMetrics(warehouse)
    job.start_from(data.readings)
    job.add(data.messages)


def train(data: Network, warehouse: Warehouse, before: dt.date) -> None:
    """Train and save the forecast, imputation and station type models on readings before a date."""
    training_readings = data.readings.filter(f"timestamp < '{before}'")
    GapModel.fit(parse_valid_readings(training_readings, "station_id")).save(
        warehouse.root / "models/gaps"
    )
    features = listed_station_features(training_readings, data.stations)
    TypeClassifier.fit(features).save(warehouse.root / "models/station_types")
    for name, model_class in _FORECASTS.items():
        model_class.fit(data.readings, before).save(warehouse.root / f"models/{name}")


def forecast(data: Network, warehouse: Warehouse, day: dt.date) -> None:
    """Write a day's hourly PM2.5 forecast and probability of unhealthy air from the saved models."""
    for name, model_class in _FORECASTS.items():
        predictions = model_class.load(warehouse.root / f"models/{name}").forecast(
            data.readings, day
        )
        warehouse.table(name).replace(predictions)


def estimate_gaps(data: Network, warehouse: Warehouse) -> None:
    """Impute missing PM2.5 values with the saved model and write the estimates."""
    model = GapModel.load(warehouse.root / "models/gaps")
    missing_pm25 = parse_valid_readings(
        data.readings.filter("pm25 is null"), "station_id"
    )
    warehouse.table("gap_estimates").replace(model.predict(missing_pm25))


def classify_stations(data: Network, warehouse: Warehouse) -> None:
    """Predict missing types of listed stations with the saved model and write the predictions."""
    model = TypeClassifier.load(warehouse.root / "models/station_types")
    features = listed_station_features(
        data.readings, data.stations.filter("station_type is null")
    )
    predictions = model.predict(features).select("station_id", "predicted_type")
    warehouse.table("predicted_types").replace(predictions)


def stream(
    job: str,
    landing: str,
    warehouse: Warehouse,
    data: Network | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class, inputs = _STREAMS[job]
    if inputs and data is None:
        raise ValueError(f"the {job} stream needs --data")
    streaming_job = job_class(warehouse, *(getattr(data, name) for name in inputs))
    if interval:
        streaming_job.start(landing, files_per_batch, interval).awaitTermination()
    return streaming_job.catch_up(landing, files_per_batch)


def query(
    name: str, data: Network, output: str | None = None, output_format: str = "parquet"
) -> DataFrame | None:
    """Run a built-in query."""
    result = get_all_queries()[name](data.spark, data.folder)
    return (
        exports.WRITERS[output_format](result, f"{output}/{name}") if output else result
    )


def sql(statement: str, warehouse: Warehouse) -> DataFrame:
    """Run SQL over the raw table, the enriched table and its views."""
    warehouse.publish_table(raw.raw_table(warehouse))
    is_standard = set(STANDARD_RULES.derived) <= set(
        transform.enriched_table(warehouse).read().columns
    )
    views = summaries.STANDARD_VIEWS if is_standard else summaries.SCHEDULED_VIEWS
    transform.publish_views(warehouse, views)
    return warehouse.spark.sql(statement)


def list_queries() -> None:
    """List the built-in queries."""
    for name, function in sorted(get_all_queries().items()):
        print(f"{name}: {inspect.getdoc(function)}")


_COMMANDS: tuple[Callable, ...] = (
    init,
    write_extract,
    load_raw,
    transform_raw,
    validate_layers,
    run_standard,
    run_scheduled,
    run_log,
    run_incremental,
    assure,
    quarantine,
    resample,
    add_messages,
    merge_deliveries,
    apply_corrections,
    refresh_daily,
    train,
    forecast,
    estimate_gaps,
    classify_stations,
    stream,
    query,
    sql,
    list_queries,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hazemill", description="Air monitoring jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        help_text = inspect.getdoc(function)
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=function)
        for option, parameter in inspect.signature(function).parameters.items():
            required = parameter.default is parameter.empty
            kwargs = {"required": True} if required else {"default": parameter.default}
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option], **kwargs
            )
            if option == "warehouse":
                subparser.add_argument(
                    "--database", help="catalog database to publish tables in"
                )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if its input was rejected."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            _get_or_create_session(), options["warehouse"], options.pop("database")
        )
    if options.get("data"):
        options["data"] = Network(_get_or_create_session(), options["data"])
    try:
        result = options.pop("function")(**options)
    except (ValueError, FileNotFoundError, FileExistsError, TableNotReady) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(50, truncate=60)
    return 0
