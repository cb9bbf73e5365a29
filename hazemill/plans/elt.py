"""End-to-end ELT jobs, from ingestion to published analytics.

The ``source`` of a full refresh is an extract folder, or readings that are first written to one.
All three jobs rebuild the enriched table: a new reading changes its station's mean, and therefore
every value previously imputed for that station.
"""

import dataclasses
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazemill.analytics.quality import reconcile_layers
from hazemill.errors import DataError, NoExtractsError
from hazemill.plans import extract, load, raw, transform, validate
from hazemill.plans.corrections import CorrectedReadings
from hazemill.plans.deliveries import DeliveredReadings
from hazemill.storage.tables import Table
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 300.0

_LOG_COLUMNS = {
    "run_number": "int",
    "files": "bigint",
    "rejected_files": "bigint",
    "column_names": "string",
    "raw_count": "bigint",
    "analytics_count": "bigint",
    "pm25_nulls": "bigint",
    "no2_nulls": "bigint",
    "avg_aqi": "double",
}


def run_standard(
    source: str | DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Load the extracts, transform them under the standard rules and return the network summary.

    Every output is overwritten, so the job is idempotent and safe to rerun after an interruption.
    """
    _run_extract(source, warehouse)
    load.load_declared(_resolve_source_folder(source, warehouse), warehouse, strict)
    return transform.transform_standard(
        raw.raw_table(warehouse).read(), warehouse, strict
    ).summary


def run_log(warehouse: Warehouse) -> Table:
    """Return the run log table, with one row of metrics per completed scheduled run."""
    return warehouse.table("run_log")


def run_scheduled(
    source: str | DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load, transform and validate under the scheduled rules, and return the layers' totals.

    A run is complete once it is in the :func:`run_log`, and the next call then starts a new one. An
    incomplete run on the same folder resumes at its first incomplete stage, regardless of its age.
    A run that finds no files is logged, changes nothing else and raises ``NoExtractsError``.
    """
    table = raw.raw_table(warehouse)
    folder = _resolve_source_folder(source, warehouse)

    def run_load_stage() -> dict:
        report = load.load_inferred(folder, warehouse, strict, keep_text=True)
        return dataclasses.asdict(report) | {"column_names": ",".join(report.columns)}

    def run_transform_stage() -> dict:
        result = transform.transform_scheduled(table.read(), warehouse, strict)
        return result.summary.first().asDict()

    def run_validate_stage() -> dict:
        result = validate.validate_layers(warehouse, strict=True)
        return {
            "raw_count": result.raw_count,
            "analytics_count": result.analytics_count,
        }

    stages = {
        "extract": lambda: _run_extract(source, warehouse) or {},
        "load": run_load_stage,
        "transform": run_transform_stage,
        "validate": run_validate_stage,
    }
    run = {"run_number": max(run_log(warehouse).last_batch(), 0) + 1, "folder": folder}
    journal_path = warehouse.root / "journal/scheduled_run.json"
    saved_state = journal_path.read_json()
    completed = saved_state["finished"] if saved_state.get("run") == run else {}
    try:
        for name, stage in stages.items():
            journal_path.write_json({"run": run, "finished": completed})
            if name not in completed:
                completed[name] = _run_with_retries(name, stage, retry_delay)
    except NoExtractsError:
        _log_run(warehouse, run | {"files": 0})
        raise
    _log_run(
        warehouse,
        run | completed["load"] | completed["transform"] | completed["validate"],
    )
    return reconcile_layers(table.read(), transform.enriched_table(warehouse).read())


def run_incremental(
    warehouse: Warehouse,
    history: DataFrame | None = None,
    messages: DataFrame | None = None,
    deliveries: DataFrame | None = None,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Apply new data to the raw and corrected tables, then rebuild and validate the enriched table.

    ``history`` seeds the raw table if it does not exist. Inputs may arrive out of order or more
    than once, so an interrupted run can simply be rerun. Returns the enriched table.
    """
    table = raw.ensure_partitioned_raw_table(warehouse, history)
    if messages is not None:
        raw.append_messages(warehouse, messages)
    if deliveries is not None:
        DeliveredReadings(warehouse).apply(deliveries)
    corrected = CorrectedReadings(warehouse, table)
    corrected.apply(corrections)
    transform.store_enriched(corrected.read(), warehouse, by_day=True)
    validate.validate_layers(warehouse, strict=True, source=corrected)
    return transform.enriched_table(warehouse).read()


def _log_run(warehouse: Warehouse, figures: dict) -> None:
    table = run_log(warehouse)
    columns = (
        lit(figures.get(name)).cast(dtype).alias(name)
        for name, dtype in _LOG_COLUMNS.items()
    )
    log_df = table.with_stored(warehouse.spark.range(1).select(*columns))
    table.rewrite(log_df.coalesce(1), batch=figures["run_number"])


def _run_extract(source: str | DataFrame, warehouse: Warehouse) -> None:
    if isinstance(source, DataFrame):
        extract.write_extract(source, warehouse)


def _resolve_source_folder(source: str | DataFrame, warehouse: Warehouse) -> str:
    return (
        extract.extract_folder(warehouse) if isinstance(source, DataFrame) else source
    )


def _run_with_retries(name: str, stage: Callable[[], dict], delay: float) -> dict:
    """Run a stage, retrying on any failure that may be transient."""
    for retries_left in range(MAX_RETRIES, 0, -1):
        try:
            return stage()
        except (DataError, NoExtractsError):
            raise
        except Exception as error:
            log.warning("%s failed (%s); %d retries left", name, error, retries_left)
            time.sleep(delay)
    return stage()
