"""Load: ingest CSV extracts into the raw table without cleaning them."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import array, col, count_distinct, expr, inline, lit, struct

from hazemill.analytics.quality import NULL_AUDIT
from hazemill.functions.fields import (
    parse_number_sql,
    all_numeric_or_missing_sql,
    quoted_name,
)
from hazemill.plans.raw import RESERVED_COLUMNS, raw_table
from hazemill.schema import READING_COLUMNS, READINGS_SCHEMA
from hazemill.session import run_concurrently
from hazemill.sources import extracts
from hazemill.storage import exports
from hazemill.storage.tables import Table
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_ROW_METRICS = ("row_count", "incomplete_rows", "pm25_nulls", "no2_nulls")


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected data. ``columns`` holds the accepted files' headers."""

    row_count: int
    incomplete_rows: int
    pm25_nulls: int
    no2_nulls: int
    files: int
    rejected_files: int
    rejected_lines: int
    columns: tuple[str, ...]

    @property
    def null_cells(self) -> int:
        return self.pm25_nulls + self.no2_nulls


def rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of files and lines rejected by the latest load, each with a reason."""
    return warehouse.table("load_rejects")


def snapshot_folder(warehouse: Warehouse) -> str:
    """Return the folder of the latest load's Parquet snapshot, which has all source columns."""
    return warehouse.export_path("parquet", "landed_readings")


def init_raw_table(warehouse: Warehouse) -> Table:
    """Create an empty raw table with the declared schema, unless the table already exists."""
    table = raw_table(warehouse)
    if table.create_if_absent(READINGS_SCHEMA):
        log.info("created %s", table.folder)
    return table


def load_declared(
    folder: str, warehouse: Warehouse, strict: bool = False
) -> LoadReport:
    """Overwrite the raw table with the eleven declared columns of the extracts in ``folder``.

    Extra columns go to the snapshot only. Invalid files and lines are quarantined; with ``strict``
    they raise :class:`DataError` before any write. A folder with no files also fails before writing.
    """
    with _open_parsed_extracts(warehouse, folder, strict) as parsed_df:
        return _write_load_outputs(
            warehouse,
            parsed_df,
            extracts.select_accepted(parsed_df),
            lambda: _select_with_extra_columns(parsed_df, ()),
        )


def load_inferred(
    folder: str, warehouse: Warehouse, strict: bool = False, keep_text: bool = False
) -> LoadReport:
    """Overwrite the raw table, inferring its schema from all columns of the accepted extracts.

    The timestamp stays a string. Any other column becomes a double if all its values are finite
    numbers. ``keep_text`` also keeps the station id and type as strings, preserving ids like ``007``.
    Rejects are handled as in :func:`load_declared`.
    """
    with _open_parsed_extracts(warehouse, folder, strict) as parsed_df:
        accepted_df = _select_with_extra_columns(
            parsed_df, () if keep_text else ("station_id", "station_type")
        )
        return _write_load_outputs(
            warehouse, parsed_df, accepted_df, lambda: accepted_df
        )


@contextmanager
def _open_parsed_extracts(
    warehouse: Warehouse, folder: str, strict: bool
) -> Iterator[DataFrame]:
    with extracts.held(extracts.read_extracts(warehouse.spark, folder)) as parsed_df:
        if strict:
            extracts.raise_on_rejects(parsed_df)
        yield parsed_df


def _select_with_extra_columns(
    parsed_df: DataFrame, declared_to_infer: Sequence[str]
) -> DataFrame:
    """Select the accepted lines, with a typed column for each of any number of extra headers.

    Spark column names are case-insensitive. Empty or colliding headers are suffixed with
    underscores, and the original header is preserved in the column metadata.
    """
    is_numeric = expr(
        f"bool_and({all_numeric_or_missing_sql({'value': parse_number_sql('value')})})"
    )
    is_numeric_by_header = dict(
        extracts.unpivot_extra_fields(parsed_df, declared_to_infer)
        .groupBy("header")
        .agg(is_numeric)
        .collect()
    )
    used_names = {"", *READING_COLUMNS, *RESERVED_COLUMNS}
    extra_columns = {}
    for header in sorted(is_numeric_by_header.keys() - set(declared_to_infer)):
        name = header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        extra_columns[name] = header
    return extracts.select_with_extra_fields(parsed_df, extra_columns).withColumns(
        {
            name: col(quoted_name(name))
            .cast("double" if is_numeric_by_header.get(header, True) else "string")
            .alias(name, metadata={"header": header})
            for name, header in [
                *zip(declared_to_infer, declared_to_infer),
                *extra_columns.items(),
            ]
        }
    )


def _get_headers(rows: DataFrame) -> list[str]:
    return [field.metadata.get("header", field.name) for field in rows.schema]


def _write_load_outputs(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    rows: DataFrame,
    build_snapshot: Callable[[], DataFrame],
) -> LoadReport:
    target_table = raw_table(warehouse)

    def write_with_metrics(
        table: Table, df: DataFrame, metric_exprs: dict[str, str]
    ) -> dict:
        observation = Observation()
        table.replace(
            df.observe(
                observation,
                *(expr(sql).alias(name) for name, sql in metric_exprs.items()),
            )
        )
        return observation.get

    def write_snapshot() -> list[str]:
        exports.write_parquet(
            snapshot_df := build_snapshot(), snapshot_folder(warehouse)
        )
        return _get_headers(snapshot_df)

    def count_files() -> Row:
        return parsed_df.filter("is_header").agg(count_distinct("file_name")).first()

    reject_exprs = {
        f"rejected_{scope}s": f"count_if(scope = '{scope}')"
        for scope in ("file", "line")
    }
    load_counts, reject_counts, headers, (file_count,) = run_concurrently(
        warehouse.spark,
        lambda: write_with_metrics(
            target_table, rows, {name: NULL_AUDIT[name] for name in _ROW_METRICS}
        ),
        lambda: write_with_metrics(
            rejects_table(warehouse), extracts.select_rejected(parsed_df), reject_exprs
        ),
        write_snapshot,
        count_files,
    )
    warehouse.publish_table(target_table)
    columns = (
        tuple(sorted(headers)) if file_count > reject_counts["rejected_files"] else ()
    )
    report = LoadReport(
        **load_counts, **reject_counts, files=file_count, columns=columns
    )
    log.info("loaded %s: %s", target_table.folder, report)
    return report


def describe_columns(rows: DataFrame) -> DataFrame:
    """Profile each column in one row: position, type, row count, null count and numeric maximum."""
    column_stats = []
    for position, (field, header) in enumerate(zip(rows.schema, _get_headers(rows)), 1):
        name = quoted_name(field.name)
        dtype = field.dataType.simpleString()
        column_stats.append(
            struct(
                lit(header).alias("column_name"),
                expr(f"{position} as column_position"),
                expr(f"'{dtype}' as data_type"),
                expr("count(*) as row_count"),
                expr(f"count_if({name} is null) as null_count"),
                expr(
                    f"{f'max({name})' if dtype == 'double' else 'double(null)'} as max_value"
                ),
            )
        )
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))
