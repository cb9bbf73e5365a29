"""Build the quality-assured hourly record: withhold suspect values, impute gaps, add flags."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from hazemill.functions import clock
from hazemill.functions.planning import estimate_num_partitions
from hazemill.operators.profiles import cross_join_dates
from hazemill.operators.readings import (
    conform_to_schema,
    unpivot_measures,
    parse_valid_readings,
)
from hazemill.schema import KEY_POLLUTANTS
from hazemill.session import run_concurrently
from hazemill.sources.specs import MeasureSpec
from hazemill.storage.scratch import materialise_as_parquet
from hazemill.storage.tables import Table
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# A sensor is stuck if it reports the same non-zero value for this many consecutive hours.
STUCK_HOURS = 6
# A gap is linearly interpolated if the measured hours around it are at most this far apart.
INTERPOLATION_SPAN_HOURS = 7

_STATION_WINDOW_SQL = "partition by station_id order by hour_number"


@dataclass(frozen=True)
class AssuredRecord:
    """The published record, its ``withheld`` values, and hour counts by measure and flag."""

    record: Table
    withheld: Table
    hours: dict[tuple[str, str], int]


def publish_assured_record(
    readings: DataFrame,
    stations: DataFrame,
    specs: Mapping[str, MeasureSpec],
    period: clock.Period,
    warehouse: Warehouse,
) -> AssuredRecord:
    """Overwrite the record with one row per listed station and hour of the period.

    Identical rows are deduplicated. Each key pollutant's flag gives the source of its value:
    ``measured``, ``interpolated``, ``station_mean`` (over the measured hours) or ``missing``.
    """
    valid_readings = parse_valid_readings(
        conform_to_schema(readings).filter(period.covers()), "station_id"
    )
    plausibility_checks = {
        m: specs[m].plausible_sql() if m in specs else "true" for m in KEY_POLLUTANTS
    }
    num_partitions = max(
        estimate_num_partitions(readings),
        estimate_num_partitions(stations, period.hours),
    )
    grid = _build_hourly_grid(
        valid_readings, stations, plausibility_checks, period, num_partitions
    )
    hourly = materialise_as_parquet(_impute_gaps(_mask_stuck_values(grid)), "hours")
    record_table = warehouse.table("assured_record")
    withheld_table = warehouse.table("withheld_values")
    output_cols = (name for m in KEY_POLLUTANTS for name in (m, f"{m}_flag"))
    by_flag = unpivot_measures(hourly, [], KEY_POLLUTANTS, flag="{m}_flag").groupBy(
        "measure_name", "flag"
    )
    *_, flag_counts = run_concurrently(
        warehouse.spark,
        lambda: record_table.replace(
            hourly.select("station_id", "hour_start", *output_cols)
        ),
        lambda: withheld_table.replace(
            _get_withheld_values(valid_readings, hourly, plausibility_checks)
        ),
        by_flag.count().collect,
    )
    result = AssuredRecord(
        record_table,
        withheld_table,
        {(m, flag): n for m, flag, n in sorted(flag_counts)},
    )
    log.info("published %s: %s", record_table.folder, result.hours)
    return result


def _add_pollutant_columns(df: DataFrame, **templates: str) -> DataFrame:
    """Add ``<measure>_<name>`` per key pollutant from SQL templates with ``{m}`` as the measure."""
    named_exprs = (
        (f"{m}_{name}", sql.format(m=m))
        for m in KEY_POLLUTANTS
        for name, sql in templates.items()
    )
    return df.selectExpr("*", *(f"{sql} as {name}" for name, sql in named_exprs))


def _build_hourly_grid(
    readings: DataFrame,
    stations: DataFrame,
    plausibility_checks: dict[str, str],
    period: clock.Period,
    num_partitions: int,
) -> DataFrame:
    """Return every station-hour with the mean of its plausible values and their level if constant.

    One shuffle of the readings covers deduplication, aggregation and the calendar join. The
    calendar bounds the rows per station, so all downstream windows share one sort by station.
    """
    agg_exprs = []
    for m, check in plausibility_checks.items():
        mean_sql, min_sql, max_sql = (
            f"{agg}({m}) filter (where {check})" for agg in ("avg", "min", "max")
        )
        agg_exprs += [
            f"{mean_sql} as {m}_mean",
            f"if({min_sql} = {max_sql}, nullif({min_sql}, 0), null) as {m}_level",
        ]
    keys = ["station_id", "hour_number"]
    partitioned = readings.withColumn("hour_number", clock.hour_number()).repartition(
        num_partitions, *keys
    )
    hourly_stats = partitioned.distinct().groupBy(*keys).agg(*map(expr, agg_exprs))
    explode_hours_sql = "explode(sequence(unix_date(date) * 24, unix_date(date) * 24 + 23)) as hour_number"
    grid = cross_join_dates(stations.select("station_id"), period).selectExpr(
        "station_id", explode_hours_sql
    )
    return grid.join(hourly_stats, keys, "left").repartition(
        num_partitions, "station_id"
    )


def _mask_stuck_values(hourly: DataFrame) -> DataFrame:
    """Split each hourly mean into mutually exclusive ``_stuck`` and ``_measured`` columns."""
    trailing_window = f"over ({_STATION_WINDOW_SQL} rows between {STUCK_HOURS - 1} preceding and current row)"
    leading_window = f"over ({_STATION_WINDOW_SQL} rows between current row and {STUCK_HOURS - 1} following)"
    count_sql, min_sql, max_sql = (
        f"{agg}({{m}}_level) {trailing_window}" for agg in ("count", "min", "max")
    )
    ends_run = f"{count_sql} = {STUCK_HOURS} and {min_sql} = {max_sql}"
    flagged = _add_pollutant_columns(
        _add_pollutant_columns(hourly, ends_run=ends_run),
        in_run=f"max({{m}}_ends_run) {leading_window}",
    )
    return _add_pollutant_columns(
        flagged,
        stuck="if({m}_in_run, {m}_level, null)",
        measured="if({m}_in_run, null, {m}_mean)",
    )


def _impute_gaps(hourly: DataFrame) -> DataFrame:
    with_points = _add_pollutant_columns(
        hourly,
        point="if({m}_measured is null, null, struct(hour_number, {m}_measured as value))",
    )
    with_neighbours = _add_pollutant_columns(
        with_points,
        last=f"lag({{m}}_point) ignore nulls over ({_STATION_WINDOW_SQL})",
        next=f"lead({{m}}_point) ignore nulls over ({_STATION_WINDOW_SQL})",
        usual="avg({m}_measured) over (partition by station_id)",
    )
    span_sql = "({m}_next.hour_number - {m}_last.hour_number)"
    numerator_sql = (
        "({m}_next.value - {m}_last.value) * (hour_number - {m}_last.hour_number)"
    )
    interpolated = _add_pollutant_columns(
        with_neighbours,
        line=f"if({span_sql} <= {INTERPOLATION_SPAN_HOURS}, {{m}}_last.value + {numerator_sql} / {span_sql}, null)",
    )
    flag_sql = """case when {m}_measured is not null then 'measured'
                   when {m}_line is not null then 'interpolated'
                   when {m}_usual is not null then 'station_mean' else 'missing' end"""
    return _add_pollutant_columns(interpolated, flag=flag_sql).select(
        "station_id",
        clock.hour_start().alias("hour_start"),
        *(
            coalesce(f"{m}_measured", f"{m}_line", f"{m}_usual").alias(m)
            for m in KEY_POLLUTANTS
        ),
        *(f"{m}_{suffix}" for m in KEY_POLLUTANTS for suffix in ("flag", "stuck")),
    )


def _get_withheld_values(
    readings: DataFrame, hourly: DataFrame, plausibility_checks: dict[str, str]
) -> DataFrame:
    """Return implausible values at their own timestamp and stuck values at their hour's start."""
    faulty = readings.filter(
        " or ".join(f"not ({check})" for check in plausibility_checks.values())
    ).distinct()
    implausible_wide = faulty.withColumns(
        {m: expr(f"if({check}, null, {m})") for m, check in plausibility_checks.items()}
    )
    implausible = unpivot_measures(
        implausible_wide,
        ["station_id", "timestamp"],
        KEY_POLLUTANTS,
        value="{m}",
        reason="'implausible'",
    )
    stuck = unpivot_measures(
        hourly,
        ["station_id", "hour_start"],
        KEY_POLLUTANTS,
        value="{m}_stuck",
        reason="'stuck'",
    )
    return implausible.union(stuck).filter("value is not null")
