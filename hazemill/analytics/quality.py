"""Data quality checks: nulls, invalid values, duplicates, extract profiles, layer reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from hazemill.errors import DataError
from hazemill.functions import aqi, clock
from hazemill.functions.numeric import TOLERANCE, double_sql, percent, rounded
from hazemill.functions.planning import estimate_num_partitions
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import unpivot_measures, parse_valid_readings
from hazemill.rules import SCHEDULED_RULES, STANDARD_RULES
from hazemill.schema import KEY_POLLUTANTS, READING_COLUMNS
from hazemill.sources.specs import MeasureSpec

# A reading is incomplete if any of these is null.
REQUIRED_MEASURES = ("pm25", "no2", "o3")
# Pollutants whose null counts the jobs report.
MONITORED_MEASURES = ("pm25", "no2")


def _any_null_sql(columns: Sequence[str]) -> str:
    return " or ".join(f"{name} is null" for name in columns)


# SQL aggregates for the metrics that the stages report on raw readings.
NULL_AUDIT = {
    "row_count": "count(*)",
    **{f"{name}_nulls": f"count_if({name} is null)" for name in REQUIRED_MEASURES},
    "incomplete_rows": f"count_if({_any_null_sql(REQUIRED_MEASURES)})",
    "rows_missing_pm25_or_no2": f"count_if({_any_null_sql(MONITORED_MEASURES)})",
    "null_cells": " + ".join(
        f"count_if({name} is null)" for name in MONITORED_MEASURES
    ),
    "has_rows": "count(*) > 0",
}


def null_audit(
    readings: DataFrame, *metrics: str, require_rows: bool = False
) -> DataFrame:
    """Return one row with the requested :data:`NULL_AUDIT` metrics, or all of them by default.

    With ``require_rows``, an empty table raises :class:`DataError` immediately.
    """
    if require_rows and readings.isEmpty():
        raise DataError("the raw table is empty")
    return readings.selectExpr(
        *(f"{NULL_AUDIT[name]} as {name}" for name in metrics or NULL_AUDIT)
    )


def incomplete_rows(
    readings: DataFrame, columns: Sequence[str] = REQUIRED_MEASURES
) -> DataFrame:
    """Return readings with a null in any of ``columns``, listing the null columns in ``missing``."""
    null_names_sql = ", ".join(
        f"if({name} is null, '{name}', null)" for name in columns
    )
    incomplete_df = readings.filter(_any_null_sql(columns))
    return incomplete_df.selectExpr("*", f"concat_ws(',', {null_names_sql}) as missing")


def add_faults(readings: DataFrame, specs: Mapping[str, MeasureSpec]) -> DataFrame:
    """Add ``faults``, listing columns with a null station id, invalid timestamp or implausible value.

    It is an empty string for a valid reading. Null measures are not faults.
    """
    fault_conditions = {
        "station_id": col("station_id").isNull(),
        "timestamp": clock.parse_timestamp().isNull(),
    }
    fault_conditions |= {
        name: expr(f"not {spec.plausible_sql()}") for name, spec in specs.items()
    }
    fault_names = (
        when(condition, name) for name, condition in fault_conditions.items()
    )
    return readings.withColumn("faults", concat_ws(",", *fault_names))


def extract_profile(parsed_lines: DataFrame) -> DataFrame:
    """Profile each extract: valid and rejected line counts, date range, stations and null counts.

    Takes the parsed lines from :mod:`hazemill.sources.extracts`.
    """
    station_stats_df = parsed_lines.groupBy(
        "file_name", "is_header", col("problem").isNull().alias("sound"), "station_id"
    ).agg(
        count("*").alias("lines"),
        F.min(clock.parse_timestamp()).alias("first_at"),
        F.max(clock.parse_timestamp()).alias("last_at"),
        *(
            expr(f"count_if({name} is null) as {name}_nulls")
            for name in MONITORED_MEASURES
        ),
    )
    valid_filter_sql = "filter (where sound and not is_header)"
    valid_count_sql = f"coalesce(sum(lines) {valid_filter_sql}, 0)"
    is_accepted_sql = "bool_or(sound and is_header)"
    agg_exprs = (
        f"{is_accepted_sql} as accepted",
        f"{valid_count_sql} as row_count",
        f"if({is_accepted_sql}, sum(lines) - {valid_count_sql} - 1, 0) as rejected_lines",
        f"date(min(first_at) {valid_filter_sql}) as first_date",
        f"date(max(last_at) {valid_filter_sql}) as last_date",
        f"array_join(sort_array(collect_list(station_id) {valid_filter_sql}), ',') as stations",
        *(
            f"coalesce(sum({name}_nulls) {valid_filter_sql}, 0) as {name}_nulls"
            for name in MONITORED_MEASURES
        ),
    )
    return station_stats_df.groupBy("file_name").agg(*map(expr, agg_exprs))


def imputation_audit(
    readings: DataFrame, measures: Sequence[str] = KEY_POLLUTANTS
) -> DataFrame:
    """Count the values measured, imputed and left null for each station and measure."""
    station_stats_df = readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        *(
            expr(f"{agg}({m}) as {m}_{agg}")
            for m in measures
            for agg in ("count", "avg")
        ),
    )
    return unpivot_measures(
        station_stats_df,
        ["station_id"],
        measures,
        measured="{m}_count",
        fill_value="{m}_avg",
        filled="if({m}_count > 0, readings - {m}_count, 0)",
        left_null="if({m}_count > 0, 0, readings)",
    )


def imputation_error(readings: DataFrame) -> DataFrame:
    """Estimate each station's PM2.5 imputation error by leave-one-out validation.

    Each measured value is compared with the mean of the station's other values, which would be
    imputed if it were null. ``pct_wrong_band`` is how often that would change the health band.
    """
    measured_df = readings.filter("pm25 is not null").select("station_id", "pm25")
    totals_df = measured_df.groupBy("station_id").agg(
        F.sum("pm25").alias("total"), count("*").alias("n")
    )
    thresholds = [
        double_sql(pm25 + TOLERANCE) for pm25, _ in STANDARD_RULES.curve[1:-1]
    ]
    band_mismatch_sql = " or ".join(
        f"(pm25 > {threshold}) != (fill > {threshold})" for threshold in thresholds
    )
    return (
        Lookup(totals_df.filter("n > 1"), ["station_id"], match_nulls=True)
        .attach(measured_df, "inner")
        .withColumn("fill", expr("(total - pm25) / (n - 1)"))
        .groupBy("station_id")
        .agg(
            count("*").alias("measured"),
            expr("avg(abs(fill - pm25)) as mean_abs_error"),
            percent(f"count_if({band_mismatch_sql})", "count(*)").alias(
                "pct_wrong_band"
            ),
        )
    )


def scoring_disagreement(readings: DataFrame) -> DataFrame:
    """Cross-tabulate health bands under the standard and scheduled rules, by station type.

    Both presets agree on every measured value, so readings are pre-aggregated by band, with one
    extra group for each station's nulls, and only those groups are scored under both presets.
    """
    measured_band = when(col("pm25").isNotNull(), aqi.health_category())
    band_totals_df = (
        readings.withColumn(
            "aqi", aqi.concentration_to_aqi("pm25", STANDARD_RULES.curve)
        )
        .groupBy("station_id", "station_type", measured_band.alias("band"))
        .agg(
            count("*").alias("rows"),
            count("pm25").alias("n"),
            F.sum("pm25").alias("total"),
        )
    )
    station_window = Window.partitionBy("station_id")
    station_mean = try_divide(
        F.sum("total").over(station_window), F.sum("n").over(station_window)
    )
    scored_df = band_totals_df.withColumn("mean", station_mean).withColumns(
        {
            "standard": aqi.concentration_to_aqi("mean", STANDARD_RULES.curve),
            "scheduled": aqi.concentration_to_aqi("0D", SCHEDULED_RULES.curve),
        }
    )
    pair_counts_df = scored_df.groupBy(
        "station_type",
        coalesce("band", aqi.health_category("standard")).alias("standard_category"),
        coalesce("band", aqi.health_category("scheduled")).alias("scheduled_category"),
    ).agg(F.sum("rows").alias("readings"))
    pct_of_type_sql = "100D * readings / sum(readings) over (partition by station_type)"
    return pair_counts_df.withColumn("pct_of_type", expr(pct_of_type_sql))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate (station, timestamp) keys. ``versions`` is 1 for exact duplicates."""
    versions_df = (
        readings.filter("station_id is not null")
        .repartition(estimate_num_partitions(readings), "station_id", "timestamp")
        .groupBy(*READING_COLUMNS)
        .count()
    )
    key_stats_df = versions_df.groupBy("station_id", "timestamp").agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        F.min("pm25").alias("min_pm25"),
        F.max("pm25").alias("max_pm25"),
    )
    # A valid timestamp has one string form, so group on the raw string and parse only duplicates.
    return parse_valid_readings(key_stats_df.filter("copies > 1"))


def station_registry_check(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each registered or reporting station as unlisted, silent, type_mismatch or ok.

    An unlisted id gets a ``likely_id`` if it matches a registered id once trimmed and uppercased.
    """
    identified_df = readings.filter("station_id is not null")
    reported_df = identified_df.groupBy("station_id", "station_type").count()
    registry_df = stations.selectExpr(
        "station_id", "station_type as listed_type", "true as listed"
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    normalised_id_sql = f"translate(trim(station_id), '{letters}', '{letters.upper()}')"
    return (
        reported_df.join(registry_df, "station_id", "full")
        .groupBy("station_id", "listed")
        .agg(
            expr("coalesce(sum(count), 0) as readings"),
            expr("sum(if(station_type != listed_type, count, 0)) as mismatched"),
        )
        .join(
            stations.selectExpr("station_id as match"),
            expr(f"match = {normalised_id_sql}"),
            "left",
        )
        .selectExpr(
            "station_id",
            "readings",
            "mismatched",
            """case when listed is null then 'unlisted'
                    when readings = 0 then 'silent'
                    when mismatched > 0 then 'type_mismatch'
                    else 'ok' end as status""",
            "if(listed is null, match, null) as likely_id",
        )
    )


def transform_stats(enriched: DataFrame) -> DataFrame:
    """Return one row with the count and mean AQI of the enriched readings."""
    return enriched.agg(
        count("*").alias("total_records"), rounded("avg(aqi)", 2).alias("avg_aqi")
    )


def reconcile_layers(
    raw: DataFrame, enriched: DataFrame, by_date: bool = False, counted: bool = False
) -> DataFrame:
    """Compare raw and enriched row counts, overall or by date, and flag whether they match.

    Also reports raw null counts and the enriched mean AQI. With ``counted``, the inputs are
    pre-aggregated and the AQI is null: both have ``date`` and ``rows``, with any number of partial
    counts per date, and ``raw`` also has each monitored measure's non-null count under its name.
    """
    if counted:
        enriched = enriched.withColumn("aqi", lit(None).cast("double"))
    else:
        unit_count = lit(1).alias("rows")
        non_null_flags = (
            col(name).isNotNull().cast("int").alias(name) for name in MONITORED_MEASURES
        )
        raw = raw.select(
            clock.parse_timestamp().cast("date").alias("date"),
            unit_count,
            *non_null_flags,
        )
        enriched = enriched.select(clock.date_of().alias("date"), unit_count, "aqi")
    raw_count_sql, analytics_count_sql = (
        f"coalesce(sum({name}), 0)" for name in ("rows", "scored")
    )
    raw_null_exprs = [f"coalesce(sum(rows - {name}), 0)" for name in MONITORED_MEASURES]
    return (
        raw.unionByName(
            enriched.withColumnRenamed("rows", "scored"), allowMissingColumns=True
        )
        .groupBy(*(["date"] if by_date else []))
        .agg(
            expr(f"{raw_count_sql} as raw_count"),
            expr(f"{raw_null_exprs[0]} as raw_pm25_nulls"),
            expr(f"{' + '.join(raw_null_exprs)} as raw_null_cells"),
            expr(f"{analytics_count_sql} as analytics_count"),
            expr(f"{raw_count_sql} = {analytics_count_sql} as counts_match"),
            rounded("avg(aqi)", 2).alias("avg_aqi"),
        )
    )
