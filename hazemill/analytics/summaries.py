"""Published summaries: by day, by hour of day, by station and for the whole network."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, struct

from hazemill.functions.numeric import percent_sql, rounded_sql
from hazemill.operators import tallies
from hazemill.operators.readings import parse_timestamps
from hazemill.operators.tallies import band_count_sql, mean_sql
from hazemill.rules import (
    GOOD,
    HAZARDOUS,
    MODERATE,
    SCHEDULED_RULES,
    STANDARD_RULES,
    UNHEALTHY,
    VERY_UNHEALTHY,
    HealthBand,
    ScoringRules,
)
from hazemill.schema import KEY_POLLUTANTS
from hazemill.storage.scratch import checkpoint

_CALENDAR_KEYS = {
    "date": "cast(timestamp as date)",
    "hour": "cast(hour(timestamp) as bigint)",
}


@dataclass(frozen=True)
class Summary:
    """Metrics per group of readings, defined once as SQL over the group's aggregates.

    The same definition runs directly on raw readings, as a view over the enriched table, and on
    stored aggregates maintained by a stream. Null keys form groups and duplicate rows are counted.
    """

    name: str
    keys: tuple[str, ...]
    figures: dict[str, str]
    rules: ScoringRules = STANDARD_RULES
    measures: tuple[str, ...] = ("pm25",)
    ordered: bool = False

    def add_keys(self, readings: DataFrame) -> DataFrame:
        """Add this summary's calendar grouping keys to raw readings."""
        keys = {
            key: expr(sql) for key, sql in _CALENDAR_KEYS.items() if key in self.keys
        }
        return parse_timestamps(readings).withColumns(keys) if keys else readings

    def of_raw(self, readings: DataFrame) -> DataFrame:
        """Compute the summary from raw readings in one scan, without enriching them."""
        keyed = self.add_keys(readings)
        return self.of_tallies(
            tallies.aggregate_with_imputation(
                keyed, self.keys, self.rules, self.measures
            )
        )

    def of_enriched(self, enriched: DataFrame) -> DataFrame:
        """Compute the summary from readings enriched under the same rules."""
        return enriched.sparkSession.sql(self.view_sql("{enriched}"), enriched=enriched)

    def of_tallies(self, imputed: DataFrame, *extra_columns: str) -> DataFrame:
        """Compute the summary from imputed aggregates, one row per group, plus ``extra_columns``."""
        result = imputed.selectExpr(*self._columns(), *extra_columns)
        return (
            result.orderBy(*map(asc_nulls_last, self.keys)) if self.ordered else result
        )

    def restatable(self, unimputed: DataFrame) -> DataFrame:
        """Compute the summary from unimputed aggregates, retaining them in a ``tally`` struct."""
        columns = tallies.aggregates_sql(self.measures)
        imputed = tallies.impute_aggregates(
            unimputed.withColumn("tally", struct(*columns)), self.rules
        )
        return self.of_tallies(imputed, "tally")

    def restate(self, stored: DataFrame, new_aggregates: DataFrame) -> DataFrame:
        """Merge new unimputed aggregates into :meth:`restatable` rows and recompute the metrics."""
        combined = stored.select(*self.keys, "tally.*").unionByName(new_aggregates)
        return self.restatable(
            tallies.merge_aggregates(combined, self.keys, self.measures)
        )

    def view_sql(self, enriched_table: str) -> str:
        """Build the summary query over a table enriched under the same rules."""
        # Reference stored columns directly so that a filter on the view's date prunes partitions.
        keys = {
            k: k if k in self.rules.derived else _CALENDAR_KEYS.get(k, k)
            for k in self.keys
        }
        columns = keys | tallies.aggregates_sql(self.measures)
        order = ", ".join(f"{key} nulls last" for key in self.keys)
        return f"""
            select {", ".join(self._columns())}
            from (
                select {", ".join(f"{sql} as {name}" for name, sql in columns.items())}
                from {enriched_table}
                group by all
            )
            {f"order by {order}" if self.ordered else ""}"""

    def _columns(self) -> list[str]:
        return [*self.keys, *(f"{sql} as {name}" for name, sql in self.figures.items())]


def band_percent_sql(first: HealthBand, last: HealthBand | None = None) -> str:
    """Build SQL for the percentage of a group's readings in a range of bands, to one decimal."""
    return rounded_sql(percent_sql(band_count_sql(first, last), "readings"), 1)


def _rounded_mean_sql(measure: str, scale: int = 2) -> str:
    return rounded_sql(mean_sql(measure), scale)


DAILY_STATS = Summary(
    name="daily_stats",
    keys=("date", "station_id", "station_type"),
    measures=KEY_POLLUTANTS,
    figures={
        "avg_pm25": _rounded_mean_sql("pm25"),
        "max_pm25": rounded_sql("pm25_max", 2),
        "min_pm25": rounded_sql("pm25_min", 2),
        "avg_pm10": _rounded_mean_sql("pm10"),
        "avg_no2": _rounded_mean_sql("no2"),
        "avg_o3": _rounded_mean_sql("o3"),
        "avg_aqi": _rounded_mean_sql("aqi"),
        "max_aqi": rounded_sql("aqi_max", 2),
        "measurements": "readings",
        "good_hours": band_count_sql(GOOD),
        "unhealthy_hours": band_count_sql(UNHEALTHY, HAZARDOUS),
    },
)

HOURLY_PATTERNS = Summary(
    name="hourly_patterns",
    keys=("hour",),
    measures=KEY_POLLUTANTS,
    figures={
        f"avg_{name}": _rounded_mean_sql(name) for name in (*KEY_POLLUTANTS, "aqi")
    }
    | {"measurements": "readings"},
    ordered=True,
)

STATION_SUMMARY = Summary(
    name="station_summary",
    keys=("station_id", "station_type"),
    figures={
        "avg_pm25": _rounded_mean_sql("pm25"),
        "avg_aqi": _rounded_mean_sql("aqi"),
        "max_aqi": rounded_sql("aqi_max", 2),
        "total_measurements": "readings",
        "pct_good": band_percent_sql(GOOD),
        # Unlike the other summaries, this one does not count the Hazardous band as unhealthy.
        "pct_unhealthy": band_percent_sql(UNHEALTHY, VERY_UNHEALTHY),
    },
)

HOURLY_PATTERNS_SCHEDULED = Summary(
    name="hourly_patterns_scheduled",
    keys=("hour",),
    rules=SCHEDULED_RULES,
    measures=SCHEDULED_RULES.filled,
    figures={
        f"avg_{name}": mean_sql(name) for name in (*SCHEDULED_RULES.filled, "aqi")
    },
    ordered=True,
)

STATION_SUMMARY_SCHEDULED = Summary(
    name="station_summary_scheduled",
    keys=("station_id", "station_type"),
    rules=SCHEDULED_RULES,
    figures={
        "avg_pm25": _rounded_mean_sql("pm25", 1),
        "avg_aqi": _rounded_mean_sql("aqi", 1),
        "max_aqi": rounded_sql("aqi_max", 0),
        "good_pct": band_percent_sql(GOOD),
        "unhealthy_pct": band_percent_sql(UNHEALTHY, HAZARDOUS),
    },
)

STANDARD_VIEWS = (DAILY_STATS, HOURLY_PATTERNS, STATION_SUMMARY)
SCHEDULED_VIEWS = (HOURLY_PATTERNS_SCHEDULED, STATION_SUMMARY_SCHEDULED)

_NETWORK_METRICS = {
    "total_records": "readings",
    "total_days": "days",
    "total_stations": "stations",
    "avg_pm25": _rounded_mean_sql("pm25"),
    "max_pm25": rounded_sql("pm25_max", 2),
    "avg_aqi": _rounded_mean_sql("aqi"),
    "max_aqi": rounded_sql("aqi_max", 2),
    "pct_good": band_percent_sql(GOOD),
    "pct_moderate": band_percent_sql(MODERATE),
    "pct_unhealthy": band_percent_sql(UNHEALTHY, HAZARDOUS),
}


def _aggregate_network_metrics(station_days: DataFrame) -> DataFrame:
    totals = station_days.selectExpr(
        *tallies.merge_aggregates_sql(),
        "count(distinct date) as days",
        "count(distinct station_id) as stations",
    )
    return totals.selectExpr(
        *(f"{sql} as {name}" for name, sql in _NETWORK_METRICS.items())
    )


def network_summary(readings: DataFrame) -> DataFrame:
    """Compute one row of ten network-wide metrics from raw readings, under the standard rules."""
    keyed = DAILY_STATS.add_keys(readings)
    return _aggregate_network_metrics(
        tallies.aggregate_with_imputation(keyed, ["station_id", "date"])
    )


def station_day_summaries(
    enriched: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the daily and station views by name, and the network summary, from one table scan."""
    daily_aggregates = checkpoint(
        tallies.aggregate_scored(enriched, DAILY_STATS.keys, DAILY_STATS.measures)
    )
    station_aggregates = tallies.merge_aggregates(
        daily_aggregates, STATION_SUMMARY.keys
    )
    views = {
        DAILY_STATS.name: DAILY_STATS.of_tallies(daily_aggregates),
        STATION_SUMMARY.name: STATION_SUMMARY.of_tallies(station_aggregates),
    }
    return views, _aggregate_network_metrics(daily_aggregates)
