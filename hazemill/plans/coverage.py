"""Approximate distinct station counts over any date range, from daily HyperLogLog sketches."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from hazemill.functions import clock
from hazemill.operators.readings import parse_valid_readings
from hazemill.rules import UNHEALTHY_PM25
from hazemill.storage.warehouse import Warehouse

# Log2 of the number of HyperLogLog registers: at most 16 KB per sketch, with about 0.8% error.
SKETCH_BITS = 14


def _coverage_aggregates() -> list[Column]:
    station_counts = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_stations")
        for name in ("reporting", "unhealthy")
    )
    return [expr("coalesce(sum(readings), 0) as readings"), *station_counts]


class CoverageSketches:
    """An exact reading count and two station sketches for each date.

    One sketch covers all reporting stations, the other those that reported unhealthy PM2.5.
    Sketches can be merged without double-counting stations.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table("coverage_sketches")

    def summarise(self, readings: DataFrame) -> None:
        """Upsert a summary for each date in ``readings``, which must contain complete days."""
        station_hash = xxhash64("station_id")
        unhealthy_station_hash = when(col("peak") > UNHEALTHY_PM25, station_hash)
        daily_sketches = (
            parse_valid_readings(readings, "station_id")
            .groupBy(clock.date_of().alias("date"), "station_id")
            .agg(count("*").alias("readings"), F.max("pm25").alias("peak"))
            .groupBy("date")
            .agg(
                F.sum("readings").alias("readings"),
                hll_sketch_agg(station_hash, SKETCH_BITS).alias("reporting"),
                hll_sketch_agg(unhealthy_station_hash, SKETCH_BITS).alias("unhealthy"),
            )
        )
        self.table.upsert(daily_sketches, ["date"])

    def between(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Return one row of counts from ``start_date`` to ``end_date``, inclusive."""
        return (
            self.table.read()
            .filter(col("date").between(start_date, end_date))
            .agg(*_coverage_aggregates())
        )

    def by_period(self) -> DataFrame:
        """Return counts per day, per week (starting Monday) and overall."""
        periods_sql = """stack(3, 'day', date, 'week', date - weekday(date), 'all', date(null))
                     as (period, period_start)"""
        with_periods = self.table.read().selectExpr("*", periods_sql)
        return with_periods.groupBy("period", "period_start").agg(
            *_coverage_aggregates()
        )
