"""Apply corrections to a stored copy of the readings and report what they change."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, struct

from hazemill.functions import clock
from hazemill.functions.numeric import rounded
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import (
    add_date,
    conform_to_schema,
    parse_valid_readings,
)
from hazemill.schema import CORRECTIONS_SCHEMA, READING_COLUMNS
from hazemill.storage.tables import (
    DAY_COLUMN,
    Table,
    collect_distinct_days,
    rebalance_by_day,
    empty_dataframe,
    partition_names,
)
from hazemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_KEY_COLUMNS = ["station_id", "timestamp"]
_VERSION_COLUMNS = ["issued_at", "correction_id"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction per station and timestamp, breaking ties by id."""
    value_cols = [
        name
        for name in CORRECTIONS_SCHEMA.names
        if name not in _KEY_COLUMNS + _VERSION_COLUMNS
    ]
    latest = F.max(struct(*_VERSION_COLUMNS, *value_cols)).alias("latest")
    return (
        corrections.groupBy(*_KEY_COLUMNS).agg(latest).select(*_KEY_COLUMNS, "latest.*")
    )


def _exclude_corrected(candidates: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the few candidates with no matching correction, shuffling only keys to find them."""
    correction_keys = corrections.dropna(subset=_KEY_COLUMNS).selectExpr(
        *_KEY_COLUMNS, "true as named"
    )
    by_key = correction_keys.union(
        candidates.selectExpr(*_KEY_COLUMNS, "false")
    ).groupBy(*_KEY_COLUMNS)
    unmatched_keys = (
        by_key.agg(bool_or("named").alias("named")).filter("not named").drop("named")
    )
    return Lookup(unmatched_keys, _KEY_COLUMNS, match_nulls=True).attach(
        candidates, "left_semi"
    )


class CorrectedReadings:
    """A stored copy of the raw table with corrections applied. The raw table is never modified.

    A reading's latest correction is stored as its row, with deletes kept as tombstones. Late or
    duplicate corrections are compared with the stored version and cannot overwrite a newer one.
    """

    def __init__(self, warehouse: Warehouse, raw: DataFrame | Table) -> None:
        self.table = warehouse.table("corrected_readings", DAY_COLUMN)
        self._raw = raw

    def apply(self, corrections: DataFrame | None = None) -> None:
        """Upsert corrections and pick up any changes to a stored raw table.

        The first call creates the copy. Later calls rewrite only the days affected by either.
        """
        corrections = (
            empty_dataframe(self.table.spark, CORRECTIONS_SCHEMA)
            if corrections is None
            else corrections
        )
        raw_version = self._raw.version() if isinstance(self._raw, Table) else 0
        days, readings = self._to_restate(corrections)
        if days == set():
            return
        if self.table.exists():
            stored_corrections = self.table.read(days).filter(
                "correction_id is not null"
            )
            corrections = corrections.unionByName(stored_corrections.drop(DAY_COLUMN))
        correction_lookup = Lookup(get_latest_corrections(corrections), _KEY_COLUMNS)
        rows = add_date(correction_lookup.table)
        readings = readings.to(rows.schema.toNullable())
        if correction_lookup.is_broadcast():
            self.table.rewrite(
                rows,
                days,
                raw_version,
                kept=correction_lookup.attach(readings, "left_anti"),
            )
        else:
            candidates, unaffected = correction_lookup.split(readings, self.table.stage)
            rows = rows.unionByName(
                _exclude_corrected(candidates, correction_lookup.table)
            )
            self.table.rewrite_staged(unaffected, rows, days, raw_version)
        log.info("applied corrections to %s", self.table.folder)

    def _raw_lies_by_day(self) -> bool:
        return isinstance(self._raw, Table) and self._raw.stored_key() == DAY_COLUMN

    def _to_restate(self, corrections: DataFrame) -> tuple[set[str] | None, DataFrame]:
        """Return the days to rewrite (None for all) and their base readings, partitioned by day."""
        is_stored = isinstance(self._raw, Table)
        changed_days = (
            self._raw.changed_since(self.table.last_batch()) if is_stored else []
        )
        if changed_days is None or not self.table.exists():
            if self._raw_lies_by_day():
                return None, conform_to_schema(self._raw.read(), DAY_COLUMN)
            readings = conform_to_schema(self._raw.read() if is_stored else self._raw)
            return None, rebalance_by_day(add_date(readings))
        corrected_days = partition_names(
            collect_distinct_days(add_date(corrections))
        ).difference(changed_days)
        readings = self.table.read(corrected_days)
        if changed_days:
            readings = readings.union(
                self._raw.read(changed_days).to(readings.schema.toNullable())
            )
        return corrected_days.union(changed_days), readings

    def read(self) -> DataFrame:
        """Return the corrected readings, with ``correction_id`` set on rows from a correction."""
        active = self.table.read().filter("is_delete is not true")
        return active.select(*READING_COLUMNS, "correction_id")

    def counts(self, measures: Sequence[str]) -> DataFrame:
        """Return partial counts that sum to each date's ``rows`` and non-null values per measure.

        Tombstones are subtracted because a filtered count cannot be read from file footers.
        """
        count_exprs = {"rows": count("*")} | {name: count(name) for name in measures}
        stored_counts = self.table.counts(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        tombstones_by_day = self.table.read().filter("is_delete").groupBy(DAY_COLUMN)
        return stored_counts.union(
            tombstones_by_day.agg(*(-expr for expr in count_exprs.values()))
        )


def restated_days(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return station-days where corrections change the PM2.5 count or mean (to two decimals)."""
    latest_corrections = get_latest_corrections(corrections)
    correction_lookup = Lookup(
        latest_corrections.selectExpr(*_KEY_COLUMNS, "is_delete", "pm25 as supplied"),
        _KEY_COLUMNS,
    )
    pm25_readings = readings.select(*_KEY_COLUMNS, "pm25")
    if correction_lookup.is_broadcast():
        joined = correction_lookup.attach(pm25_readings)
    else:
        candidates, unaffected = correction_lookup.split(pm25_readings)
        joined = correction_lookup.attach(candidates).unionByName(
            unaffected, allowMissingColumns=True
        )
    original = joined.selectExpr(
        *_KEY_COLUMNS, "pm25 as before", "if(is_delete is null, pm25, null) as after"
    )
    upserts = correction_lookup.table.filter("not is_delete").selectExpr(
        *_KEY_COLUMNS, "double(null) as before", "supplied as after"
    )
    value_cols = ("before", "after")
    daily_stats = (
        parse_valid_readings(original.unionByName(upserts), "station_id")
        .groupBy("station_id", clock.date_of().alias("date"))
        .agg(
            F.expr("""case when count(before) = 0 then 'added'
                        when count(after) = 0 then 'removed'
                        else 'changed' end as change_kind"""),
            *(count(name).alias(f"readings_{name}") for name in value_cols),
            *(
                rounded(f"avg({name})", 2).alias(f"avg_pm25_{name}")
                for name in value_cols
            ),
        )
    )
    return daily_stats.filter(
        "readings_before != readings_after or avg_pm25_before != avg_pm25_after"
    )
