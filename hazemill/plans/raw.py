"""The shared raw table, written by every loader and read by the transform.

A full load writes it unpartitioned, without a shuffle. The first loader that appends to it or
merges into it partitions it by day, once, so that later writes only process the affected
partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazemill.functions import clock
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import add_date, conform_to_schema
from hazemill.schema import READINGS_SCHEMA
from hazemill.storage.ledger import MessageLedger
from hazemill.storage.tables import (
    DAY_COLUMN,
    SLOT_COLUMN,
    Table,
    collect_distinct_days,
    empty_dataframe,
)
from hazemill.storage.warehouse import Warehouse

_TABLE_NAME = "landed_readings"
# Row lineage. Only merged deliveries set delivered_at, and take precedence over rows without it.
_LINEAGE_COLUMNS = {"source_file": "string", "delivered_at": "timestamp_ntz"}
# Internal column names that an extract's own columns cannot use in the table.
RESERVED_COLUMNS = (*_LINEAGE_COLUMNS, DAY_COLUMN, SLOT_COLUMN)


def raw_table(warehouse: Warehouse) -> Table:
    """Return the table of raw, uncleaned readings."""
    return warehouse.table(_TABLE_NAME)


def ensure_partitioned_raw_table(
    warehouse: Warehouse, history: DataFrame | None = None
) -> Table:
    """Return the raw table, partitioning it by day if needed. ``history`` seeds a new table."""
    table = warehouse.table(_TABLE_NAME, DAY_COLUMN)
    if table.stored_key() is None:
        if table.exists():
            df = table.read().withColumns(
                {f.name: col(f.name).cast(f.dataType) for f in READINGS_SCHEMA}
            )
        else:
            df = (
                empty_dataframe(warehouse.spark, READINGS_SCHEMA)
                if history is None
                else conform_to_schema(history)
            )
        null_lineage = {
            name: lit(None).cast(dtype) for name, dtype in _LINEAGE_COLUMNS.items()
        }
        table.replace(add_date(df.withColumns(null_lineage)))
    return table


def append_readings(
    table: Table,
    readings_df: DataFrame,
    batch_id: int,
    writer_id: str,
    days: list[str] | None = None,
) -> None:
    """Append a writer's batch idempotently, excluding station-days covered by a merged delivery.

    Those rows would have been overwritten had they arrived first, so arrival order does not matter.
    Pass ``days``, the dates of the readings' valid timestamps, to save a scan if already known.
    """
    dated_df = add_date(readings_df)
    join_keys = ["station_id", DAY_COLUMN]
    days = collect_distinct_days(dated_df) if days is None else days
    delivered_df = table.read(days).filter("delivered_at is not null")
    delivered_keys = Lookup(delivered_df.select(*join_keys).distinct(), join_keys)
    table.append(
        (
            dated_df
            if delivered_keys.is_empty()
            else delivered_keys.attach(dated_df, "left_anti")
        ),
        batch_id,
        writer_id,
    )


def append_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append live messages to the raw table, skipping those ingested by any earlier run."""
    table = ensure_partitioned_raw_table(warehouse)
    writer_id = "feed"
    batch_id = table.last_batch(writer_id) + 1
    ledger = MessageLedger(
        warehouse, f"{_TABLE_NAME}_messages", READINGS_SCHEMA.toDDL()
    )
    new_readings_df, days = ledger.admit(
        messages, batch_id, clock.parse_timestamp().cast("date").cast("string")
    )
    append_readings(table, new_readings_df, batch_id, writer_id, days)
