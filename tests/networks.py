"""Small station networks for tests. All data is synthetic, including the malformed text."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazemill import schema

SCHEMAS = {
    "raw_readings": schema.READINGS_SCHEMA,
    "extract_files": schema.DELIVERIES_SCHEMA,
    "live_readings": schema.MESSAGES_SCHEMA,
    "reading_corrections": schema.CORRECTIONS_SCHEMA,
    "stations": schema.STATIONS_SCHEMA,
    "type_profiles": schema.TYPE_PROFILES_SCHEMA,
    "measure_specs": schema.MEASURE_SPECS_SCHEMA,
}
HEADER = ",".join(schema.READING_COLUMNS)
START = dt.datetime(2025, 11, 1)

INVALID_TIMESTAMPS = [
    "",
    "2025-11-31 10:00:00",
    "2025-02-29 10:00:00",
    "2025-11-15 24:00:00",
    "2025-11-15 10:60:00",
    "2025-11-15 23:59:60",
    "2025-11-15T10:00:00",
    " 2025-11-15 10:00:00",
    "2025-11-15 10:00:00\n",
    "2025-11-15 10:00:00Z",
    "2025-11-15 10:00:00.5",
    "2025-11-15 1:00:00",
    "2025-11-15",
    "15/11/2025 10:00",
    "0000-01-01 00:00:00",
    "２０２５-11-15 10:00:00",
    'clock fault, "reset"',
]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "2025-11-02 01:30:00",
    "2024-02-29 23:59:59",
    "1969-12-31 23:10:00",
    "1582-10-10 12:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
]


def at(hours: float) -> dt.datetime:
    """Return the timestamp ``hours`` hours after the start of 2025-11-01, a Saturday."""
    return START + dt.timedelta(seconds=round(hours * 3600))


def make_reading(station_id="A", hours: float = 0, pm25=None, **values) -> dict:
    """Build a raw reading. Unspecified measures are null."""
    row = {
        "station_id": station_id,
        "station_type": "urban",
        "timestamp": str(at(hours)),
    }
    return row | {"pm25": pm25} | values


def make_message(
    message_id: int, station_id="A", hours: float = 0, pm25=None, delay=0.1, **values
):
    """Build a live message received ``delay`` hours after its event time."""
    envelope = {"message_id": message_id, "received_at": at(hours + delay)}
    return envelope | make_reading(station_id, hours, pm25, **values)


def make_csv_line(station_id="A", hours: float = 0, pm25="10") -> str:
    """Build a CSV line in schema column order."""
    return f"{station_id},urban,{at(hours)},{pm25},20,30,40,5,0.5,15,60"


def make_delivery(file_name: str, hours: float, content: str) -> dict:
    metadata = {"district_id": 1, "extract_date": START.date()}
    return metadata | {
        "file_name": file_name,
        "delivered_at": at(hours),
        "content": content,
    }


def table(
    rows: list[dict], table_schema: StructType = schema.READINGS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession,
    rows: list[dict],
    table_schema: StructType = schema.READINGS_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(table(rows, table_schema), table_schema)


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(name, []), table_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_records(table_schema: StructType, rows: list[tuple]) -> list[dict]:
    return [dict(zip(table_schema.names, row)) for row in rows]


def make_edge_case_network(seed: int = 7) -> dict[str, list[dict]]:
    """Build a network with station skew, boundary values and edge-case text, times and locations."""
    stations = [
        ("HOT", "urban", 1, 10.0, 20.0),
        ("A", "background", 1, 10.0, 20.0),
        ("B", "background", 1, 10.05, 20.05),
        ("", None, 1, 10.1, 20.1),
        ('É,"x', "traffic", 2, 0.0, 179.99),
        ("\U0001f600", "Background", 2, 0.01, -180.0),
        ("Ａ", "urban", 2, 0.01, -180.0),
        ("N1", "urban", 3, 89.99, 0.0),
        ("N2", "background", 3, 89.97, 170.0),
        ("NOWHERE", "urban", 3, None, 5.0),
        ("SILENT", "urban", 4, 10.01, 20.01),
    ]
    rng = random.Random(seed)
    ids = [station[0] for station in stations[:-1]] + [" hot ", "NO_PM25", None]
    station_types = ["urban", "Urban", "background", "élevé", "traffic ", "", None]
    boundary_values = [
        0.0,
        -0.0,
        -6.0,
        -999.0,
        12.0,
        35.4,
        55.4,
        150.4,
        250.4,
        400.4,
        1000.0,
        1900.5,
        None,
    ]

    def make_random_reading(station_id: str | None, hours: float) -> dict:
        row = make_reading(
            station_id,
            hours,
            station_type=station_types[ids.index(station_id) % len(station_types)],
        )
        for measure in schema.MEASURES:
            typical_value = round(rng.lognormvariate(3.7, 0.6), 2)
            row[measure] = rng.choices(
                [typical_value, rng.choice(boundary_values), None], [90, 4, 6]
            )[0]
        if station_id == "B" and 330 <= hours < 390:
            row["pm25"] = 7.0
        if station_id == "NO_PM25":
            row["pm25"] = None
        if rng.random() < 0.02:
            row["station_type"] = rng.choice(station_types)
        if rng.random() < 0.04:
            row["timestamp"] = rng.choice(
                [None, *INVALID_TIMESTAMPS, *EDGE_CASE_TIMESTAMPS]
            )
        return row

    def sample_readings(
        hours: range, fraction: float, hot_key_count: int
    ) -> list[dict]:
        rows = [
            make_random_reading(i, h)
            for i in ids
            for h in hours
            if rng.random() < fraction
        ]
        minutes = range(hours.start * 60, hours.stop * 60, 7)
        return rows + [
            make_random_reading("HOT", rng.choice(minutes) / 60)
            for _ in range(hot_key_count)
        ]

    raw = sample_readings(range(130, 420), 0.93, hot_key_count=1500)
    raw += rng.choices(raw, k=150)
    rng.shuffle(raw)

    live = []
    for message_id, row in enumerate(
        sample_readings(range(400, 460), 0.4, hot_key_count=60)
    ):
        has_typical_timestamp = row["timestamp"] not in (
            None,
            *INVALID_TIMESTAMPS,
            *EDGE_CASE_TIMESTAMPS,
        )
        sent_at = (
            dt.datetime.fromisoformat(row["timestamp"])
            if has_typical_timestamp
            else at(430)
        )
        delay = dt.timedelta(hours=rng.choice([0, 0, 0, 2, 2.000001, -1, 30]))
        live.append({"message_id": message_id, "received_at": sent_at + delay} | row)
    live += rng.choices(live, k=40)

    targets = [
        row for row in raw[:60] if None not in (row["station_id"], row["timestamp"])
    ]
    targets += [make_reading("A", 700), make_reading("NEW", 3)]
    corrections = [
        make_random_reading("A", 0)
        | {"correction_id": correction_id, "issued_at": at(800 + rng.randrange(4))}
        | {"is_delete": rng.random() < 0.4}
        | {key: target[key] for key in ("station_id", "timestamp")}
        for correction_id, target in enumerate(rng.choices(targets, k=150))
    ]

    specs = [
        ("pm25", 0.0, 1000.0, 42.0, [12.0, 35.4, 55.4, 150.4, 250.4, 400.4]),
        ("pm10", 0.0, 2000.0, 45.0, [12.0, 35.4, 55.4, 150.4, 250.4, 400.4]),
        ("no2", 0.0, 100.0, None, [5.0, 4.0, 30.0, 40.0, 50.0, 60.0]),
        ("o3", -10.0, 600.0, 0.0, [1.0, 2.0, None, 4.0, 5.0, 6.0]),
        ("humidity", 0.0, 100.0, 50.0, [20.0, 40.0, 60.0, 80.0, 100.0, 120.0]),
        ("CO", 0.0, 1.0, 1.0, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]),
    ]
    profiles = [
        ("urban", 27.0, 46.0, 28.0),
        ("background", 0.0, 18.0, 8.0),
        ("", 1.0, 2.0, 3.0),
    ]
    return {
        "raw_readings": raw,
        "extract_files": _make_edge_case_deliveries(),
        "live_readings": live,
        "reading_corrections": corrections,
        "stations": _to_records(schema.STATIONS_SCHEMA, stations),
        "type_profiles": _to_records(schema.TYPE_PROFILES_SCHEMA, profiles),
        "measure_specs": _to_records(schema.MEASURE_SPECS_SCHEMA, specs),
    }


def _make_edge_case_deliveries() -> list[dict]:
    values = ["", "NA", "NaN", '"7.5"', "-0", "1e2", ".5"]
    values += ["ERR", "<0.5", "inf", "1e999", "1f", "nan"]
    dirty_lines = [make_csv_line("A", 300 + i, value) for i, value in enumerate(values)]
    dirty_lines += ["", "  ", make_csv_line()[:30], make_csv_line() + ",1", HEADER]
    dirty_lines += [
        make_csv_line(""),
        make_csv_line("NA"),
        make_csv_line('"É,""x"', 301),
    ]
    dirty_lines += [
        make_csv_line(" hot ", 302),
        make_csv_line().replace("11-01", "11-31"),
        make_csv_line("B", 301),
        make_csv_line("B", 301),
    ]
    reversed_column_lines = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER, make_csv_line("A", 300, "99"))
    ]
    extra_column_lines = [
        f"{HEADER},note,PM25,a.b c,volts",
        f'{make_csv_line("B", 900)},"x, ""y""",1,NA,12.5',
    ]
    files = {
        "dirty.csv": (500, "\n".join([HEADER, *dirty_lines])),
        "reversed.csv": (500, "\r\n".join(reversed_column_lines) + "\r\n"),
        "older.csv": (
            400,
            f"\n\r\n{HEADER}\n{make_csv_line('A', 300, '1')}\n{make_csv_line('N1', 300)}\n",
        ),
        "_hidden/../a+b 100%.gz": (600, "\n".join(extra_column_lines)),
        "hot.txt": (
            700,
            "\n".join(
                [HEADER, *(make_csv_line("HOT", 350 + i / 60, i) for i in range(300))]
            ),
        ),
        "header only.csv": (450, f"{HEADER},unused"),
        "empty.csv": (450, ""),
        "blank.csv": (650, "\n\n"),
        "lacking.csv": (650, f"{HEADER.replace('no2', 'NO2')}\n{make_csv_line()}"),
        "repeating.csv": (650, f"{HEADER},pm25\n{make_csv_line()},1"),
    }
    return [
        make_delivery(name, hours, content) for name, (hours, content) in files.items()
    ]
