"""Column names and declared schemas of the input tables. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")
WEATHER_MEASURES = ("temperature", "humidity")
MEASURES = POLLUTANTS + WEATHER_MEASURES
KEY_POLLUTANTS = ("pm25", "pm10", "no2", "o3")
TEXT_COLUMNS = ("station_id", "station_type", "timestamp")
READING_COLUMNS = TEXT_COLUMNS + MEASURES

_TEXT = StringType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TIME = TimestampNTZType()
_READING_TYPES = dict.fromkeys(TEXT_COLUMNS, _TEXT) | dict.fromkeys(MEASURES, _DOUBLE)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS_SCHEMA = _struct(**_READING_TYPES)
MESSAGES_SCHEMA = _struct(message_id=_LONG, received_at=_TIME, **_READING_TYPES)
CORRECTIONS_SCHEMA = _struct(
    correction_id=_LONG, issued_at=_TIME, is_delete=BooleanType(), **_READING_TYPES
)
DELIVERIES_SCHEMA = _struct(
    file_name=_TEXT,
    district_id=_LONG,
    extract_date=DateType(),
    delivered_at=_TIME,
    content=_TEXT,
)
STATIONS_SCHEMA = _struct(
    station_id=_TEXT,
    station_type=_TEXT,
    district_id=_LONG,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)
TYPE_PROFILES_SCHEMA = _struct(
    station_type=_TEXT, base_pm25=_DOUBLE, base_pm10=_DOUBLE, base_no2=_DOUBLE
)
MEASURE_SPECS_SCHEMA = _struct(
    measure_name=_TEXT,
    min_valid=_DOUBLE,
    max_valid=_DOUBLE,
    daily_limit=_DOUBLE,
    breakpoints=ArrayType(_DOUBLE),
)
