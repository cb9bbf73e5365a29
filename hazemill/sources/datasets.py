"""Input tables of a monitoring network, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazemill import schema


@dataclass(frozen=True)
class Network:
    """Reads each table with its declared schema to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def readings(self) -> DataFrame:
        """Raw readings with no primary key. May contain duplicates and nulls in any column."""
        return self._read("raw_readings", schema.READINGS_SCHEMA)

    @property
    def deliveries(self) -> DataFrame:
        """Delivered CSV extracts, one row per file."""
        return self._read("extract_files", schema.DELIVERIES_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """The recorded live feed. Messages may be redelivered, always as exact duplicates."""
        return self._read("live_readings", schema.MESSAGES_SCHEMA)

    @property
    def corrections(self) -> DataFrame:
        """Retroactive updates and deletes of readings."""
        return self._read("reading_corrections", schema.CORRECTIONS_SCHEMA)

    @property
    def stations(self) -> DataFrame:
        """The station registry, with each station's current type, district and coordinates."""
        return self._read("stations", schema.STATIONS_SCHEMA)

    @property
    def type_profiles(self) -> DataFrame:
        """The baseline pollutant levels of each station type."""
        return self._read("type_profiles", schema.TYPE_PROFILES_SCHEMA)

    @property
    def measure_specs(self) -> DataFrame:
        """The valid range, daily limit and AQI breakpoints of each measure."""
        return self._read("measure_specs", schema.MEASURE_SPECS_SCHEMA)
