"""The warehouse: a single root directory for all job output and state."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hazemill.functions.fields import quoted_name
from hazemill.storage.files import Location
from hazemill.storage.scratch import create_scratch_folder
from hazemill.storage.tables import NULL_PARTITION, SLOT_COLUMN, Table


def _string_literal_sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_sql(table: Table, folder: str) -> str:
    pairs = (
        segment.split("=")
        for segment in folder.removeprefix(f"{table.folder}/").split("/")
    )
    values = (
        f"{k} = {'null' if v == NULL_PARTITION else _string_literal_sql(v)}"
        for k, v in pairs
    )
    return f"partition ({', '.join(values)}) location {_string_literal_sql(folder)}"


class Warehouse:
    """Manages the tables, exports and job state under ``root``, and their Spark SQL names.

    With a ``database``, tables and views are published to the session catalog, where a
    metastore persists them for other applications. Without one they become temporary views.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, kept until the application exits."""
        return cls(spark, create_scratch_folder(spark, purpose))

    def table(self, name: str, key: str | None = None) -> Table:
        return Table(self.root, name, key)

    def path(self, *segments: str) -> str:
        return "/".join((self.root.uri, *segments))

    def export_path(self, file_format: str, name: str) -> str:
        return self.path("exports", file_format, name)

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier of a published table or view."""
        return f"{quoted_name(self.database)}.{name}" if self.database else name

    def publish_table(self, table: Table) -> str:
        """Publish the table's current files and schema as a view, and return its SQL name."""
        df = table.read()
        if not self.database:
            df.createOrReplaceTempView(table.name)
            return table.name
        external_table = self._register(table, df.schema)
        columns = ", ".join(map(quoted_name, df.columns))
        return self.publish_view(table.name, f"select {columns} from {external_table}")

    def _register(self, table: Table, schema: StructType) -> str:
        """Register an external table whose partitions are the table's active folders."""
        name = self.sql_name(f"{table.name}_files")
        catalog = self.spark.catalog
        self.spark.sql(f"create database if not exists {quoted_name(self.database)}")
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is already taken by a view or a managed table"
                )
            self.spark.sql(f"drop table {name}")
        partition_columns = ", ".join(filter(None, (table.stored_key(), SLOT_COLUMN)))
        self.spark.sql(
            f"""create table {name} ({schema.toNullable().toDDL()}, {SLOT_COLUMN} int) using parquet
                partitioned by ({partition_columns}) location {_string_literal_sql(table.folder.uri)}"""
        )
        if partitions := [_partition_sql(table, folder) for folder in table.folders()]:
            self.spark.sql(f"alter table {name} add {' '.join(partitions)}")
        return name

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a view, and return its SQL name."""
        view_type = "view" if self.database else "temporary view"
        self.spark.sql(
            f"create or replace {view_type} {self.sql_name(name)} as {query}"
        )
        return self.sql_name(name)

    def withdraw_view(self, name: str) -> None:
        """Drop a view created by :meth:`publish_view`, if it exists."""
        if self.database:
            self.spark.sql(f"drop view if exists {self.sql_name(name)}")
        else:
            self.spark.catalog.dropTempView(name)
