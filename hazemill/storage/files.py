"""File utilities that use the same file system as Spark does for a given path."""

from __future__ import annotations

import json
import uuid
from contextlib import AbstractContextManager, closing, suppress

import pyarrow.fs
from pyspark.sql import SparkSession

from hazemill.session import preferring

# Maximum partitions a task writes concurrently. Beyond this, it sorts its remaining rows.
_MAX_OPEN_FILES = 16


def concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so that partitioned writes stream each row to its file.

    Otherwise Spark first sorts, and spills, a task's rows even if they are grouped by partition.
    """
    return preferring(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
    )


def paired_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Like :func:`concurrent_writers`, for writes that split each partition into two files."""
    return preferring(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": 2 * _MAX_OPEN_FILES}
    )


def parquet_aggregate_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable aggregate pushdown, so Parquet opened and counted in this block needs no row scan.

    Row counts are stored in each file's footer, but only Spark's V2 Parquet source uses them.
    """
    settings = {
        "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return preferring(spark, settings)


def resolve_task_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a :class:`Location` URI to a PyArrow file system and path for use in a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


class Location:
    """A path on any Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        raw_path = self._hadoop("Path")(str(path))
        self._system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(raw_path)
        self.uri: str = self._path.toString()

    def _hadoop(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def make_folder(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def read_json(self) -> dict:
        """Return the object last written by :meth:`write_json`, or an empty dict if none exists."""
        if self.exists():
            return self._parse(self._path)
        # Rename is not atomic on some file systems, so a crash can leave only the draft file.
        with suppress(json.JSONDecodeError):
            if self._system.exists(self._draft()):
                return self._parse(self._draft())
        return {}

    def require_json(self) -> dict:
        """Like :meth:`read_json`, but raises ``FileNotFoundError`` if nothing was written."""
        if content := self.read_json():
            return content
        raise FileNotFoundError(f"nothing is saved at {self}")

    def write_json(self, content: dict) -> None:
        """Write a small JSON file atomically, so that readers never see partial content."""
        if not self.exists() and self.read_json():
            self._promote_draft()
        with closing(self._unchecked().create(self._draft())) as stream:
            stream.write(json.dumps(content, indent=1).encode())
        self._promote_draft()

    def _draft(self):
        return self._path.suffix(".draft")

    def _unchecked(self):
        """Return the raw file system: checksum files cannot be renamed atomically with the data."""
        return self._system.getRaw() if self.uri.startswith("file:") else self._system

    def _parse(self, path) -> dict:
        with closing(self._unchecked().open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def _promote_draft(self) -> None:
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        hadoop_conf = self._system.getConf()
        context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), hadoop_conf
        )
        context.rename(self._draft(), self._path, options)


class TempFolder(Location):
    """A new, uniquely named folder inside ``parent``. The library deletes no other folders."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
