"""Replay archived deliveries and recorded messages into a landing folder for a backfill."""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, percentile_approx

from hazemill.functions.clock import epoch_seconds
from hazemill.operators.joins import Lookup
from hazemill.storage.files import Location, resolve_task_file_system

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,120}\.csv")
# Spark skips this subfolder when it reads the landing folder.
_NAME_MAPPING_PATH = "_landed/names"


def sanitise_file_name(file_name: str) -> str:
    """Return a file name that is valid on any file system and that Spark reads as plain text.

    Short, safe names are unchanged. Others are replaced by their hash, so that a sender cannot
    specify a path outside the folder, a hidden file or a compression format.
    """
    if _SAFE_NAME_PATTERN.fullmatch(file_name):
        return file_name
    return f"~{hashlib.sha256(file_name.encode()).hexdigest()}.csv"


def restore_file_names(df: DataFrame, folder: str) -> DataFrame:
    """Map each sanitised ``file_name`` in a landing folder back to its original name."""
    mapping_location = Location(df.sparkSession, f"{folder}/{_NAME_MAPPING_PATH}")
    if not mapping_location.exists():
        return df
    mapping = df.sparkSession.read.json(
        mapping_location.uri, "file_name string, delivered_as string"
    )
    joined = Lookup(mapping, ["file_name"]).attach(df)
    original_name = coalesce("delivered_as", "file_name")
    return joined.withColumn("file_name", original_name).drop("delivered_as")


def unpack_deliveries(deliveries: DataFrame, folder: str) -> int:
    """Write each row's ``content`` as a file, byte for byte, and return the number of files.

    Executors write each file atomically, after its name mapping if it needs one, so task retries
    are safe and a stream can read the folder concurrently.
    """
    uri = Location(deliveries.sparkSession, folder).make_folder().uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_task_file_system(uri)
        temp_path = f"{base_path}/_{uuid.uuid4().hex}"

        def write_atomically(path: str, content: bytes | pa.Buffer) -> None:
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.move(temp_path, f"{base_path}/{path}")

        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if (safe_name := sanitise_file_name(name)) != name:
                    fs.create_dir(f"{base_path}/{_NAME_MAPPING_PATH}")
                    record = json.dumps({"file_name": safe_name, "delivered_as": name})
                    write_atomically(
                        f"{_NAME_MAPPING_PATH}/{safe_name}.json", record.encode()
                    )
                write_atomically(safe_name, content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = deliveries.select("file_name", "content").mapInArrow(
        write_files, "files long"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def replay_messages(messages: DataFrame, folder: str, num_batches: int) -> int:
    """Write messages to a new folder in order of arrival, as Parquet files for a stream to read.

    Returns the number of files per trigger that yields about ``num_batches`` micro-batches.
    """
    # A file stream reads the oldest files first, so the splits are written sequentially.
    for split in split_by_arrival(messages, "received_at", num_batches):
        split.write.parquet(folder, mode="append")
    return max(1, Location(messages.sparkSession, folder).file_count() // num_batches)


def split_by_arrival(
    df: DataFrame, arrival_column: str, num_splits: int = 2
) -> list[DataFrame]:
    """Split archived rows about evenly by a non-null ``arrival_column``, earliest first."""
    arrival_seconds = epoch_seconds(arrival_column)
    quantiles = [i / num_splits for i in range(1, num_splits)]
    split_points = (
        df.agg(percentile_approx(arrival_seconds, quantiles, 100)).first()[0] or ()
    )
    bounds = pairwise((-math.inf, *split_points, math.inf))
    return [
        df.filter((arrival_seconds > low) & (arrival_seconds <= high))
        for low, high in bounds
    ]
