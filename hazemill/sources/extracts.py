"""Read CSV extracts in which each file has its own header.

Spark's CSV source applies one column order to all files and does not report why a line is
malformed. Extracts are therefore read as text, and fields are mapped by their own file's header.

Every reader here returns a DataFrame of *parsed lines*, with these columns:

``file_name``, ``line``
    the source file and raw line.
``is_header``
    true for the header row, which carries the file-level status, and for any duplicate of it.
``problem``
    the rejection reason for the file or line; null if accepted. A rejected file has no data lines.
the eleven reading columns
    the line's values.
``extra_positions``
    a map from each extra column's name to its position; see :func:`select_with_extra_fields`.
"""

import io
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, get, lit, octet_length
from pyspark.sql.streaming import DataStreamReader

from hazemill.errors import DataError, NoExtractsError
from hazemill.functions.fields import (
    split_fields_sql,
    parse_number_sql,
    all_numeric_or_missing_sql,
    quoted_name,
    null_if_missing_sql,
)
from hazemill.functions.planning import with_pushdown_barrier
from hazemill.operators.joins import Lookup
from hazemill.schema import MEASURES, READING_COLUMNS, TEXT_COLUMNS
from hazemill.session import WHOLE_FILE_BYTES
from hazemill.sources.landing import restore_file_names
from hazemill.storage.files import TempFolder, Location, resolve_task_file_system
from hazemill.storage.scratch import get_shared_folder

_DECLARED_COLUMNS_SQL = f"array{READING_COLUMNS!r}"
_LAYOUT_COLUMNS = ("header", "width", "positions", "extra_positions", "file_problem")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BYTES_PER_TASK = 32 << 20


def _file_name() -> Column:
    """Return the decoded name of the file being scanned, which Spark reports URL-encoded."""
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name")


def _strip_cr_sql(line: str) -> str:
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _add_layout(files: DataFrame) -> DataFrame:
    """Derive column positions from ``header`` and validate it, once per file."""
    missing = f"array_except({_DECLARED_COLUMNS_SQL}, names)"
    duplicated = f"filter({_DECLARED_COLUMNS_SQL}, name -> size(array_remove(names, name)) < size(names) - 1)"
    extra = f"array_except(names, {_DECLARED_COLUMNS_SQL})"
    to_position = "name -> int(array_position(names, name)) - 1"
    return files.withColumn("names", expr(split_fields_sql("header"))).selectExpr(
        *files.columns,
        "size(names) as width",
        f"transform({_DECLARED_COLUMNS_SQL}, {to_position}) as positions",
        f"map_from_arrays({extra}, transform({extra}, {to_position})) as extra_positions",
        f"""case when header is null then 'empty file'
                 when size({missing}) > 0 then 'lacks column ' || array_join({missing}, ', ')
                 when size({duplicated}) > 0 then 'repeats column ' || array_join({duplicated}, ', ')
            end as file_problem""",
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines that already have their file's layout columns."""
    parsable = lines.filter("line <=> header or (line != '' and file_problem is null)")
    raw_fields = parsable.withColumn(
        "fields", expr(split_fields_sql("line"))
    ).selectExpr(
        "file_name",
        "line",
        "line <=> header as is_header",
        "file_problem",
        "size(fields) as found",
        "width",
        *(
            f"get(fields, positions[{i}]) as {name}"
            for i, name in enumerate(READING_COLUMNS)
        ),
        "extra_positions",
    )
    numeric_columns = {name: f"{name}_number" for name in MEASURES}
    reject_reason = f"""case when is_header then file_problem
                       when found != width then format_string('has %d fields, not %d', found, width)
                       when not {all_numeric_or_missing_sql(numeric_columns)} then 'a measure is not a finite number'
                  end"""
    return (
        raw_fields.withColumns(
            {name: expr(null_if_missing_sql(name)) for name in TEXT_COLUMNS}
        )
        .selectExpr(
            "*",
            *(
                f"{parse_number_sql(name)} as {numeric}"
                for name, numeric in numeric_columns.items()
            ),
        )
        .withColumn("problem", with_pushdown_barrier(expr(reject_reason)))
        .selectExpr(
            "file_name",
            "line",
            "is_header",
            "problem",
            *TEXT_COLUMNS,
            *(f"{numeric} as {name}" for name, numeric in numeric_columns.items()),
            "extra_positions",
        )
    )


def _find_headers(files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``content`` and the layout derived from the first non-empty line.

    A leading byte-order mark is stripped from the content, regardless of how the file was read.
    """
    without_bom = (
        r"if(startswith(content, '\uFEFF'), substr(content, 2), content) as content"
    )
    first_line = r"regexp_extract(content, r'^(?:\r?\n)*+([^\n]*+)', 1)"
    with_header = files.selectExpr("file_name", without_bom).withColumn(
        "header", expr(first_line)
    )
    header = expr(f"nullif({_strip_cr_sql('header')}, '')")
    return _add_layout(with_header.withColumn("header", header))


def _parse_contents(files: DataFrame) -> DataFrame:
    lines_sql = r"if(file_problem is null, split(content, '\n'), array(header))"
    lines = files.selectExpr(
        "file_name", *_LAYOUT_COLUMNS, f"explode({lines_sql}) as line"
    )
    line = f"if(file_problem is null, {_strip_cr_sql('line')}, line)"
    return _parse_lines(lines.withColumn("line", expr(line)))


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse files given as rows of ``file_name`` and ``content``.

    Large files are split at line boundaries and repartitioned to be parsed in parallel. The rest
    are parsed without a shuffle, unless there are so few partitions that most cores would be idle.
    """
    spark = deliveries.sparkSession
    chunk_size = max(1, WHOLE_FILE_BYTES.of(spark) // 8)
    chunks_sql = rf"regexp_extract_all(content, r'(?s).{{1,{chunk_size}}}+[^\n]*+', 0)"
    explode_sql = f"posexplode(if(file_problem is null, {chunks_sql}, array(''))) as (part, content)"

    def split_and_repartition(files: DataFrame) -> DataFrame:
        chunks = _find_headers(files).selectExpr(
            "file_name", *_LAYOUT_COLUMNS, explode_sql
        )
        return chunks.repartition("file_name", "part").drop("part")

    if 2 * deliveries.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism:
        return _parse_contents(split_and_repartition(deliveries))
    is_large = octet_length("content") > chunk_size
    small_files = _find_headers(deliveries.filter(~is_large))
    return _parse_contents(
        small_files.unionByName(split_and_repartition(deliveries.filter(is_large)))
    )


def _is_small_csv(spark: SparkSession) -> Column:
    max_bytes = WHOLE_FILE_BYTES.of(spark)
    return expr(
        f"_metadata.file_size <= {max_bytes} and endswith(_metadata.file_name, '.csv')"
    )


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return one row per non-empty file in a folder, using a single file listing.

    Small CSV files are flagged ``whole`` and include their ``content``, so the header needs no
    extra read. For large or compressed files, only the name is returned.
    """
    files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    is_small = _is_small_csv(files.sparkSession)
    content = col("content").cast("string")
    small_files = files.filter(is_small).select(
        _file_name(), lit(True).alias("whole"), content
    )
    return small_files.union(
        files.filter(~is_small).select(_file_name(), lit(False), lit(None))
    )


def _read_header_lines(file_names: DataFrame, uri: str) -> DataFrame:
    """Read each file's first non-empty line into ``content``. Tasks stop reading at that line."""

    def append_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_task_file_system(uri)

        def read_header(name: str) -> str:
            stream = fs.open_input_stream(f"{base_path}/{name}")
            with io.TextIOWrapper(
                stream, "utf-8-sig", "replace", newline="\n"
            ) as lines:
                return next((line for line in lines if line not in ("\n", "\r\n")), "")

        for batch in batches:
            headers = pa.array(
                map(read_header, batch["file_name"].to_pylist()), pa.string()
            )
            yield batch.append_column("content", headers)

    return file_names.mapInArrow(append_headers, "file_name string, content string")


def _parse_large_files(file_names: DataFrame, uri: str, paths: list[str]) -> DataFrame:
    """Parse the named files in a single scan, parallelised across their input splits."""
    spark = file_names.sparkSession
    layouts = Lookup(_find_headers(_read_header_lines(file_names, uri)), ["file_name"])
    text = spark.read.text(paths, lineSep="\n").filter(~_is_small_csv(spark))
    lines = text.select(_file_name(), expr(f"{_strip_cr_sql('value')} as line"))
    valid_file_lines = layouts.attach(lines, "inner").filter("file_problem is null")
    return _parse_lines(valid_file_lines).union(
        _parse_contents(layouts.table.filter("file_problem is not null"))
    )


def parse_batch(files: DataFrame, folder: str) -> DataFrame:
    """Parse a micro-batch from :func:`scan_files`. Relies on the stream to bound the batch size."""
    parsed = _parse_contents(_find_headers(files.filter("whole")))
    large_files = files.filter("not whole")
    if names := large_files.select("file_name").collect():
        spark = files.sparkSession
        uri = Location(spark, folder).uri
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{uri}/{name}") for (name,) in names
        ]
        parsed = parsed.union(
            _parse_large_files(spark.createDataFrame(names), uri, paths)
        )
    return restore_file_names(parsed, folder)


def _find_empty_files(spark: SparkSession, uri: str) -> DataFrame:
    def list_empty_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_task_file_system(uri)
        entries = fs.get_file_info(pyarrow.fs.FileSelector(base_path))
        names = [
            e.base_name for e in entries if e.size == 0 and e.base_name[0] not in "_."
        ]
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    empty_files = spark.range(1, numPartitions=1).mapInArrow(
        list_empty_files, "file_name string"
    )
    return empty_files.withColumn("content", lit(""))


def get_empty_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed lines rejecting zero-byte files. Spark skips these, so a task lists them."""
    empty_files = _find_empty_files(spark, Location(spark, folder).uri)
    return restore_file_names(_parse_contents(_find_headers(empty_files)), folder)


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all files in a folder. Raises :class:`NoExtractsError` if there are none."""
    location = Location(spark, folder)
    if not location.exists():
        raise NoExtractsError(f"no folder {folder}")
    files = scan_files(spark.read, folder)
    empty_files = _find_empty_files(spark, location.uri)
    scan_node = files._jdf.queryExecution().analyzed().collectLeaves().head()
    total_bytes = int(scan_node.relation().sizeInBytes())
    if not total_bytes and empty_files.isEmpty():
        raise NoExtractsError(f"no extracts in {folder}")
    # Spark packs few files per task, however small they are. Coalesce to avoid many tiny outputs.
    num_partitions = (
        spark.sparkContext.defaultParallelism + total_bytes // _BYTES_PER_TASK
    )
    small_files = files.filter("whole").drop("whole").coalesce(num_partitions)
    parsed = _parse_contents(_find_headers(small_files.union(empty_files)))
    large_files = files.filter("not whole").select("file_name")
    if not large_files.isEmpty():
        parsed = parsed.union(_parse_large_files(large_files, location.uri, [folder]))
    return restore_file_names(parsed, folder)


def select_accepted(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the eleven uncleaned reading columns from accepted lines."""
    return parsed.filter("not is_header and problem is null").select(
        *extra_columns, *READING_COLUMNS
    )


def unpivot_extra_fields(
    parsed: DataFrame, include_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot accepted lines' extra fields and ``include_columns`` into ``header`` and ``value``.

    Each accepted file also yields a null value per extra header, even if it has no data lines.
    """
    accepted = parsed.filter("problem is null")
    fields = expr(f"if(is_header, null, {split_fields_sql('line')})")
    extra_fields = (
        accepted.filter("size(extra_positions) > 0")
        .withColumn("fields", with_pushdown_barrier(fields))
        .selectExpr("fields", "explode(extra_positions) as (header, position)")
        .selectExpr(
            "header", f"{null_if_missing_sql('get(fields, position)')} as value"
        )
    )
    if not include_columns:
        return extra_fields
    return extra_fields.union(
        accepted.filter("not is_header").unpivot(
            [], list(include_columns), "header", "value"
        )
    )


def select_with_extra_fields(
    parsed: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Select accepted lines with extra fields as text. ``headers`` maps output names to headers."""
    fields = expr(f"if(size(extra_positions) > 0, {split_fields_sql('line')}, null)")
    lines = select_accepted(parsed, "line", "extra_positions").withColumn(
        "fields", fields
    )
    positions = {
        name: col("extra_positions")[header] for name, header in headers.items()
    }
    extra_columns = (
        get("fields", position).alias(name) for name, position in positions.items()
    )
    values = {name: expr(null_if_missing_sql(quoted_name(name))) for name in headers}
    return lines.select(*READING_COLUMNS, *extra_columns).withColumns(values)


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return ``file_name``, ``scope`` (file or line), ``reason`` and ``line`` for each reject.

    A header duplicated within its file is reported once, regardless of how often it repeats.
    """
    lines = parsed.filter("not is_header and problem is not null")
    headers = parsed.filter("is_header").groupBy("file_name", "line", "problem").count()
    return lines.selectExpr(
        "file_name", "'line' as scope", "problem as reason", "line"
    ).union(
        headers.filter("problem is not null or count > 1").selectExpr(
            "file_name",
            "if(problem is null, 'line', 'file')",
            "coalesce(problem, 'repeats the header')",
            "line",
        )
    )


def raise_on_rejects(parsed: DataFrame) -> None:
    """Raise :class:`DataError` if any file or line is rejected."""
    if reject := select_rejected(parsed).first():
        raise DataError(
            f"rejected {reject.scope} in {reject.file_name}: {reject.reason}"
        )


@contextmanager
def held(parsed: DataFrame) -> Iterator[DataFrame]:
    """Materialise parsed lines as temporary Parquet in the shared folder, for repeated reads.

    Readers benefit from column pruning, and losing an executor does not trigger a second parse.
    """
    spark = parsed.sparkSession
    needs_raw_line = "is_header or problem is not null or size(extra_positions) > 0"
    pruned = parsed.withColumn("line", expr(f"if({needs_raw_line}, line, null)"))
    folder = TempFolder(Location(spark, get_shared_folder(spark)), "parsed")
    try:
        pruned.write.parquet(folder.uri, mode="append")
        yield spark.read.schema(pruned.schema).parquet(folder.uri)
    finally:
        folder.remove()
