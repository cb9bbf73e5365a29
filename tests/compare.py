"""Helpers for comparing query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = (
    "raw_readings",
    "extract_files",
    "live_readings",
    "reading_corrections",
    "stations",
    "type_profiles",
    "measure_specs",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns quantised to ignore rounding error."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    keys |= {
        name: pc.floor(pc.add(pc.multiply(table[name], 1e5), 0.2718))
        for name in float_columns
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    columns = [(field.name, field.type) for field in actual.schema]
    assert columns == [
        (field.name, field.type) for field in expected.schema
    ], expected.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, dtype in columns:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(dtype):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            equal = pc.fill_null(pc.equal(actual_col, expected_col), False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )
