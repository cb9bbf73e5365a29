"""Compare each exact-result query with its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from hazemill.errors import DataError
from hazemill.queries import sql
from hazemill.queries.catalog import get_all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = get_all_queries()
# The explicit entries cover queries whose SQL statement has a different name.
SQL_NAME_BY_QUERY = {name: name for name in QUERIES if sql.exists(name)} | {
    "csv_scan": "accepted_lines",
    "json_records_sink": "daily_stats",
    "stream_extract_ingest": "accepted_lines",
    "table_materialize": "transform_standard",
    "view_publish": "daily_stats",
}
EMPTY_INPUT_ERRORS = {
    "row_count_check": DataError,
    "transform_standard": DataError,
    "csv_scan": FileNotFoundError,
    "parquet_snapshot": FileNotFoundError,
    "load_raw_declared": FileNotFoundError,
    "load_raw_inferred": FileNotFoundError,
    "elt_standard": FileNotFoundError,
    "elt_scheduled": FileNotFoundError,
}
QUERIES_WITH_LARGE_SCALE_PATHS = [
    "filled_standard",
    "filled_scheduled",
    "station_percentiles",
    "spike_outliers",
    "background_increment",
    "neighbour_check",
    "regional_episodes",
    "extract_profile",
    "load_raw_inferred",
    "extract_upsert",
    "corrections_merge",
    "restated_days",
    "feed_extract_reconciliation",
    "stream_extract_ingest",
]


def check(spark, name: str, data_dir: str) -> None:
    expected = run_sql(sql.build_statement(SQL_NAME_BY_QUERY[name]), data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)


def check_without_rows(spark, name: str, data_dir: str) -> None:
    if name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            QUERIES[name](spark, data_dir)
    elif name in SQL_NAME_BY_QUERY:
        check(spark, name, data_dir)
    else:
        assert QUERIES[name](spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected comparisons, run concurrently in separate Spark sessions."""
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for item in request.session.items:
            if item.function is test_query:
                name, network = (
                    item.callspec.params[key] for key in ("name", "network")
                )
                check_fn = check_without_rows if network == "empty_dir" else check
                data_dir = request.getfixturevalue(network)
                futures[name, network] = pool.submit(
                    check_fn, spark.newSession(), name, data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "network"),
    [
        *product(SQL_NAME_BY_QUERY, ["sample_dir", "awkward_dir"]),
        *product(QUERIES, ["empty_dir"]),
    ],
)
def test_query(outcomes, name, network):
    outcomes[name, network].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_SCALE_PATHS)
def test_large_scale_paths_match_reference_sql(spark, awkward_dir, as_if_huge, name):
    check(spark, name, awkward_dir)
