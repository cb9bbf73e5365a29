"""Test CSV field splitting against Python's ``csv`` reader and writer."""

import csv
import io
import itertools

import pyarrow as pa
import pytest

from hazemill.functions.fields import split_fields_sql

TEXTS = [
    "".join(chars) for n in range(4) for chars in itertools.product('a,"$', repeat=n)
]


def split(spark, lines: list[str]) -> list[list[str]]:
    df = spark.createDataFrame(pa.table({"line": lines}))
    return df.selectExpr(split_fields_sql("line")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rows = [list(pair) for pair in itertools.product(TEXTS, repeat=2)] + [
        ['é" ' * 20_000, "\\"]
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert split(spark, buffer.getvalue().splitlines()) == rows


def test_opening_quote_is_recognized_only_at_field_start(spark):
    lines = ['a""b,5" pipe,"x"', ' "a,b"', '"a"b,c']
    assert split(spark, lines) == list(csv.reader(lines))


def test_unterminated_quote_consumes_rest_of_line(spark):
    assert split(spark, ['a,"b,c']) == [["a", '"b,c']]
