"""Helpers for controlling predicate pushdown and partition counts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from hazemill.session import TASK_ROWS


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive ``column`` so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter down by inlining every expression it depends on, so a parsed column
    would be parsed once per reference. It does not push a filter below the generator that produces
    the filtered column.
    """
    return explode(array(column))


def estimate_num_partitions(df: DataFrame, row_multiplier: int = 1) -> int:
    """Estimate the partitions needed to sort or group ``df.count() * row_multiplier`` rows.

    This triggers a count. Spark sizes tasks by compressed bytes, but readings are about 30 times
    larger in memory. Repartition to this number before an aggregation that barely reduces the
    row count, so that each task fits in memory.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() * row_multiplier / TASK_ROWS.of(spark))
    return max(num_partitions, spark.sparkContext.defaultParallelism)
