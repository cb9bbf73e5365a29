"""Exact per-key percentiles that are robust to key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, spark_partition_id

from hazemill.functions.numeric import double_sql
from hazemill.operators.joins import Lookup
from hazemill.operators.readings import unpivot_measures
from hazemill.session import GROUP_ROWS
from hazemill.storage.scratch import checkpoint, checkpoint_and_count


def _position_sql(quantile: float) -> str:
    return f"({double_sql(quantile)} * (readings - 1))"


def _percentile_sql(value_template: str, quantile: float) -> str:
    """Build SQL to interpolate between ranks. ``{}`` in ``value_template`` is the 0-based rank."""
    position = _position_sql(quantile)
    low = value_template.format(f"floor{position}")
    high = value_template.format(f"ceil{position}")
    return f"{low} + ({position} - floor{position}) * ({high} - {low})"


class Distributions:
    """Distributions of the non-null values of several measures, for each non-null ``key``.

    Rows are first counted per key. Small groups are collected into sorted arrays. Hot keys are
    reduced to distinct values and their counts, which are ranked across many tasks.
    Results have one row per key and ``measure_name`` with at least one value.
    """

    def __init__(self, rows: DataFrame, key: str, measures: Sequence[str]) -> None:
        self._keys = [key, "measure_name"]
        rows = rows.filter(col(key).isNotNull()).select(key, *measures)
        key_counts = rows.groupBy(key).count()
        max_group_rows = GROUP_ROWS.of(rows.sparkSession)
        hot_keys = Lookup(key_counts.filter(col("count") > max_group_rows), [key])
        self._counted, self._slices = None, 0
        if not hot_keys.is_empty():
            values = hot_keys.attach(rows, "left_semi").unpivot(
                key, measures, "measure_name", "value"
            )
            value_counts = values.dropna().groupBy(*self._keys, "value").count()
            self._counted, num_distinct = checkpoint_and_count(value_counts)
            self._slices = num_distinct // max_group_rows + 1
            rows = hot_keys.attach(rows, "left_anti")
        value_arrays = rows.groupBy(key).agg(
            *(collect_list(m).alias(m) for m in measures)
        )
        self._sorted = unpivot_measures(
            value_arrays,
            [key],
            measures,
            readings="bigint(size({m}))",
            sorted="sort_array({m})",
        ).filter("readings > 0")

    def percentiles(self, quantiles: Mapping[str, float]) -> DataFrame:
        """Return the ``readings`` count and a linearly interpolated column per named quantile."""
        percentile_exprs = (
            f"{_percentile_sql('sorted[{}]', q)} as {name}"
            for name, q in quantiles.items()
        )
        small_group_stats = self._sorted.selectExpr(
            *self._keys, "readings", *percentile_exprs
        )
        if self._counted is None:
            return small_group_stats
        return small_group_stats.unionByName(self._rank(self._counted, quantiles))

    def median_and_deviation(self) -> DataFrame:
        """Return the ``median`` and the median absolute deviation (MAD) as ``deviation``."""
        median_quantile = {"median": 0.5}
        small_group_stats = (
            self._sorted.withColumn("median", expr(_percentile_sql("sorted[{}]", 0.5)))
            .withColumn(
                "sorted", expr("sort_array(transform(sorted, x -> abs(x - median)))")
            )
            .selectExpr(
                *self._keys,
                "median",
                f"{_percentile_sql('sorted[{}]', 0.5)} as deviation",
            )
        )
        if self._counted is None:
            return small_group_stats
        medians = Lookup(
            self._rank(self._counted, median_quantile).drop("readings"), self._keys
        )
        deviations = medians.attach(self._counted).selectExpr(
            *self._keys, "abs(value - median) as value", "count"
        )
        hot_key_stats = medians.attach(self._rank(deviations, {"deviation": 0.5})).drop(
            "readings"
        )
        return small_group_stats.unionByName(hot_key_stats)

    def _rank(
        self, value_counts: DataFrame, quantiles: Mapping[str, float]
    ) -> DataFrame:
        """Compute percentiles from ``value`` and ``count`` rows, using a two-level prefix sum.

        Values are range-partitioned into slices of bounded size. The slice totals identify which
        slices contain a target rank, and only those are sorted.
        """
        keys = self._keys
        range_partitioned = value_counts.repartitionByRange(
            self._slices, *keys, "value"
        )
        sliced_counts = checkpoint(
            range_partitioned.withColumn("slice", spark_partition_id())
        )
        key_window = Window.partitionBy(*keys)
        slice_offsets = (
            sliced_counts.groupBy(*keys, "slice")
            .agg(F.sum("count").alias("size"))
            .withColumn("readings", F.sum("size").over(key_window))
            .withColumn(
                "start", F.sum("size").over(key_window.orderBy("slice")) - col("size")
            )
        )
        rank_conditions = (
            f"{_position_sql(q)} between start - 1 and start + size"
            for q in quantiles.values()
        )
        target_slices = Lookup(
            slice_offsets.filter(" or ".join(rank_conditions)), [*keys, "slice"]
        )
        slice_window = Window.partitionBy(*keys, "slice").orderBy("value")
        running_count = F.sum("count").over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        ranked = target_slices.attach(sliced_counts, "inner").withColumn(
            "stop", col("start") + running_count
        )
        value_template = "min(value) filter (where stop > {})"
        percentile_exprs = (
            expr(_percentile_sql(value_template, q)).alias(name)
            for name, q in quantiles.items()
        )
        return ranked.groupBy(*keys, "readings").agg(*percentile_exprs)
