"""Exact nearest neighbours on the Earth, without comparing all the points of a crowded area.

One grid with cells as wide as the search radius would pair every point of a city with every
other. Instead each position searches on a grid of its own fineness: the points that share its
smallest crowded cell prove how far away its neighbours can be at most.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    row_number,
    size,
    struct,
)

from hazemill.functions.geo import AXES, to_cartesian, distance_km
from hazemill.functions.numeric import double_sql
from hazemill.operators.joins import Lookup
from hazemill.storage.scratch import checkpoint

# Each level halves the cells. At the last, a radius of 25 km has come down to 1.5 mm.
FINEST_LEVEL = 24
# Added to every reach, so that an error in the last bit cannot hide a neighbour.
_TOLERANCE_KM = 1e-9

_SITE_COLUMNS = ["latitude", "longitude"]
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in AXES)]


def add_nearest_neighbours(
    points: DataFrame, key: str, count: int, radius_km: float
) -> DataFrame:
    """Add ``nearest``: up to ``count`` other points within the radius, nearest first.

    ``points`` needs a unique ``key``, a ``latitude`` and a ``longitude``. Each entry of ``nearest``
    has the other point's columns except its position. Ties go to the smaller key.
    """
    points = checkpoint(points)
    # The sites are few bytes but much work, so they are not left to be merged into one task.
    tasks = points.sparkSession.sparkContext.defaultParallelism
    sites = checkpoint(
        _group_by_site(points, key, count + 1).repartition(tasks, *_SITE_COLUMNS)
    )
    side = f"({double_sql(radius_km)} / pow(2, level))"
    gridded = sites.withColumn(
        "level", expr(f"explode(sequence(0, {FINEST_LEVEL}))")
    ).selectExpr("*", *(f"floor({axis} / {side}) as cell_{axis}" for axis in AXES))
    probes = _compute_search_radii(gridded, count + 1, radius_km).selectExpr(
        "*",
        f"int(least(floor(log2({double_sql(radius_km)} / reach)), {FINEST_LEVEL})) as level",
    )
    for axis in AXES:
        cells = f"sequence(floor(({axis} - reach) / {side}), floor(({axis} + reach) / {side}))"
        probes = probes.withColumn(f"cell_{axis}", expr(f"explode({cells})"))
    found = Lookup(probes.select(*_CELL_COLUMNS, *_SITE_COLUMNS), _CELL_COLUMNS).attach(
        gridded.selectExpr(
            *_CELL_COLUMNS, "latitude as lat", "longitude as lon", "members"
        ),
        "inner",
    )
    closest = Window.partitionBy(*_SITE_COLUMNS).orderBy("distance", f"member.{key}")
    lists = (
        found.select(
            *_SITE_COLUMNS,
            distance_km(*_SITE_COLUMNS, "lat", "lon").alias("distance"),
            "members",
        )
        .filter(col("distance") <= radius_km)
        .withColumn("member", explode("members"))
        .withColumn("place", row_number().over(closest))
        .filter(col("place") <= count + 1)
        .groupBy(*_SITE_COLUMNS)
        .agg(expr("sort_array(collect_list(struct(place, member))).member as nearest"))
    )
    others = f"slice(filter(nearest, other -> other.{key} != {key}), 1, {count})"
    return (
        Lookup(lists, _SITE_COLUMNS).attach(points).withColumn("nearest", expr(others))
    )


def _group_by_site(points: DataFrame, key: str, wanted: int) -> DataFrame:
    """Each distinct position with its first ``wanted`` points. Later ones lose every tie."""
    member = struct(*(name for name in points.columns if name not in _SITE_COLUMNS))
    return (
        points.withColumn(
            "place", row_number().over(Window.partitionBy(*_SITE_COLUMNS).orderBy(key))
        )
        .filter(col("place") <= wanted)
        .groupBy(*_SITE_COLUMNS)
        .agg(collect_list(member).alias("members"))
        .withColumns(to_cartesian())
    )


def _compute_search_radii(
    gridded: DataFrame, wanted: int, radius_km: float
) -> DataFrame:
    """For each site, a distance that is known to hold ``wanted`` points, or else the radius."""
    box = (
        expr(f"{end}({axis}) as {end}_{axis}")
        for axis in AXES
        for end in ("min", "max")
    )
    crowded = gridded.groupBy(*_CELL_COLUMNS).agg(
        F.sum(size("members")).alias("points"), *box
    )
    farthest_corner = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in AXES
    )
    reach = f"least(sqrt(min({farthest_corner})) + {_TOLERANCE_KM}, {double_sql(radius_km)})"
    return (
        Lookup(crowded.filter(col("points") >= wanted), _CELL_COLUMNS)
        .attach(gridded)
        .groupBy(*_SITE_COLUMNS, *AXES)
        .agg(expr(reach).alias("reach"))
    )
