"""Exact 2D k-nearest-neighbour search using equi-joins on grid cells instead of a cross join.

1. Group points with identical coordinates into a *site*, keeping only the ids that could be selected.
2. Use adjacent sites on a Z-order curve to compute each site's search radius (``reach``), which is
   guaranteed to contain enough other sites.
3. Join each site to the few cells that overlap its search radius, on a grid whose cell size is close
   to that radius. Dense regions therefore use fine grids and sparse regions use coarse ones.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import collect_list, explode, expr, lit, row_number, struct

from carbonpanel.operators.ordering import add_row_numbers
from carbonpanel.operators.skew import skew_join
from carbonpanel.workspace import materialize

# Bound on the absolute value of a coordinate. It covers the logarithm of any positive double.
EXTENT = 1024

# Cells at level n are 4^n wide. Levels range from the resolution of a double to the full extent.
_FINEST_LEVEL, _COARSEST_LEVEL = -25, 6
_SITES_PER_STRETCH = 4096
_COORDINATE_COLUMNS = ["x", "y"]


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row in ``points`` (``id, x, y``), excluding itself.

    Returns ``id, place, neighbour, distance``, where ``place`` is the 1-based rank by ascending
    distance, with ties broken by the lower id.
    """
    points = materialize(points)
    lowest_ids = _first(
        points, Window.partitionBy(*_COORDINATE_COLUMNS).orderBy("id"), k + 1
    )
    sites = materialize(
        _with_search_radius(
            lowest_ids.groupBy(*_COORDINATE_COLUMNS).agg(
                collect_list("id").alias("ids")
            ),
            k,
        )
    )

    distance_window = Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(
        "distance", "neighbour"
    )
    nearest = (
        _first(_find_within_radius(sites), distance_window, k + 1)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest"))
    )
    neighbours_sql = f"slice(filter(nearest, near -> near.neighbour != id), 1, {k})"
    neighbours = skew_join(points, nearest, _COORDINATE_COLUMNS).selectExpr(
        "id", f"posexplode({neighbours_sql}) AS (index, near)"
    )
    return neighbours.selectExpr(
        "id", "index + 1 AS place", "near.neighbour", "near.distance"
    )


def _first(table: DataFrame, window: WindowSpec, n: int) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the group limit in each task before the shuffle."""
    return (
        table.withColumn("rank", row_number().over(window))
        .where(f"rank <= {n}")
        .drop("rank")
    )


def _z_order(shift: int) -> str:
    """Build SQL for a Z-order key, interleaving 31 bits of each coordinate by parsing them as base-4 digits."""
    x, y = (
        f"bigint(conv(bin(shiftright(floor({axis} * {2**61 // EXTENT}) + {2**61}, {shift}) & {2**31 - 1}), 4, 10))"
        for axis in _COORDINATE_COLUMNS
    )
    return f"2 * {x} + {y}"


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    z_indexed = sites.withColumns(
        {"z_high": expr(_z_order(31)), "z_low": expr(_z_order(0))}
    )
    numbered = add_row_numbers(
        z_indexed, ["z_high", "z_low", *_COORDINATE_COLUMNS], "step"
    )
    last_bucket = max(0, numbered.count() // _SITES_PER_STRETCH - 1)
    bucket = expr(f"least((step - 1) DIV {_SITES_PER_STRETCH}, {last_bucket})")
    adjacent_sites = collect_list(struct(*_COORDINATE_COLUMNS)).over(
        Window.partitionBy(bucket).orderBy("step").rowsBetween(-k, k)
    )
    distances_sql = (
        "sort_array(transform(beside, other -> hypot(other.x - x, other.y - y)))"
    )
    return numbered.withColumn("beside", adjacent_sites).selectExpr(
        *_COORDINATE_COLUMNS,
        "ids",
        f"coalesce(get({distances_sql}, {k}), {4 * EXTENT}) * (1 + 1e-9) AS reach",
        f"int(greatest({_FINEST_LEVEL}, least({_COARSEST_LEVEL}, ceil(log(4, reach))))) AS level",
    )


def _find_within_radius(sites: DataFrame) -> DataFrame:
    """Return ``x, y, distance, neighbour`` for every id within each site's search radius."""
    levels = [row.level for row in sites.select("level").distinct().collect()]
    candidate_sites = sites.select(
        *_COORDINATE_COLUMNS,
        "ids",
        explode(lit(levels).cast("array<int>")).alias("level"),
    ).selectExpr(
        "level",
        *(
            f"floor({axis} / pow(4, level)) AS cell_{axis}"
            for axis in _COORDINATE_COLUMNS
        ),
        "x AS at_x",
        "y AS at_y",
        "ids",
    )
    query_sites = sites.drop("ids")
    for axis in _COORDINATE_COLUMNS:
        cell_range_sql = f"sequence(floor(({axis} - reach) / pow(4, level)), floor(({axis} + reach) / pow(4, level)))"
        query_sites = query_sites.withColumn(
            f"cell_{axis}", explode(expr(cell_range_sql))
        )
    return (
        skew_join(candidate_sites, query_sites, ["level", "cell_x", "cell_y"])
        .withColumn(
            "distance", expr("sqrt((x - at_x) * (x - at_x) + (y - at_y) * (y - at_y))")
        )
        .where("distance <= reach")
        .select(*_COORDINATE_COLUMNS, "distance", explode("ids").alias("neighbour"))
    )
