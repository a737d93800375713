"""Exact nearest-neighbour search over geographic places, using a hierarchical grid index.

Places are points on the unit sphere, where chord distance has the same ordering as great-circle
distance, so the poles and the date line need no special handling. At each level, cells that cannot
contain a point's nearest place are pruned, and the rest are joined to their non-empty child cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpanel.runtime import materialize

EARTH_RADIUS_KM = 6371

# Grid resolution per level, in cells per earth radius: from one global cell to 50-metre cells.
_CELLS_PER_RADIUS = (1 / 4, 2**2, 2**5, 2**8, 2**11, 2**14, 2**17)
_AXES = "xyz"


def _with_unit_vector(df: DataFrame, output_col: str) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    coords = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return df.withColumn(
        output_col, F.struct([c.alias(axis) for c, axis in zip(coords, _AXES)])
    )


def _norm_sql(a: str, op: str, b: str) -> str:
    return (
        f"sqrt({' + '.join(f'pow({a}.{axis} {op} {b}.{axis}, 2)' for axis in _AXES)})"
    )


def _cell_id_sql(level: int) -> str:
    x, y, z = (
        f"floor((place.{axis} + 1) * {_CELLS_PER_RADIUS[level]}D)" for axis in _AXES
    )
    return f"(shiftleft({x}, 40) + shiftleft({y}, 20) + {z})"


def _build_cell_index(places_df: DataFrame) -> DataFrame:
    """Return each non-empty cell with its parent cell and a bounding sphere of its places."""
    levels = range(1, len(_CELLS_PER_RADIUS))
    cell_structs = [
        f"({i} AS level, {_cell_id_sql(i - 1)} AS parent, {_cell_id_sql(i)} AS cell)"
        for i in levels
    ]
    bbox_aggs = [
        F.struct([agg_fn(f"place.{axis}").alias(axis) for axis in _AXES]).alias(name)
        for agg_fn, name in ((F.min, "low"), (F.max, "high"))
    ]
    centre_sql = ", ".join(
        f"(low.{axis} + high.{axis}) / 2 AS {axis}" for axis in _AXES
    )
    return materialize(
        places_df.selectExpr("place", f"inline(array({', '.join(cell_structs)}))")
        .groupBy("level", "parent", "cell")
        .agg(*bbox_aggs)
        .selectExpr(
            "*",
            f"({centre_sql}) AS centre",
            f"{_norm_sql('high', '-', 'low')} / 2 AS radius",
        )
        .drop("low", "high")
    )


def find_nearest_places(
    points_df: DataFrame,
    places_df: DataFrame,
    name_col: str,
    tie_tolerance_km: float = 1e-6,
) -> DataFrame:
    """Return the nearest place's name and ``distance_km`` for each distinct ``lat`` and ``lon``.

    Places within ``tie_tolerance_km`` of the minimum distance are tied, and the smallest name is
    chosen. The result is empty if there are no places.
    """
    places_df = materialize(
        _with_unit_vector(places_df.select("lat", "lon", name_col).distinct(), "place")
    )
    cells_df = _build_cell_index(places_df)
    point_window = Window.partitionBy("lat", "lon")
    distance_sql = _norm_sql("point", "-", "centre")
    margin = 2 * tie_tolerance_km / EARTH_RADIUS_KM + 1e-14
    candidates_df = _with_unit_vector(
        points_df.select("lat", "lon").distinct(), "point"
    )
    for level in range(1, len(_CELLS_PER_RADIUS)):
        children_df = cells_df.filter(F.col("level") == level)
        if level == 1:
            # The top level has at most 9^3 cells, few enough to collect into one array.
            top_cells = children_df.agg(
                F.collect_list(F.struct("cell", "centre", "radius"))
            ).scalar()
            expanded_df = candidates_df.withColumn("top", top_cells).select(
                "*", F.inline("top")
            )
        else:
            expanded_df = candidates_df.join(children_df, "parent")
        candidates_df = (
            expanded_df.withColumn(
                "at_most", F.expr(f"min({distance_sql} + radius)").over(point_window)
            )
            .filter(f"{distance_sql} - radius <= at_most + {margin}D")
            .selectExpr("lat", "lon", "point", "cell AS parent")
        )

    angle_sql = f"2 * atan2({_norm_sql('point', '-', 'place')}, {_norm_sql('point', '+', 'place')})"
    return (
        candidates_df.join(
            places_df.selectExpr(f"{_cell_id_sql(-1)} AS parent", "place", name_col),
            "parent",
        )
        .withColumn("km", F.expr(f"{EARTH_RADIUS_KM} * {angle_sql}"))
        .withColumn("least_km", F.min("km").over(point_window))
        .filter(F.col("km") <= F.col("least_km") + tie_tolerance_km)
        .groupBy("lat", "lon")
        .agg(F.min(name_col).alias(name_col), F.min("km").alias("distance_km"))
    )
