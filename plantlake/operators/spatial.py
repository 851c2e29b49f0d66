"""Point-in-polygon spatial join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
)

from plantlake.functions.geometry import contains
from plantlake.operators.joins import tiled_join

_AXES = ("latitude", "longitude")
_CELLS_ACROSS = 4
_FINEST_LEVEL = -30
# Coordinates beyond this limit are clamped to the outermost cells to keep cell indices in range.
_GRID_LIMIT = 1024.0


def _clamp_to_grid(degrees: Column) -> Column:
    return least(greatest(degrees, lit(-_GRID_LIMIT)), lit(_GRID_LIMIT))


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / F.pow(2, "_level"))


def points_in_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join points (``latitude``, ``longitude``) to the polygons (``ring``) that contain them.

    Uses a multi-level grid index with power-of-two cell sizes. Each polygon is indexed at the level
    where its bounding box spans a few cells, which limits false candidates for polygons of any
    size. Each point is looked up once per level in use before the exact containment test.
    """
    bbox_min = {axis: col(f"_low_{axis}") for axis in _AXES}
    bbox_max = {axis: col(f"_high_{axis}") for axis in _AXES}
    extent = greatest(*(bbox_max[axis] - bbox_min[axis] for axis in _AXES))
    level = greatest(ceil(log2(extent / _CELLS_ACROSS)), lit(_FINEST_LEVEL))
    bboxes = polygons.select(
        "*",
        *(
            _clamp_to_grid(array_min(f"ring.{axis}")).alias(f"_low_{axis}")
            for axis in _AXES
        ),
        *(
            _clamp_to_grid(array_max(f"ring.{axis}")).alias(f"_high_{axis}")
            for axis in _AXES
        ),
    ).withColumn("_level", level)

    levels = bboxes.select(collect_set("_level")).scalar()
    point_cells = points.withColumn("_levels", levels).withColumn(
        "_level", explode("_levels")
    )
    polygon_cells = bboxes
    for axis in _AXES:
        cells = sequence(_cell_index(bbox_min[axis]), _cell_index(bbox_max[axis]))
        polygon_cells = polygon_cells.withColumn(f"_cell_{axis}", explode(cells))
        point_cells = point_cells.withColumn(
            f"_cell_{axis}", _cell_index(_clamp_to_grid(col(axis)))
        )

    candidates = tiled_join(
        polygon_cells, point_cells, ["_level", *(f"_cell_{axis}" for axis in _AXES)]
    )
    for axis in _AXES:
        candidates = candidates.filter(
            _clamp_to_grid(col(axis)).between(bbox_min[axis], bbox_max[axis])
        )
    matches = candidates.filter(
        contains(col("ring"), col("latitude"), col("longitude"))
    )
    return matches.select(*points.columns, *polygons.columns)
