"""Planar polygon geometry in degrees. A ring is an ``array<struct<latitude, longitude>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    concat_ws,
    forall,
    get,
    lit,
    printf,
    size,
    struct,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
)

from plantlake.functions.payload import evaluate_once
from plantlake.functions.text import words

_COORDINATE_PAIR_PATTERN = r"\A-?\d+(\.\d+)?,-?\d+(\.\d+)?\z"


def parse_ring(polygon: Column) -> Column:
    """Parse a closed ring of four or more ``latitude,longitude`` pairs; return null if invalid."""

    def parse_vertex(pair: Column) -> Column:
        latitude = substring_index(pair, ",", 1).try_cast("double").alias("latitude")
        longitude = substring_index(pair, ",", -1).try_cast("double").alias("longitude")
        return when(pair.rlike(_COORDINATE_PAIR_PATTERN), struct(latitude, longitude))

    def validate_ring(ring: Column) -> Column:
        is_complete = (size(ring) >= 4) & forall(ring, lambda point: point.isNotNull())
        return when(is_complete & (get(ring, 0) == try_element_at(ring, lit(-1))), ring)

    return evaluate_once(transform(words(polygon), parse_vertex), validate_ring)


def contains(ring: Column, latitude: Column, longitude: Column) -> Column:
    """Return whether the ring contains the point, using eastward ray casting (even-odd rule)."""

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = get(ring, index + 1)
        fraction = try_divide(
            latitude - start["latitude"], end["latitude"] - start["latitude"]
        )
        crossing_longitude = start["longitude"] + fraction * (
            end["longitude"] - start["longitude"]
        )
        spans_latitude = (start["latitude"] > latitude) != (end["latitude"] > latitude)
        return spans_latitude & (longitude < crossing_longitude)

    return size(F.filter(ring, ray_crosses_edge)) % 2 == 1


def has_valid_coordinates(positions: Column) -> Column:
    """Return whether all latitudes and longitudes are in range."""
    return forall(
        positions,
        lambda pos: pos["latitude"].between(-90, 90)
        & pos["longitude"].between(-180, 180),
    )


def describe_geometry(positions: Column) -> dict[str, Column]:
    """Return the geometry type, WKT, position count and bounding box of a point or ring."""
    is_point = size(positions) == 1
    pairs = transform(
        positions, lambda pos: concat_ws(" ", pos["longitude"], pos["latitude"])
    )
    wkt_template = when(is_point, "POINT (%s)").otherwise("POLYGON ((%s))")
    return {
        "geometry_type": when(is_point, "POINT").otherwise("POLYGON"),
        "geometry": printf(wkt_template, concat_ws(", ", pairs)),
        "position_count": size(positions),
        **{
            f"{bound}_{axis}": bound_fn(positions[axis])
            for axis in ("longitude", "latitude")
            for bound, bound_fn in (("min", array_min), ("max", array_max))
        },
    }
