"""Joins by position: points in boxes, and points near one another.

Both meet over grid cells, so they are equality joins that Spark can shuffle
and split; the exact condition is checked within a cell.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000.0  # metres
CELL_DEGREES = 1.0


def _cell(degrees: Column | str) -> Column:
    return F.floor((F.col(degrees) if isinstance(degrees, str) else degrees) / CELL_DEGREES)


def in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each point with every box that holds it, edges included.

    ``points`` have ``latitude`` and ``longitude`` in degrees, ``boxes``
    ``lamin``, ``lamax``, ``lomin`` and ``lomax``; no other names may be
    common. A box is sent to each grid cell that it touches. Points without a
    position and boxes without all four edges, or with crossed ones, match nothing.
    """
    covered = boxes.where("lamin <= lamax and lomin <= lomax")
    covered = covered.withColumn("_row", F.explode(F.sequence(_cell("lamin"), _cell("lamax"))))
    covered = covered.withColumn("_column", F.explode(F.sequence(_cell("lomin"), _cell("lomax"))))
    placed = points.where("latitude is not null and longitude is not null")
    placed = placed.withColumns({"_row": _cell("latitude"), "_column": _cell("longitude")})
    inside = F.col("latitude").between(F.col("lamin"), F.col("lamax")) & F.col("longitude").between(F.col("lomin"), F.col("lomax"))
    return placed.join(covered, ["_row", "_column"]).where(inside).drop("_row", "_column")


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres of two positions in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def close_pairs(points: DataFrame, together: str, name: str, within: float) -> DataFrame:
    """Pairs of points that share ``together`` and lie less than ``within`` metres apart.

    ``points`` have ``latitude``, ``longitude`` and a ``name`` that is unique
    among those that share ``together``. Returns ``together``, the structs
    ``a`` and ``b`` of both points in order of their names, and ``distance_m``.

    Points are placed in space, not on a map: cells are cubes a little wider
    than ``within``, so poles and the 180th meridian are cells like any other.
    A point is sent to its own cube and to half of those around it, and so
    meets every near point once.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    side = within * 1.001 + 1
    cubes = {axis: F.floor(value * EARTH_RADIUS / side) for axis, value in axes.items()}
    placed = points.select(together, F.struct(*[c for c in points.columns if c != together]).alias("_point"), *[v.alias(k) for k, v in cubes.items()])
    around = [shift for shift in product((0, 1, -1), repeat=3) if shift >= (0, 0, 0)]
    moved = F.array(*[F.struct(*[(F.col(axis) + by).alias(axis) for axis, by in zip(axes, shift)], F.lit(shift == (0, 0, 0)).alias("_own")) for shift in around])
    sent = placed.select(together, F.col("_point").alias("_other"), F.inline(moved))
    met = sent.join(placed, [together, *axes]).where(~F.col("_own") | (F.col(f"_other.{name}") < F.col(f"_point.{name}")))
    swap = F.col(f"_other.{name}") < F.col(f"_point.{name}")
    pairs = met.select(
        together, F.when(swap, F.col("_other")).otherwise(F.col("_point")).alias("a"), F.when(swap, F.col("_point")).otherwise(F.col("_other")).alias("b")
    )
    apart = distance(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    return pairs.withColumn("distance_m", apart).where(F.col("distance_m") < within)
