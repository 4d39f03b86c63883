"""Planar geometry as Column expressions: distances and point-in-ring tests.

Coordinates are plain planar numbers (longitude as x, latitude as y), as the map and
route jobs use them; no projection is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def planar_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Euclidean distance in raw degrees."""
    dx = lon2 - lon1
    dy = lat2 - lat1
    return F.sqrt(dx * dx + dy * dy)


def _edge(ring: Column, i: Column) -> tuple[Column, Column, Column, Column]:
    """Vertices of ring edge i, closing the ring from its last vertex to its first."""
    a = F.get(ring, i)
    b = F.get(ring, (i + 1) % F.size(ring))
    return a["lon"], a["lat"], b["lon"], b["lat"]


def strictly_inside(x: Column, y: Column, ring: Column) -> Column:
    """True when (x, y) lies in the interior of ``ring`` by the even-odd rule.

    ``ring`` is ``array<struct<lon, lat>>``, one outer boundary that need not repeat its
    first vertex.  Points on an edge or a vertex are outside; rings of fewer than three
    vertices contain nothing.  The test counts crossings of a ray towards +x with each
    edge, counting an edge only when exactly one end lies above the point, which handles
    rays passing through vertices.
    """
    edges = F.sequence(F.lit(0), F.size(ring) - 1)

    def crosses(i: Column) -> Column:
        ax, ay, bx, by = _edge(ring, i)
        straddles = (ay > y) != (by > y)
        return straddles & (x < (bx - ax) * (y - ay) / (by - ay) + ax)

    def on_edge(i: Column) -> Column:
        ax, ay, bx, by = _edge(ring, i)
        collinear = (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0
        within = (
            (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx)) & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by))
        )
        return collinear & within

    odd = F.aggregate(edges, F.lit(False), lambda acc, i: acc != F.coalesce(crosses(i), F.lit(False)))
    boundary = F.exists(edges, lambda i: F.coalesce(on_edge(i), F.lit(False)))
    return (F.size(ring) >= 3) & x.isNotNull() & y.isNotNull() & odd & ~boundary


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring as four Columns."""
    lons = F.transform(ring, lambda v: v["lon"])
    lats = F.transform(ring, lambda v: v["lat"])
    return {
        "min_lon": F.array_min(lons),
        "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }
