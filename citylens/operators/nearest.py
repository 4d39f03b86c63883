"""Exact nearest-neighbour join of points in a plane.

Testing every point against every target doesn't scale, and a search of fixed reach misses
targets that lie farther away.  Here both sides fall into cells of one grid, and cells of
points are paired with cells of targets, from coarse ones to fine ones: a pair is split
further only if it could hold the nearest target of some point.  Of the targets left for a
cell, those go that another one beats at all four corners, and so everywhere between them.
A few targets stay per cell, however far away, among which each point finds its own.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylens.functions.geometry import planar_distance
from citylens.workspace import shared_root

#: Targets in an occupied cell, on average, above which the grid is made finer.
TARGETS_PER_CELL = 48
SMALLEST_CELL = 1e-7
LEVELS_PER_CHECKPOINT = 6
#: Relative slack on distances between cells, for points that rounding puts beside their cell.
SLACK = 1e-9


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def _is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def target_cell_size(targets: DataFrame) -> float | None:
    """A cell size that spreads ``targets`` (x, y) over enough cells; None without targets.

    Reads one aggregate row per size tried.
    """
    box = targets.agg(
        F.count(F.lit(1)).alias("n"), (F.max("x") - F.min("x")).alias("width"), (F.max("y") - F.min("y")).alias("height")
    ).first()
    if not box["n"]:
        return None
    size = max(SMALLEST_CELL, max(box["width"], box["height"]) / math.sqrt(box["n"]))
    while size > SMALLEST_CELL:
        cells = targets.agg(F.approx_count_distinct(F.struct(_cell(F.col("x"), size), _cell(F.col("y"), size)))).first()[0]
        if cells * TARGETS_PER_CELL >= box["n"]:
            break
        size = max(SMALLEST_CELL, size / 4)
    return size


def _parents(cells: DataFrame, level: int, names: list[str]) -> DataFrame:
    """Occupied cells of size 2^``level``, each with the cell of twice that size around it."""
    x, y = cells.columns[:2]
    shifted = [F.shiftright(F.col(c), n) for n in (level + 1, level) for c in (x, y)]
    return cells.select(*[c.alias(name) for c, name in zip(shifted, names)]).distinct()


def _narrow(pairs: DataFrame, own: DataFrame, others: DataFrame) -> DataFrame:
    """Split pairs of cells into quarters and keep those that may hold the nearest target of some point."""
    quarters = pairs.join(own, ["ox", "oy"]).join(others, ["px", "py"])
    dx, dy = (F.abs(F.col(a) - F.col(b)).cast("double") for a, b in (("cx", "sx"), ("cy", "sy")))
    near = F.greatest(dx - 1, F.lit(0.0)) ** 2 + F.greatest(dy - 1, F.lit(0.0)) ** 2
    measured = quarters.select("cx", "cy", "sx", "sy", near.alias("near"), ((dx + 1) ** 2 + (dy + 1) ** 2).alias("far"))
    reach = F.min("far").over(Window.partitionBy("cx", "cy"))
    kept = measured.withColumn("reach", reach).where(F.col("near") <= F.col("reach") * (1 + SLACK))
    return kept.select(F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.col("sx").alias("px"), F.col("sy").alias("py"))


def _without_beaten(choices: DataFrame, size: float) -> DataFrame:
    """Drop from each cell's ``choices`` the targets that are farther than another one from all its corners.

    The points nearer to one target than to another lie on one side of a line, so what holds
    at the corners holds within the cell.
    """
    corners = [((F.col("cx") + i) * F.lit(size), (F.col("cy") + j) * F.lit(size)) for i in (0, 1) for j in (0, 1)]
    squares = lambda t: F.array(*[(t["x"] - x) ** 2 + (t["y"] - y) ** 2 for x, y in corners])
    measured = choices.withColumn("far", F.transform("choices", squares))
    for i in range(4):
        measured = measured.withColumn(f"best{i}", F.array_min(F.transform("far", lambda d: F.struct(d[i].alias("at"), d.alias("far"))))["far"])
    margin = F.lit(SLACK * size**2)
    beaten = lambda d, best: reduce(and_, [d[k] > F.col(best)[k] * (1 + SLACK) + margin for k in range(4)])
    stays = lambda t, n: ~reduce(or_, [beaten(F.get("far", n), f"best{i}") for i in range(4)])
    return measured.select("cx", "cy", F.filter("choices", stays).alias("choices"))


def nearest_join(points: DataFrame, targets: DataFrame) -> DataFrame:
    """``points`` with the nearest target's ``target_id`` and its planar ``distance``.

    ``points`` has ``x, y`` and any other columns; ``targets`` has ``target_id, x, y``.  Of
    targets at equal distance the smaller id counts.  Every point with finite coordinates has
    one row, at any distance; points and targets without are left out, and without targets
    there are no rows.  Points are read twice, so pass a written table; they are joined on
    their cell, whose targets are gathered in one short list.
    """
    shared_root(points.sparkSession)
    points = points.where(_is_finite(F.col("x")) & _is_finite(F.col("y")))
    targets = targets.where(_is_finite(F.col("x")) & _is_finite(F.col("y"))).select("target_id", "x", "y").checkpoint()
    size = target_cell_size(targets)
    if size is None:
        return points.limit(0).select("*", F.lit(None).cast("long").alias("target_id"), F.lit(None).cast("double").alias("distance"))
    placed = targets.select("*", _cell(F.col("x"), size).alias("sx"), _cell(F.col("y"), size).alias("sy"))
    box = placed.agg(F.min("sx").alias("x0"), F.max("sx").alias("x1"), F.min("sy").alias("y0"), F.max("sy").alias("y1")).first()
    # At the top, at most two squares a side hold all targets.
    levels = max(1, (box["x1"] - box["x0"]).bit_length(), (box["y1"] - box["y0"]).bit_length())
    top = [
        F.struct(F.lit(x).cast("long").alias("px"), F.lit(y).cast("long").alias("py"))
        for x in range(box["x0"] >> levels, (box["x1"] >> levels) + 1)
        for y in range(box["y0"] >> levels, (box["y1"] >> levels) + 1)
    ]
    located = points.withColumn("cx", _cell(F.col("x"), size)).withColumn("cy", _cell(F.col("y"), size))
    own, others = located.select("cx", "cy").distinct().checkpoint(), placed.select("sx", "sy").distinct()
    pairs = _parents(own, levels - 1, ["ox", "oy", "cx", "cy"]).select("ox", "oy").distinct().select("ox", "oy", F.inline(F.array(*top)))
    for level in reversed(range(levels)):
        pairs = _narrow(pairs, _parents(own, level, ["ox", "oy", "cx", "cy"]), _parents(others, level, ["px", "py", "sx", "sy"]))
        if level % LEVELS_PER_CHECKPOINT == 0:
            pairs = pairs.checkpoint()
    choices = (
        pairs.withColumnsRenamed({"ox": "cx", "oy": "cy"})
        .join(placed.select("target_id", "x", "y", F.col("sx").alias("px"), F.col("sy").alias("py")), ["px", "py"])
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct("target_id", "x", "y")).alias("choices"))
    )
    choices = _without_beaten(choices, size).checkpoint()
    measure = lambda t: F.struct(planar_distance(t["x"], t["y"], F.col("x"), F.col("y")).alias("distance"), t["target_id"].alias("target_id"))
    nearest = F.array_min(F.transform("choices", measure))
    found = located.join(choices, ["cx", "cy"]).withColumn("nearest", nearest)
    return found.select(*points.columns, "nearest.target_id", "nearest.distance")
