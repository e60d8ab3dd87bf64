"""Quadrilateral geometry on ``array<array<int>>`` corner lists, as Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xs(quad: Column) -> Column:
    return F.transform(quad, lambda p: F.get(p, 0))


def ys(quad: Column) -> Column:
    return F.transform(quad, lambda p: F.get(p, 1))


def clip_negative(quad: Column) -> Column:
    """Each coordinate below 0 becomes 0."""
    return F.transform(quad, lambda p: F.transform(p, lambda v: F.greatest(v, F.lit(0))))


def bounds(quad: Column) -> Column:
    """struct(x_min, y_min, x_max, y_max) of the corners."""
    return F.struct(F.array_min(xs(quad)).alias("x_min"), F.array_min(ys(quad)).alias("y_min"),
                    F.array_max(xs(quad)).alias("x_max"), F.array_max(ys(quad)).alias("y_max"))


def box_corners(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
    """Corners (x_min, y_min), (x_max, y_min), (x_max, y_max), (x_min, y_max)."""
    return F.array(F.array(x_min, y_min), F.array(x_max, y_min),
                   F.array(x_max, y_max), F.array(x_min, y_max))


def order_corners(quad: Column) -> Column:
    """[tl, tr, br, bl]: min x+y, min y-x, max x+y, max y-x; the first corner wins ties."""
    sums = F.transform(quad, lambda p: F.get(p, 0) + F.get(p, 1))
    diffs = F.transform(quad, lambda p: F.get(p, 1) - F.get(p, 0))

    def pick(arr: Column, best: Column) -> Column:
        return F.element_at(quad, F.array_position(arr, best).cast("int"))

    return F.array(pick(sums, F.array_min(sums)), pick(diffs, F.array_min(diffs)),
                   pick(sums, F.array_max(sums)), pick(diffs, F.array_max(diffs)))


def _dist(a: Column, b: Column) -> Column:
    return F.hypot((F.get(a, 0) - F.get(b, 0)).cast("double"), (F.get(a, 1) - F.get(b, 1)).cast("double"))


def rectified_size(ordered: Column) -> Column:
    """struct(rect_width, rect_height): the longer of each pair of opposite edges, floored."""
    tl, tr, br, bl = (F.get(ordered, i) for i in range(4))
    return F.struct(F.floor(F.greatest(_dist(tr, tl), _dist(br, bl))).cast("int").alias("rect_width"),
                    F.floor(F.greatest(_dist(bl, tl), _dist(br, tr))).cast("int").alias("rect_height"))


def row_crossings(quad: Column, y: Column) -> Column:
    """Sorted x positions where polygon edges (closing edge included) cross row ``y``.

    An edge counts when ``min(y_k, y_k+1) <= y < max(y_k, y_k+1)``; horizontal
    edges never count.
    """
    n = F.size(quad)

    def crossing(k: Column) -> Column:
        p = F.get(quad, k)
        q = F.get(quad, (k + 1) % n)
        x0, y0, x1, y1 = F.get(p, 0), F.get(p, 1), F.get(q, 0), F.get(q, 1)
        hit = (F.least(y0, y1) <= y) & (y < F.greatest(y0, y1))
        x = x0.cast("double") + (y - y0).cast("double") * (x1 - x0).cast("double") / (y1 - y0).cast("double")
        return F.when(hit, x)

    crossings = F.transform(F.sequence(F.lit(0), n - 1), crossing)
    return F.array_sort(F.filter(crossings, lambda c: c.isNotNull()))


def row_runs(quad: Column, y: Column) -> Column:
    """Maximal inclusive [x_start, x_end] runs of pixels x >= 0 inside the polygon on row y.

    Pixel x is inside when an odd number of crossings lie strictly to its right,
    i.e. ``c_(2i) <= x < c_(2i+1)`` for sorted crossings; adjacent runs merge.
    """
    c = row_crossings(quad, y)
    pairs = F.transform(F.sequence(F.lit(0), F.floor(F.size(c) / 2).cast("int") - 1),
                        lambda i: F.struct(
                            F.greatest(F.ceil(F.get(c, i * 2)), F.lit(0)).cast("int").alias("x_start"),
                            (F.ceil(F.get(c, i * 2 + 1)) - 1).cast("int").alias("x_end")))
    pairs = F.when(F.size(c) >= 2, pairs).otherwise(F.array().cast(
        "array<struct<x_start:int,x_end:int>>"))
    nonempty = F.filter(pairs, lambda r: r["x_start"] <= r["x_end"])
    empty = F.array().cast("array<struct<x_start:int,x_end:int>>")

    def merge(acc: Column, r: Column) -> Column:
        last = F.element_at(acc, -1)
        joined = F.concat(F.slice(acc, 1, F.size(acc) - 1),
                          F.array(F.struct(last["x_start"].alias("x_start"),
                                           F.greatest(last["x_end"], r["x_end"]).alias("x_end"))))
        return F.when((F.size(acc) > 0) & (last["x_end"] + 1 >= r["x_start"]), joined) \
            .otherwise(F.concat(acc, F.array(r)))

    return F.aggregate(nonempty, empty, merge)
