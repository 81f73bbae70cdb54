"""Nearest-neighbour lookups between points (sites, probes) and grid cells or other points.

None of these compares every point with every cell.

On a regular latitude/longitude grid every row has one latitude and every
column one longitude, so the planar distance splits into a latitude part and
a longitude part and the nearest cell is the nearest row crossed with the
nearest column. The search therefore runs on each grid's axes (a few thousand
values per grid) instead of its cells. A grid's box bounds the distance to its
nearest cell from below and above; only grids whose lower bound is within the
least upper bound are searched, usually one per point, however far the point
lies from all grids. There is no distance cap.

Grids that are not regular (a curvilinear tile) are searched cell by cell in
buckets that grow until the winner is certain. Each round's winners are written
to the scratch folder, so a round never recomputes the ones before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import MAX_BROADCAST_ROWS, broadcast_if_small, materialise

# Grid boxes that a point is compared with at a time.
BLOCK_GRIDS = 5_000
CELL_BUCKET_DEG = 0.25
GROWTH = 32
# Buckets of this size hold every coordinate in one 3 x 3 neighbourhood.
LARGEST_BUCKET_DEG = 1024.0
# Accept a winner only if it is below this fraction of the bucket size (guards float rounding).
SAFETY = 1.0 - 1e-9


def _neighbours():
    """The nine bucket offsets of a 3 x 3 neighbourhood."""
    return F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
                     for di in (-1, 0, 1) for dj in (-1, 0, 1)])


def _has_position():
    """A usable position: lat and lon present and not NaN (NaN cannot be bucketed)."""
    return (F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & ~F.isnan(F.col("lat")) & ~F.isnan(F.col("lon")))


def _neighbour_keys(points: DataFrame, key: str, size: float) -> DataFrame:
    return (points
            .withColumn("_n", F.explode(_neighbours()))
            .select(key, "lat", "lon",
                    (F.floor(F.col("lat") / size) + F.col("_n.di")).alias("bi"),
                    (F.floor(F.col("lon") / size) + F.col("_n.dj")).alias("bj")))


def _materialise(df: DataFrame) -> DataFrame:
    return materialise(df, "nearest")


def _escalate(points: DataFrame, key: str, first_size: float, best_at) -> DataFrame:
    """Rounds of bucketed search with growing buckets until every point has a certified winner.

    ``best_at(points, size)`` returns key, grid_id, cell_id, d2 for points with
    any candidate. A winner with d2 < size^2 is exact; the rest go on.
    """
    found = []
    remaining = points
    size = first_size
    while True:
        last = size >= LARGEST_BUCKET_DEG
        best = _materialise(best_at(remaining, size))
        accepted = best if last else best.filter(F.col("d2") < (size * SAFETY) ** 2)
        found.append(accepted)
        if last:
            break
        remaining = remaining.join(accepted.select(key), key, "left_anti")
        if remaining.isEmpty():
            break
        size *= GROWTH
    return reduce(lambda a, b: a.unionByName(b), found)


def axis_table(grid: DataFrame) -> DataFrame:
    """One row per grid: its latitude rows ``ys`` and longitude columns ``xs`` as (v, idx) by value, and whether it is ``regular``.

    Each cell gives its row and its column in one pass (partial aggregation before the shuffle).
    """
    pairs = grid.select("grid_id", F.explode(F.array(
        F.struct(F.lit("y").alias("kind"), F.col("y").alias("idx"), F.col("lat").alias("v")),
        F.struct(F.lit("x").alias("kind"), F.col("x").alias("idx"), F.col("lon").alias("v")))).alias("p"))
    values = (pairs.select("grid_id", "p.kind", "p.idx", "p.v")
              .groupBy("grid_id", "kind", "idx").agg(F.min("v").alias("v"), F.max("v").alias("v_hi")))

    def axis(kind):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("v", "idx"))))
    return _materialise(values.groupBy("grid_id").agg(axis("y").alias("ys"), axis("x").alias("xs"),
                                                      F.bool_and(F.col("v") == F.col("v_hi")).alias("regular")))


def _box_buckets(boxes: DataFrame, size: float) -> DataFrame:
    """(grid_id, bi, bj) for every bucket a grid's box, grown by half a gap, overlaps."""
    b = boxes.select(
        "grid_id",
        F.floor((F.col("lat0") - F.col("gy") / 2) / size).alias("i0"),
        F.floor((F.col("lat1") + F.col("gy") / 2) / size).alias("i1"),
        F.floor((F.col("lon0") - F.col("gx") / 2) / size).alias("j0"),
        F.floor((F.col("lon1") + F.col("gx") / 2) / size).alias("j1"))
    return (b.select("grid_id", "j0", "j1", F.explode(F.sequence("i0", "i1")).alias("bi"))
            .select("grid_id", "bi", F.explode(F.sequence("j0", "j1")).alias("bj")))


def _half_gap(axis: str):
    """Half the largest gap between neighbouring values: no coordinate within the axis is farther from a value."""
    n = F.size(axis) - 1
    gaps = F.zip_with(F.slice(axis, 1, n), F.slice(axis, 2, n), lambda a, b: b["v"] - a["v"])
    return F.coalesce(F.array_max(gaps), F.lit(0.0)) / 2


def _near_grids(points: DataFrame, axes: DataFrame, key: str, n_grids: int) -> DataFrame:
    """Each point with the grids that can hold its nearest cell.

    The boxes travel as a few rows of ``BLOCK_GRIDS`` each, so a point is compared with
    all boxes inside an expression and only the grids left over become rows.
    """
    boxes = axes.select(F.pmod(F.xxhash64("grid_id"), F.lit(n_grids // BLOCK_GRIDS + 1)).alias("block"), F.struct(
        "grid_id", F.element_at("ys", 1)["v"].alias("lat0"), F.element_at("ys", -1)["v"].alias("lat1"),
        F.element_at("xs", 1)["v"].alias("lon0"), F.element_at("xs", -1)["v"].alias("lon1"),
        _half_gap("ys").alias("gy"), _half_gap("xs").alias("gx")).alias("box"))
    blocks = boxes.groupBy("block").agg(F.collect_list("box").alias("boxes"))

    def away(q, lo, hi):
        return F.greatest(lo - q, q - hi, F.lit(0.0))

    def least(b):
        dy, dx = away(F.col("lat"), b["lat0"], b["lat1"]), away(F.col("lon"), b["lon0"], b["lon1"])
        return dy * dy + dx * dx

    def most(b):
        dy = F.greatest(away(F.col("lat"), b["lat0"], b["lat1"]), b["gy"])
        dx = F.greatest(away(F.col("lon"), b["lon0"], b["lon1"]), b["gx"])
        return dy * dy + dx * dx

    pairs = points.crossJoin(blocks).withColumn("_most", F.array_min(F.transform("boxes", most)) * (2 - SAFETY))
    return pairs.select(key, "lat", "lon", F.explode(F.filter("boxes", lambda b: least(b) <= F.col("_most"))).alias("_b")) \
        .select(key, "lat", "lon", "_b.grid_id")


def _nearest_regular(points: DataFrame, grid: DataFrame, axes: DataFrame, key: str, n_grids: int) -> DataFrame:
    def nearest(axis, coord):
        return F.array_min(F.transform(axis, lambda s: F.struct(F.abs(s["v"] - F.col(coord)).alias("gap"), s["idx"].alias("idx"))))
    found = (_near_grids(points, axes, key, n_grids).join(axes, "grid_id")
             .select(key, "lat", "lon", "grid_id", nearest("ys", "lat").alias("ny"), nearest("xs", "lon").alias("nx")))
    d2 = F.col("ny.gap") * F.col("ny.gap") + F.col("nx.gap") * F.col("nx.gap")
    best = F.min(F.struct(d2.alias("d2"), "grid_id", F.col("ny.idx").alias("y"), F.col("nx.idx").alias("x"), "lat", "lon"))
    won = _materialise(found.groupBy(key).agg(best.alias("b")).select(key, "b.*"))
    # Far to one side of a grid, neighbouring rows (or columns) can round to the same distance though
    # one gap is smaller; the winner's neighbours are compared by distance so that the lowest cell_id wins.
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = (won.select(key, "grid_id", "lat", "lon", "x", F.explode(F.transform(steps, lambda d: F.col("y") + d)).alias("y"))
              .select(key, "grid_id", "lat", "lon", "y", F.explode(F.transform(steps, lambda d: F.col("x") + d)).alias("x")))
    # At most nine rows per point meet the cells; they are broadcast when the points are few.
    around = F.broadcast(around) if 9 * won.count() <= MAX_BROADCAST_ROWS else around
    cells = grid.select("grid_id", "y", "x", "cell_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    dy, dx = F.abs(F.col("c_lat") - F.col("lat")), F.abs(F.col("c_lon") - F.col("lon"))
    return (cells.join(around, ["grid_id", "y", "x"])
            .groupBy(key, "grid_id").agg(F.min(F.struct((dy * dy + dx * dx).alias("d2"), "cell_id")).alias("b"))
            .select(key, "grid_id", "b.cell_id", "b.d2"))


def _nearest_irregular(points: DataFrame, grid: DataFrame, key: str) -> DataFrame:
    cells = grid.select("grid_id", "cell_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))

    def best_at(pts: DataFrame, size: float) -> DataFrame:
        bucketed = cells.select("*", F.floor(F.col("c_lat") / size).alias("bi"),
                                F.floor(F.col("c_lon") / size).alias("bj"))
        pairs = _neighbour_keys(pts, key, size).join(bucketed, ["bi", "bj"])
        dy = F.col("c_lat") - F.col("lat")
        dx = F.col("c_lon") - F.col("lon")
        return (pairs.groupBy(key)
                .agg(F.min(F.struct((dy * dy + dx * dx).alias("d2"), "grid_id", "cell_id")).alias("b"))
                .select(key, "b.grid_id", "b.cell_id", "b.d2"))

    return _escalate(points, key, CELL_BUCKET_DEG, best_at)


def nearest_cell(points: DataFrame, grid: DataFrame, key: str = "site_id") -> DataFrame:
    """Nearest grid cell (over all grids) to each point with a lat and lon.

    Distance is planar squared degrees, d2 = dlat^2 + dlon^2, with no longitude
    wrap and no limit. Ties go to the lowest grid_id, then the lowest cell_id.
    Returns ``key, grid_id, cell_id, d2``.
    """
    pts = points.filter(_has_position()).select(key, "lat", "lon")
    axes = axis_table(grid)
    kinds = {r["regular"]: r["count"] for r in axes.groupBy("regular").count().collect()}
    if False not in kinds:
        return _nearest_regular(pts, grid, axes, key, kinds.get(True, 0))
    of_kind = lambda regular: grid.join(axes.filter(F.col("regular") == regular).select("grid_id"), "grid_id", "left_semi")
    parts = [_nearest_irregular(pts, of_kind(False), key)]
    if True in kinds:
        parts.append(_nearest_regular(pts, of_kind(True), axes.filter("regular"), key, kinds[True]))
    both = reduce(lambda a, b: a.unionByName(b), parts)
    return (both.groupBy(key).agg(F.min(F.struct("d2", "grid_id", "cell_id")).alias("b"))
            .select(key, "b.grid_id", "b.cell_id", "b.d2"))


def _axes(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    lat_axis = grid.groupBy("grid_id", "y").agg(F.min("lat").alias("v")).withColumnRenamed("y", "idx")
    lon_axis = grid.groupBy("grid_id", "x").agg(F.min("lon").alias("v")).withColumnRenamed("x", "idx")
    return lat_axis, lon_axis


def _axis_summary(axis: DataFrame) -> DataFrame:
    """Per grid: axis range and the largest gap between consecutive values (the bucket size)."""
    w = Window.partitionBy("grid_id").orderBy("v")
    gaps = axis.select("grid_id", "v", (F.lead("v").over(w) - F.col("v")).alias("gap"))
    return gaps.groupBy("grid_id").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.coalesce(F.max("gap"), F.lit(1.0)).alias("g"))


def nearest_on_axis(points: DataFrame, axis: DataFrame, key_cols: list[str], coord: str,
                    ties: str = "index") -> DataFrame:
    """Per point and its grid, the axis entry nearest to ``coord``.

    ``points`` carries ``grid_id`` and ``coord``; ``axis`` is (grid_id, idx, v).
    The clamped coordinate has an axis value within one largest gap, so the
    search looks in three buckets of that size only. Ties go to the smaller
    index (``ties="index"``), the larger value (``"larger"``) or the smaller value (``"smaller"``).
    Returns key_cols + grid_id, idx, v, gap.
    """
    summary = _axis_summary(axis)
    p = (points.join(summary, "grid_id")
         .withColumn("_c", F.least(F.greatest(F.col(coord), F.col("lo")), F.col("hi")))
         .withColumn("_b", F.explode(F.array(*[F.floor(F.col("_c") / F.col("g")) + d for d in (-1, 0, 1)])))
         .select(*key_cols, "grid_id", F.col(coord).alias("_q"), "g", "_b"))
    a = (axis.join(summary.select("grid_id", "g"), "grid_id")
         .select("grid_id", "idx", "v", F.floor(F.col("v") / F.col("g")).alias("_b")))
    pairs = p.join(a, ["grid_id", "_b"])
    gap = F.abs(F.col("v") - F.col("_q"))
    tie = {"index": F.col("idx").cast("double"), "larger": -F.col("v"), "smaller": F.col("v")}[ties]
    best = F.min(F.struct(gap.alias("gap"), tie.alias("tie"), F.col("idx"), F.col("v"))).alias("best")
    return (pairs.groupBy(*key_cols, "grid_id").agg(best)
            .select(*key_cols, "grid_id", "best.idx", "best.v", "best.gap"))


def nearest_by_axis(points: DataFrame, grid: DataFrame, key: str = "site_id",
                    per_point_grid: bool = False, north_west_ties: bool = False) -> DataFrame:
    """Nearest latitude row and longitude column, found independently, and their cell.

    With ``per_point_grid`` the points carry the grid to search (map probes);
    otherwise every point is looked up in every grid (one row per point and grid).
    ``north_west_ties`` sends latitude ties north and longitude ties west.
    Returns key, grid_id, y, x, cell_id, lat_gap, lon_gap.
    """
    pts = points.filter(_has_position())
    if per_point_grid:
        pts = pts.filter(F.col("grid_id").isNotNull()).select(key, "grid_id", "lat", "lon")
    else:
        # the answer has one row per point and grid, so every pairing is part of the result
        grids = grid.select("grid_id").distinct()
        pts = pts.select(key, "lat", "lon").crossJoin(grids)
    lat_axis, lon_axis = _axes(grid)
    ys = nearest_on_axis(pts, lat_axis, [key], "lat", ties="larger" if north_west_ties else "index")
    xs = nearest_on_axis(pts, lon_axis, [key], "lon", ties="smaller" if north_west_ties else "index")
    cells = grid.select("grid_id", "y", "x", "cell_id")
    found = (ys.select(key, "grid_id", F.col("idx").alias("y"), F.col("gap").alias("lat_gap"))
             .join(xs.select(key, "grid_id", F.col("idx").alias("x"), F.col("gap").alias("lon_gap")),
                   [key, "grid_id"]))
    found = broadcast_if_small(_materialise(found))
    # the points side is the small one: keep all of it and stream the cells past it
    return (cells.join(found, ["grid_id", "y", "x"], "right")
            .select(key, "grid_id", "y", "x", "cell_id", "lat_gap", "lon_gap"))


def nearest_within_radius(probes: DataFrame, points: DataFrame, radius: float,
                          probe_key: str = "probe_id", point_key: str = "site_id") -> DataFrame:
    """For each probe, the nearest point strictly within ``radius`` degrees (ties: lowest key).

    Points are bucketed at the radius, so every candidate lies in the probe's
    3 x 3 neighbourhood. Probes without a candidate keep NULLs.
    """
    pts = (points.filter(_has_position())
           .select(point_key, F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"),
                   F.floor(F.col("lat") / radius).alias("bi"), F.floor(F.col("lon") / radius).alias("bj")))
    prb = probes.select(probe_key, "lat", "lon")
    cand = _neighbour_keys(prb.filter(_has_position()),
                           probe_key, radius).join(pts, ["bi", "bj"])
    dist = F.sqrt(F.pow(F.col("c_lat") - F.col("lat"), 2) + F.pow(F.col("c_lon") - F.col("lon"), 2))
    best = (cand.withColumn("distance", dist).filter(F.col("distance") < radius)
            .groupBy(probe_key)
            .agg(F.min(F.struct("distance", point_key)).alias("b"))
            .select(probe_key, F.col(f"b.{point_key}").alias(point_key), F.col("b.distance").alias("distance")))
    return prb.select(probe_key).join(best, probe_key, "left")


def nearest_time(requests: DataFrame, available: DataFrame, key: str = "probe_id",
                 at: str = "requested_at") -> DataFrame:
    """Per request and run, the available valid time closest to the requested time (earlier on ties).

    ``available`` is (run_time, valid_time). A run's valid times are few (its
    forecast steps), so they travel as one sorted array per run and the choice
    is an array reduction on each request row, with no shuffle of the requests.
    Returns key, run_time, valid_time, gap_seconds (requested minus valid, truncated).
    """
    runs = available.groupBy("run_time").agg(F.array_sort(F.collect_set("valid_time")).alias("_vts"))
    runs = broadcast_if_small(_materialise(runs))
    req = requests.select(key, at)
    # the answer has one row per request and run, so every pairing is part of the result
    j = req.crossJoin(runs)
    gap = lambda t: F.abs(F.timestamp_diff("MICROSECOND", t, F.col(at)))
    best = F.array_min(F.transform("_vts", lambda t: F.struct(gap(t).alias("g"), t.alias("t"))))
    out = j.select(key, "run_time", best["t"].alias("valid_time"), F.col(at))
    return out.select(key, "run_time", "valid_time",
                      F.expr(f"timestampdiff(MICROSECOND, valid_time, {at}) div 1000000").alias("gap_seconds"))
