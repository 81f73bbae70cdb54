"""Several runs side by side, rain events and trajectories, on rows made here."""

import datetime as dt
import math

import numpy as np
import pytest

from skyloom.operators.components import components
from skyloom.operators.events import connected, rain_events
from skyloom.operators.runs import hourly_amounts, latest_forecast, run_to_run_change
from skyloom.operators.trajectories import wind_trajectories
from skyloom.sources.store import STORE_SCHEMA

RUN = [dt.datetime(2026, 3, 14) + dt.timedelta(hours=6 * i) for i in range(4)]


def row(run, step, value, cell=0, bundle="core-v2", variable="t2m", step_type="instant", grid="g", level=0.0):
    return (RUN[run], bundle, variable, "surface", level, step_type, step, grid, cell, value)


def tp(run, step, value, **more):
    return row(run, step, value, variable="tp", step_type="accum", **more)


def frame(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA)


def test_newest_value_wins_and_older_runs_fill_gaps(spark):
    store = frame(spark, [
        row(0, 6, 1.0), row(1, 0, 2.0),                                  # both have a value: the newer run
        row(0, 7, 3.0), row(1, 1, None),                                 # the newer one is missing
        row(0, 8, None), row(1, 2, None),                                # nobody knows
        row(0, 9, 5.0),                                                  # one run only
        row(0, 6, 7.0, bundle=None), row(1, 0, 8.0, bundle=None)])       # NULL is a bundle of its own
    got = {(r.bundle, r.valid_time.hour): (r.run_time, r.step_hours, r.value) for r in latest_forecast(store).collect()}
    assert got == {("core-v2", 6): (RUN[1], 0, 2.0), ("core-v2", 7): (RUN[0], 7, 3.0), ("core-v2", 8): (RUN[1], 2, None),
                   ("core-v2", 9): (RUN[0], 9, 5.0), (None, 6): (RUN[1], 0, 8.0)}
    one = store.filter(f"run_time = timestamp_ntz '{RUN[0]}'")
    assert sorted(map(str, latest_forecast(one).select(one.columns).collect())) == sorted(map(str, one.collect()))


def test_amounts_need_the_hour_before(spark):
    store = frame(spark, [tp(0, 0, 9.0), tp(0, 1, 1.0), tp(0, 2, 4.0), tp(0, 4, 6.0), tp(0, 5, None), tp(0, 6, 7.0), tp(0, 7, 9.0),
                          tp(1, 2, 5.0), row(0, 3, 280.0), row(0, 0, 281.0)])
    got = {(r.variable, r.run_time, r.step_hours): r.amount for r in hourly_amounts(store).collect()}
    amounts = {0: None, 1: 1.0, 2: 3.0, 4: None, 5: None, 6: None, 7: 2.0}
    assert got == {("tp", RUN[0], h): a for h, a in amounts.items()} | {("tp", RUN[1], 2): None, ("t2m", RUN[0], 3): 280.0, ("t2m", RUN[0], 0): 281.0}


def test_change_from_run_to_run(spark):
    rows = [tp(0, h, float(h)) for h in range(6, 10)] + [tp(1, 1, 3.0), tp(1, 2, 3.5), tp(1, 3, 9.0)]   # hourly 1, 1, 1 and 3, 0.5, 5.5
    rows += [tp(0, h, float(h), cell=1) for h in range(6, 9)] + [tp(1, 1, 0.0, cell=1), tp(1, 3, 1.0, cell=1)]  # hour 2 is missing
    rows += [row(1, 6, 10.0, bundle=None), row(2, 0, 13.0, bundle=None)]
    rows += [row(0, 18, 1.0, level=2.0), row(3, 0, 2.0, level=2.0)]        # run 3 follows run 2, which has no value there
    store = frame(spark, rows)
    got = {(r.run_time, r.variable, r.bundle, r.valid_time.hour): (r.cells, r.bias, r.rmse, r.max_change) for r in run_to_run_change(store, store).collect()}
    assert got == {(RUN[1], "tp", "core-v2", 7): (2, 0.5, pytest.approx(math.sqrt(2.5)), 2.0), (RUN[1], "tp", "core-v2", 8): (1, -0.5, 0.5, 0.5),
                   (RUN[1], "tp", "core-v2", 9): (1, 4.5, 4.5, 4.5), (RUN[2], "t2m", None, 12): (1, 3.0, 3.0, 3.0)}


GRID = "grid_id string, cell_id long, y int, x int, lat double, lon double"


def cells(grid_id, height, width, lat0=0.0, lon0=0.0, step=0.25):
    return [(grid_id, y * width + x, y, x, lat0 + y * step, lon0 + x * step) for y in range(height) for x in range(width)]


def flood(wet):
    """Events of {(step, y, x): amount} by walking from cell to cell."""
    left, events = set(wet), []
    while left:
        todo, event = [left.pop()], []
        while todo:
            t, y, x = todo.pop()
            event.append((t, y, x))
            near = [(t, y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)] + [(t - 1, y, x), (t + 1, y, x)]
            for n in near:
                if n in left:
                    left.remove(n)
                    todo.append(n)
        events.append(event)
    return events


@pytest.mark.parametrize("share", [0.15, 0.3])
def test_rain_events_equal_a_flood_fill(spark, share):
    rng, height, width = np.random.default_rng(int(share * 100)), 6, 9
    rows, want = [], []
    for run, grid_id in ((0, "a"), (1, "a"), (0, "b")):
        fallen = np.where(rng.random((7, height, width)) < share, rng.integers(1, 9, (7, height, width)) / 4, 0.0)
        totals = np.cumsum(fallen, axis=0)
        rows += [tp(run, t + 1, float(totals[t, y, x]), cell=y * width + x, grid=grid_id) for t, y, x in np.ndindex(fallen.shape)]
        for event in flood({i: fallen[i] for i in map(tuple, np.argwhere(fallen > 0).tolist())}):
            first = min(event)
            per_hour = np.bincount([t for t, *_ in event])
            want.append((RUN[run], grid_id, first[0] + 1, first[1] * width + first[2], max(event)[0] + 1, len(event), int(per_hour.max()),
                         max(fallen[i] for i in event), sum(fallen[i] for i in event)))
    rows += [tp(0, 1, 99.0, bundle="derived", grid="a"), tp(0, 0, 50.0, grid="a")]  # another bundle, and hour 0
    grid = spark.createDataFrame(cells("a", height, width) + cells("b", height, width), GRID)
    assert sorted(map(tuple, rain_events(frame(spark, rows), grid).collect())) == sorted(want)
    assert rain_events(frame(spark, []), grid).collect() == []


def test_areas_touch_at_corners_but_not_around_row_ends():
    ys, xs = np.array([0, 1, 0, 1, 3]), np.array([0, 1, 4, 0, 4])
    assert connected(ys, xs).tolist() == [0, 0, 2, 0, 4]


def test_components_of_structs(spark):
    chain = [((0, i), (0, i + 1)) for i in range(40)] + [((1, 5), (1, 3)), ((1, 9), (1, 9))]
    found = components(spark.createDataFrame(chain, "a struct<g:int,n:int>, b struct<g:int,n:int>")).collect()
    assert {tuple(r.node): tuple(r.component) for r in found} == {(0, i): (0, 0) for i in range(41)} | {(1, 3): (1, 3), (1, 5): (1, 3)}


def walk(sites, grids, wind, last):
    """Paths of one run, point by point; ``wind`` maps (grid, hour, y, x) to (u, v)."""
    out = []
    for site, lat, lon in sites:
        for hour in range(last + 1):
            u = v = None
            for name, (height, width, lat0, lon0, step) in sorted(grids.items()):
                fy, fx = (lat - lat0) / step, (lon - lon0) / step
                y, x = math.floor(fy), math.floor(fx)
                if not (0 <= y < height - 1 and 0 <= x < width - 1):
                    continue
                known = [h for h in range(hour + 1) if any(k[:2] == (name, h) for k in wind)]
                total, total_u, total_v = 0.0, 0.0, 0.0
                for dy, dx in ((0, 0), (0, 1), (1, 0), (1, 1)):
                    w = (fy - y if dy else 1 - fy + y) * (fx - x if dx else 1 - fx + x)
                    here = wind.get((name, max(known), y + dy, x + dx)) if known else None
                    if here and None not in here:
                        total, total_u, total_v = total + w, total_u + w * here[0], total_v + w * here[1]
                if total:
                    u, v = total_u / total, total_v / total
                break
            out.append((site, hour, lat, lon, u, v))
            if u is None:
                break
            lat, lon = lat + math.degrees(v * 3600 / 6371000), lon + math.degrees(u * 3600 / (6371000 * math.cos(math.radians(lat))))
    return out


def test_trajectories_equal_a_plain_loop(spark):
    grids = {"a": (5, 5, 0.0, 0.0, 0.25), "b": (6, 8, 0.5, 0.5, 0.25), "c": (3, 3, 5.0, 5.0, 0.25)}
    rng, wind = np.random.default_rng(2), {}
    for name, (height, width, *_) in grids.items():
        for hour in range(6):
            if (name, hour) in (("a", 2), ("b", 0), ("b", 3)) or name == "c":
                continue  # a grid without wind at an hour, or at all
            for y, x in np.ndindex(height, width):
                value = (float(np.float32(rng.uniform(0, 14))), float(np.float32(rng.uniform(-4, 12))))
                if rng.random() > 0.1:
                    wind[name, hour, y, x] = (None, value[1]) if rng.random() < 0.1 else value
    rows = [row(0, h, value, cell=y * grids[g][1] + x, grid=g, variable=name) for (g, h, y, x), uv in wind.items() for name, value in zip(("u10", "v10"), uv)]
    rows += [row(0, 2, 3.0, grid="a", variable="u10"), row(0, 6, 280.0, grid="a")]  # u alone is no wind; the run goes on to hour 6
    sites = [(i, *p) for i, p in enumerate(rng.uniform(-0.1, 1.6, (30, 2)).tolist())] + [(90, 5.1, 5.1), (91, 40.0, 3.0)]
    grid = spark.createDataFrame([c for g, (h, w, *at) in grids.items() for c in cells(g, h, w, *at)], GRID)
    points = spark.createDataFrame([*sites, (99, None, 1.0)], "site_id long, lat double, lon double")
    store = frame(spark, rows)
    got = sorted((r.site_id, r.step_hours, r.lat, r.lon, r.u, r.v) for r in wind_trajectories(points, grid, store, store).collect())
    want = walk(sites, grids, wind, 6)
    assert [r[:2] for r in got] == [r[:2] for r in want] and max(r[1] for r in got) > 3
    for a, b in zip(got, want):
        assert a[2:] == (pytest.approx(b[2:], abs=1e-9) if b[4] is not None else (pytest.approx(b[2], abs=1e-9), pytest.approx(b[3], abs=1e-9), None, None))
