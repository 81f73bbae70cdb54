"""Column expressions on small rows built here, with hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F

from skyloom.functions import colour, names, physics, timefn


def one(spark, expr, **cols):
    """Evaluate ``expr`` over one row whose columns are ``cols``."""
    df = spark.createDataFrame([tuple(cols.values())], list(cols.keys())) if cols else spark.range(1)
    return df.select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("path,hour", [
    ("a.f002m00.grib2", 2),
    ("a.grib2", 999),
    ("a.final.f002m00.grib2", 999),
    ("/x/hrmf.fix/hrmf.20260314.t00z.03km.core-v2.tile0000.f014m00.grib2", 14),
    ("/x/hrmf.20260314.t00z.03km.derived.tile0000.grib2", 999),
    ("b.f1x2m00.grib2", 999),
])
def test_forecast_hour(spark, path, hour):
    assert one(spark, names.forecast_hour("p"), p=path) == hour


def test_name_parts(spark):
    p = "/landing/hrmf/20260314/t12z/hrmf.20260314.t12z.03km.upper-air.tile0003.f007m00.grib2"
    assert one(spark, names.bundle_of_path("p"), p=p) == "upper-air"
    assert one(spark, names.region_of_path("p"), p=p) == "tile0003"
    assert str(one(spark, names.run_time_of_path("p"), p=p)) == "2026-03-14 12:00:00"
    assert one(spark, names.run_time_of_path("p"), p="junk.grib2") is None


def test_store_name_law(spark):
    n = one(spark, names.store_name("b", "g", F.lit(None).cast("string"), "st"), b="core-v2", g=3, st="accum")
    assert n == "core-v2_dataset_3_unknown_accum.zarr"
    assert one(spark, names.bundle_of_store("n"), n=n) == "core-v2"
    assert one(spark, names.bundle_of_store("n"), n="nounderscore") == "unknown"


@pytest.mark.parametrize("values,pixels", [
    ([0.0, 1.0, 2.0], [0, 127, 255]),
    ([7.0, 7.0], [0, 0]),
    ([None, 10.0, 20.0], [0, 127, 255]),
])
def test_quantize_examples(spark, values, pixels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v float")
    filled = F.coalesce(F.col("v"), F.lit(0.0).cast("float"))
    rng = df.agg(F.min(filled).alias("lo"), F.max(filled).alias("hi"))
    out = df.crossJoin(rng).select("i", physics.quantize(filled, "lo", "hi").alias("p")).orderBy("i")
    assert [r["p"] for r in out.collect()] == pixels


def test_dequantize_example(spark):
    assert one(spark, physics.dequantize(F.lit(51), F.lit(0.0), F.lit(10.0))) == pytest.approx(2.0)


def test_wind_and_temperature(spark):
    assert one(spark, physics.wind_speed(F.lit(3.0), F.lit(4.0))) == 5.0
    assert one(spark, physics.wind_speed(F.lit(3.0), F.lit(None).cast("double"))) is None
    assert one(spark, physics.kelvin_to_celsius(F.lit(273.15))) == pytest.approx(0.0)
    assert one(spark, physics.distance_km(F.lit(4.0))) == pytest.approx(222.0)


def test_wind_displacement_pole_guard(spark):
    dlat, dlon = physics.wind_displacement(F.lit(1.0), F.lit(1.0), F.lit(90.0), 3600.0)
    expected_lat = math.degrees(3600.0 / 6371000.0)
    assert one(spark, dlat) == pytest.approx(expected_lat)
    assert one(spark, dlon) == pytest.approx(math.degrees(3600.0 / (6371000.0 * 0.001)))


@pytest.mark.parametrize("v,cls", [(0.05, None), (0.06, "light"), (2.0, "moderate"), (10.0, "heavy"),
                                   (25.0, "intense"), (50.0, "extreme"), (None, None)])
def test_precip_class_examples(spark, v, cls):
    r = one(spark, colour.precip_class(F.lit(v).cast("double")))
    assert (r["class"] if r is not None else None) == cls


def test_precip_alpha_capped(spark):
    r = one(spark, colour.precip_class(F.lit(9.9)))
    assert r["alpha"] == pytest.approx(min(0.6 + 9.9 / 20, 1.0))


def test_color_ramp_stops_and_clamp(spark):
    for v, rgba in [(0.0, (150, 150, 150, 0.0)), (0.8, (255, 255, 255, 1.0)), (25.0, (0, 200, 0, 0.7)),
                    (300.0, (255, 255, 255, 0.5)), (-1.0, (150, 150, 150, 0.0))]:
        r = one(spark, colour.color_ramp(F.lit(v)))
        assert (r["r"], r["g"], r["b"], r["a"]) == pytest.approx(rgba)
    mid = one(spark, colour.color_ramp(F.lit(1.4)))
    assert mid["r"] == pytest.approx(255 + (100 - 255) * 0.5)


def test_edge_alpha(spark):
    assert one(spark, colour.edge_alpha(F.lit(0.0))) == 0.0
    assert one(spark, colour.edge_alpha(F.lit(1.0))) == 1.0
    assert one(spark, colour.edge_alpha(F.lit(0.275))) == pytest.approx(0.5)


def test_valid_time_and_epoch(spark):
    run = F.lit("2026-03-14 12:00:00").cast("timestamp_ntz")
    assert str(one(spark, timefn.valid_time(run, F.lit(13)))) == "2026-03-15 01:00:00"
    assert one(spark, timefn.epoch_seconds(F.lit("1970-01-02 00:00:00").cast("timestamp_ntz"))) == 86400


def test_mercator_round_trip(spark):
    px, py = physics.mercator_pixels(F.lit(-10.5), F.lit(94.2), F.lit(6))
    lat, lon = physics.mercator_inverse(px, py, F.lit(6))
    assert one(spark, lat) == pytest.approx(-10.5, abs=1e-9)
    assert one(spark, lon) == pytest.approx(94.2, abs=1e-9)


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1.0, 2.0, "a.f001m00.grib2")], "u double, v double, p string")
    out = df.select(physics.wind_speed("u", "v"), colour.color_ramp("u"), colour.precip_class("v"),
                    names.forecast_hour("p"), physics.quantize("u", F.lit(0.0), F.lit(2.0)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
