"""Catalogs, message picks, listings and logs on rows made up here, with the expected results written out."""

import datetime as dt

import pytest

from skyloom.operators import audit as A
from skyloom.operators import catalog as C
from skyloom.plans import catalog_jobs
from skyloom.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 14, 0, 0)


def path(hour, bundle="core-v2", folder="in"):
    return f"{folder}/hrmf.20260314.t00z.03km.{bundle}.tile0000.f{hour:03d}m00.grib2"


def files(spark, *rows):
    return spark.createDataFrame([(p, T0, n) for p, n in rows], SCHEMAS["forecast_files"])


def messages(spark, *rows):
    """Messages numbered from 1, each given as a path and the keys that differ from a surface tp message."""
    usual = {"offset": 0, "length": 10, "short_name": "tp", "name": "Total precipitation", "units": "kg m-2", "discipline": 0,
             "category": 1, "number": 8, "type_of_level": "surface", "level": 0.0, "step_type": "accum", "step_range": "0-1",
             "grid_id": "g", "attrs": {}}
    full = [{"message_id": i, "message_no": i, "path": p} | usual | own for i, (p, own) in enumerate(rows, start=1)]
    return spark.createDataFrame([tuple(r[c] for c in SCHEMAS["grib_messages"].names) for r in full], SCHEMAS["grib_messages"])


def ids(df, column="message_id"):
    return sorted(r[column] for r in df.collect())


def test_message_catalog_marks_messages_that_end_beyond_the_file(spark):
    listed = files(spark, (path(1), 80), (path(1), 100))
    found = messages(spark, (path(1), {"length": 100}), (path(1), {"offset": 60, "length": 41}), (path(2), {}))
    got = {r.message_id: (r.complete, r.bundle, r.hour) for r in C.message_catalog(listed, found).collect()}
    assert got == {1: (True, "core-v2", 1), 2: (False, "core-v2", 1)}


def test_filter_bundle_keeps_repeats(spark):
    listed = files(spark, (path(1, "thunderstorm"), 1), (path(1, "thunderstorm"), 1), (path(1), 1))
    assert ids(C.filter_bundle(listed, "thunderstorm"), "path") == [path(1, "thunderstorm")] * 2


def test_first_per_bundle(spark):
    listed = files(spark, (path(3), 1), (path(2), 1), (path(2), 5), (path(1, "rain"), 1), ("in/notes.txt", 1))
    got = {r.bundle: (r.first_path, r.files) for r in C.first_per_bundle(listed).collect()}
    assert got == {"core-v2": (path(2), 2), "rain": (path(1, "rain"), 1)}


def test_storage_footprint_shares_add_up(spark):
    listed = files(spark, ("a/x", 10), ("a/x", 30), ("a/y", 30), ("b/x", 40), ("z", 0))
    got = {r.store: (r.files, r.bytes, r.share) for r in C.storage_footprint(listed).collect()}
    assert got == {"a": (2, 60, 0.6), "b": (1, 40, 0.4), "": (1, 0, 0.0)}


def test_frame_index_leaves_a_gap_for_a_truncated_file(spark):
    listed = files(spark, (path(1), 10), (path(2), 5), (path(3), 10))
    found = messages(spark, *((path(h), {}) for h in (1, 2, 3)))
    got = {r.hour: (r.gap_index, r.dense_index, r.failed) for r in C.frame_index(listed, found).collect()}
    assert got == {1: (0, 0, False), 2: (1, None, True), 3: (2, 1, False)}


def test_filter_keys_by_value_and_list(spark):
    found = messages(spark, (path(1), {}), (path(1), {"short_name": "gust", "step_type": None}),
                     (path(1), {"short_name": "u", "level": 80.0, "type_of_level": "heightAboveGround"}))
    assert ids(C.filter_keys(found, short_name=["tp", "gust"])) == [1, 2]
    assert ids(C.filter_keys(found, step_type="accum")) == [1, 3]      # a missing key fails its test
    assert ids(C.filter_keys(found, type_of_level="heightAboveGround", level=80.0)) == [3]
    assert ids(C.filter_keys(found, level=0.0, short_name="u")) == []


def test_filter_fallback_takes_the_first_tier_of_each_file(spark):
    wind = {"short_name": "10u", "type_of_level": "heightAboveGround", "level": 10.0, "step_type": "instant"}
    found = messages(spark, (path(1), wind), (path(1), {"step_type": "instant"}), (path(1), {}),
                     (path(2), {"step_type": "instant"}), (path(2), {}), (path(3), {"step_type": None}), (path(3), {"step_type": "max"}))
    assert {r.message_id: r.tier for r in C.filter_fallback(found, "wind").collect()} == {1: 1, 4: 2, 6: 3, 7: 3}
    assert {r.message_id: r.tier for r in C.filter_fallback(found, "scalar").collect()} == {3: 1, 5: 1, 6: 3, 7: 3}


def test_pick_variable(spark):
    found = messages(spark, (path(1), {"short_name": "gust"}), (path(1), {}), (path(2), {"short_name": "unknown"}),
                     (path(2), {"short_name": "u"}), (path(2), {"short_name": "v"}), (path(3), {"short_name": "unknown"}),
                     (path(3), {"short_name": "unknown"}))
    got = {r.path: (r.chosen, r.message_id) for r in C.pick_variable(found).collect()}
    assert got == {path(1): ("tp", 2), path(2): ("u", 4), path(3): ("unknown", 7)}


def test_resolve_uv_by_alias_then_initial_on_one_level(spark):
    def wind(name, level=10.0):
        return {"short_name": name, "type_of_level": "heightAboveGround", "level": level}

    found = messages(spark, (path(1), wind("10u")), (path(1), wind(" U ")), (path(1), wind("VGRD")),
                     (path(2), wind("u", 80.0)), (path(2), wind("v", 100.0)),          # different levels: no pair
                     (path(3), wind("unknown")), (path(3), wind("uwind")), (path(3), wind("ustar")), (path(3), wind("vwind")),
                     (path(4), wind("u")))
    got = {r.path: (r.u_message_id, r.v_message_id, r.level) for r in C.resolve_uv(found).collect()}
    assert got == {path(1): (2, 3, 10.0), path(3): (7, 9, 10.0)}


def test_names_of_parameters(spark):
    snow = {"short_name": "unknown", "number": 29}
    found = messages(spark, (path(1), {"short_name": "gust"}), (path(1), {"short_name": "2T"}), (path(1), snow),
                     (path(2), snow), (path(2), {"short_name": " Unknown ", "number": 77}), (path(2), {"short_name": "TMP"}))
    named = {r.message_id: r.variable for r in C.rename_parameters(found).collect()}
    assert named == {1: "windgust", 2: "t2m", 3: "total_snowfall", 4: "total_snowfall", 5: " unknown ", 6: "tmp"}
    unknown = {r.number: (r.messages, r.files, r.known_as) for r in C.unknown_parameters(found).collect()}
    assert unknown == {29: (2, 2, "total_snowfall"), 77: (1, 1, None)}


def test_groups_variables_and_levels(spark):
    wind = {"short_name": "u", "type_of_level": "heightAboveGround", "step_type": "instant"}
    found = messages(spark, (path(1), {}), (path(2), {}), (path(1), wind | {"level": 100.0}), (path(1), wind | {"level": 80.0}),
                     (path(1), {"step_type": None, "short_name": "orog"}))
    groups = {r.group_no: (r.type_of_level, r.step_type, r.variables, r.levels) for r in C.field_groups(found).collect()}
    assert groups == {0: ("heightAboveGround", "instant", ["u"], [80.0, 100.0]), 1: ("surface", None, ["orog"], [0.0]),
                      2: ("surface", "accum", ["tp"], [0.0])}
    variables = {r.short_name: (r.levels, r.steps, r.messages) for r in C.variable_catalog(found).collect()}
    assert variables == {"tp": ([0.0], 2, 2), "u": ([80.0, 100.0], 1, 2), "orog": ([0.0], 1, 1)}
    assert [(r.short_name, r.levels) for r in C.level_inventory(found).collect()] == [("u", [80.0, 100.0])]


def test_schema_drift_reports_what_is_new_at_its_first_file(spark):
    listed = files(spark, *((path(h), 10) for h in (1, 2, 3)))
    found = messages(spark, (path(1), {}), (path(1), {"short_name": "orog"}), (path(2), {}), (path(2), {"short_name": "gust"}),
                     (path(3), {"short_name": "gust"}), (path(4), {"short_name": "unlisted"}))
    assert [(r.short_name, r.first_path) for r in C.schema_drift(listed, found).collect()] == [("gust", path(2))]


def test_signature_except_matches_missing_keys(spark):
    found = messages(spark, (path(2), {"step_type": None}), (path(2), {"short_name": "gust"}), (path(2), {"short_name": "gust"}),
                     (path(1), {"step_type": None}))
    assert [tuple(r) for r in C.signature_except(found, path(2), path(1)).collect()] == [("gust", "surface", "accum")]


def test_plan_downloads_and_listings(spark):
    listing = spark.createDataFrame([(1, "core-v2", "a.grib2", T0), (2, "core-v2", "b.grib2", T0 + dt.timedelta(hours=1)),
                                     (3, "rain", "b.grib2", T0), (4, "rain", "c.grib2", T0)], SCHEMAS["remote_listing"])
    landed = files(spark, ("in/a.grib2", 1), ("in/a.grib2.idx", 1), ("in/b.grib2", 1), ("c.grib2", 1))
    plan = {r.filename: (r.action, r.bundles) for r in A.plan_downloads(listing, landed).collect()}
    assert plan == {"b.grib2": ("index", ["core-v2", "rain"]), "c.grib2": ("download", ["rain"])}
    names = {r.filename: (r.bundles, r.calls, r.first_listed) for r in A.union_listings(listing).collect()}
    assert names["b.grib2"] == (["core-v2", "rain"], 2, T0) and len(names) == 3


def test_fetch_outcomes_and_stage_times(spark):
    log = spark.createDataFrame([(1, "a", "failed", None, None, T0), (2, "a", "ok", None, None, T0), (3, "b", "failed", None, None, T0)],
                                SCHEMAS["fetch_log"])
    got = {r.status: (r.attempts, r.files, r.latest_files) for r in A.fetch_status_counts(log).collect()}
    assert got == {"failed": (2, 2, 1), "ok": (1, 1, 1)}
    stages = spark.createDataFrame([(1, 1, " Decode ", T0, 2.0, "w"), (2, 1, "decode", T0, 4.0, "w"), (3, 1, "write", T0, 9.0, "w")],
                                   SCHEMAS["stage_log"])
    assert sorted((r["rank"], r.stage, r.n, r.total_s, r.mean_s) for r in A.stage_summary(stages).collect()) == [(1, "write", 1, 9.0, 9.0), (2, "decode", 2, 6.0, 3.0)]


def test_null_audit_counts_nan_as_missing(spark):
    table = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), None), (3, None, "b")], "i int, x double, s string")
    got = {r.column_name: (r["rows"], r.missing, r.any_missing) for r in A.null_audit(table).collect()}
    assert got == {"i": (3, 0, False), "x": (3, 2, True), "s": (3, 1, True)}


def test_timeline_marks_midnight(spark, tmp_path):
    late = dt.datetime(2026, 3, 14, 22, 0)
    rows = [(1, late, step, "tp", "surface", 0.0, "g", 0, 1.0) for step in (0, 4)]
    spark.createDataFrame(rows, SCHEMAS["field_values"]).write.parquet(f"{tmp_path}/field_values.parquet")
    got = sorted((r.label, r.is_midnight, r.pct) for r in catalog_jobs.timeline(spark, str(tmp_path)).collect())
    assert got[0] == ("2026-03-14 22:00", False, 0.0) and got[-1] == ("2026-03-15 02:00", False, 100.0) and len(got) == 5
    assert [r for r in got if r[1]] == [("2026-03-15 00:00", True, pytest.approx(50.0))]
