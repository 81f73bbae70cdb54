"""Store writes, partition overwrites, upserts and table exports on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyloom.operators import reissue as R
from skyloom.operators import staging
from skyloom.operators.ingest import PROVENANCE, STORE_COLUMNS, ingest_forecast_store, named_series, resolve_latest, series_store, whole_store
from skyloom.session import scratch_dir
from skyloom.sources import store as S
from skyloom.sources.tables import SCHEMAS

CAND_SCHEMA = ("run_time timestamp_ntz, bundle string, variable string, level_type string, level double, "
               "step_type string, step_hours int, grid_id string, cell_id long, value float, "
               "source_modified timestamp_ntz, message_id long")
RUN = dt.datetime(2026, 3, 14, 0, 0)
T1 = dt.datetime(2026, 3, 14, 3, 0)
T2 = dt.datetime(2026, 3, 14, 8, 0)


def cand(variable, step, cell, value, modified=T1, message=1, bundle="core-v2"):
    return (RUN, bundle, variable, "surface", 0.0, "accum", step, "t0", cell, value, modified, message)


def rows(df):
    return sorted(tuple(r) for r in df.select(*STORE_COLUMNS).collect())


def test_latest_file_then_larger_message_wins(spark):
    c = spark.createDataFrame([
        cand("tp", 1, 0, 1.0, T1, 5), cand("tp", 1, 0, 2.0, T2, 3),      # later file wins
        cand("tp", 1, 1, 1.0, T1, 5), cand("tp", 1, 1, None, T1, 6),     # same file: larger message wins, NULL kept
        cand("tp", 1, 2, 4.0, T1, 5), cand("tp", 1, 2, 4.0, T1, 5),      # exact repeat counts once
        cand("tp", 1, 3, 1.0, T1, -7), cand("tp", 1, 3, 9.0, T1, -2),    # negative ids still order
    ], CAND_SCHEMA)
    got = {r["cell_id"]: (r["value"], r["message_id"]) for r in resolve_latest(c, keep_provenance=True).collect()}
    assert got == {0: (2.0, 3), 1: (None, 6), 2: (4.0, 5), 3: (9.0, -2)}


def test_rewrite_replaces_only_written_partitions(spark):
    path = scratch_dir(spark, "test-store")
    first = spark.createDataFrame([cand("tp", 1, 0, 1.0), cand("tp", 2, 0, 2.0), cand("t2m", 1, 0, 280.0)],
                                  CAND_SCHEMA)
    S.write_store(first, path)
    S.write_store(spark.createDataFrame([cand("tp", 3, 0, 3.0)], CAND_SCHEMA), path)
    back = S.read_store(spark, path)
    assert [r[6] for r in rows(back) if r[2] == "tp"] == [3]       # the tp partition was replaced whole
    assert [r[9] for r in rows(back) if r[2] == "t2m"] == [280.0]  # t2m untouched
    assert back.schema["run_time"].dataType.simpleString() == "timestamp_ntz"
    pruned = S.read_store(spark, path, variables=["t2m"])
    plan = spark._jvm.PythonSQLUtils.explainString(pruned._jdf.queryExecution(), "formatted")
    partition_filters = plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "variable" in partition_filters and "t2m" in partition_filters
    assert [r[2] for r in rows(pruned)] == ["t2m"]


def test_merge_equals_full_rebuild(spark):
    base = [cand("tp", 1, c, float(c)) for c in range(4)] + [cand("t2m", 1, 0, 280.0)]
    fixes = [cand("tp", 1, 1, 10.0, T2, 9), cand("tp", 1, 2, 2.0, T2, 9), cand("tp", 1, 3, None, T2, 9),
             cand("tp", 1, 9, 5.0, T2, 9), cand("tp", 2, 0, 7.0, T2, 9)]
    path = scratch_dir(spark, "test-merge")
    S.write_store(resolve_latest(spark.createDataFrame(base, CAND_SCHEMA), keep_provenance=True), path)
    changes = R.merge_into_store(spark, path, spark.createDataFrame(fixes, CAND_SCHEMA),
                                 scratch_dir(spark, "test-merge-work"))
    got = {(r["step_hours"], r["cell_id"]): (r["old_value"], r["new_value"]) for r in changes.collect()}
    assert got == {(1, 1): (1.0, 10.0), (1, 3): (3.0, None), (1, 9): (None, 5.0), (2, 0): (None, 7.0)}
    rebuilt = resolve_latest(spark.createDataFrame(base + fixes, CAND_SCHEMA))
    assert rows(S.read_store(spark, path)) == rows(rebuilt)


def test_merge_keeps_other_cells_of_a_file_without_bundle(spark):
    path = scratch_dir(spark, "test-merge-null")
    base = [cand("tp", 1, c, float(c), bundle=None) for c in range(2)]
    fixes = [cand("tp", 1, 1, 10.0, T2, 9, bundle=None)]
    S.write_store(resolve_latest(spark.createDataFrame(base, CAND_SCHEMA), keep_provenance=True), path)
    R.merge_into_store(spark, path, spark.createDataFrame(fixes, CAND_SCHEMA), scratch_dir(spark, "test-merge-null-work"))
    assert sorted((r.cell_id, r.value) for r in S.read_store(spark, path).collect()) == [(0, 0.0), (1, 10.0)]


def test_latest_file_does_not_depend_on_the_session_zone(spark):
    early, late = dt.datetime(2026, 3, 29, 2, 30), dt.datetime(2026, 3, 29, 3, 10, 0, 5)
    table = spark.createDataFrame([cand("tp", 1, 0, 1.0, early, 1), cand("tp", 1, 0, 2.0, late, 2)], CAND_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", z)
            row = resolve_latest(table, keep_provenance=True).select("value", F.date_format("source_modified", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")).first()
            assert (row.value, row["at"]) == (2.0, "2026-03-29 03:10:00.000005"), z
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_compare_sides_and_allclose(spark):
    c = spark.createDataFrame([cand("tp", 1, 0, 1.0), cand("tp", 1, 1, None), cand("tp", 1, 2, 3.0),
                               cand("t2m", 1, 0, 280.0),
                               cand("tp", 1, 0, 1.0000001, T2, 9), cand("tp", 1, 1, None, T2, 9),
                               cand("tp", 1, 2, 3.5, T2, 9), cand("tp", 1, 4, 1.0, T2, 9)], CAND_SCHEMA)
    c = c.withColumn("reissue", F.col("source_modified") == F.lit(T2))
    got = {r["cell_id"]: r["close"] for r in R.compare_sides(c).collect()}
    assert got == {0: True, 1: True, 2: False, 4: False}   # t2m was not reissued
    verdict = R.allclose(R.compare_sides(c)).first()
    assert (verdict["all_close"], verdict["mismatches"]) == (False, 2)
    assert verdict["max_abs_diff"] == pytest.approx(0.5)


def test_csv_round_trip_keeps_nulls_and_times(spark):
    df = spark.createDataFrame([(1, RUN, None, "a"), (2, None, 1.5, None)],
                               "k long, t timestamp_ntz, v float, s string")
    path = scratch_dir(spark, "test-csv")
    S.write_csv(df, path)
    back = S.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    text = spark.read.text(path).collect()
    assert text[0][0] == "k,t,v,s" or any(r[0] == "k,t,v,s" for r in text)
    assert any("2026-03-14 00:00:00" in r[0] for r in text)


def test_consolidated_copy_is_cell_major(spark):
    data = [cand(v, s, c, float(c)) for v in ("tp", "t2m") for s in (2, 1) for c in (3, 1, 2)]
    path = scratch_dir(spark, "test-cons")
    S.consolidate(spark.createDataFrame(data, CAND_SCHEMA), path, partitions=2)
    back = S.read_consolidated(spark, path)
    assert rows(back) == sorted(tuple(r[:10]) for r in data)
    per_file = back.withColumn("f", F.input_file_name()).collect()
    by_file = {}
    for r in per_file:
        by_file.setdefault(r["f"], []).append((r["grid_id"], r["variable"], r["cell_id"], r["run_time"], r["step_hours"]))
    for seq in by_file.values():
        assert seq == sorted(seq)


@pytest.mark.parametrize("in_order", [False, True])
def test_tasks_follow_the_number_of_cells(spark, monkeypatch, in_order):
    """Made-up files: the second landed later with smaller message ids, so its values win where both have the field."""
    paths = [f"in/hrmf.20260314.t00z.03km.core-v2.tile0000.f{k}.grib2" for k in (1, 2)]
    files = spark.createDataFrame([(paths[0], T1, 64), (paths[1], T2, 64)], SCHEMAS["forecast_files"])
    of_file = {5: 0, 6: 0, 1: 1}
    messages = spark.createDataFrame([(m, paths[f], 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8, "surface", 0.0, "accum", "0-1", "g", {})
                                      for m, f in of_file.items()], SCHEMAS["grib_messages"])
    step = {5: 1, 6: 2, 1: 1}
    values = spark.createDataFrame([(m, RUN, step[m], "tp", "surface", 0.0, "g", c, float(m)) for m in of_file for c in range(400)], SCHEMAS["field_values"])
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 100)
    store = ingest_forecast_store(files, messages, values, keep_provenance=True, cluster_by=["step_hours", "cell_id"], in_order=in_order)
    assert store.rdd.getNumPartitions() == 12
    assert {(r.step_hours, r.value, r.message_id, r.source_modified) for r in store.collect()} == {(1, 1.0, 1, T2), (2, 6.0, 6, T1)}
    assert store.count() == 800


def test_rows_already_dealt_are_written_as_they_are(spark):
    data = [cand("tp", s, c, float(c)) for s in (1, 2) for c in range(8)]
    dealt = spark.createDataFrame(data, CAND_SCHEMA).repartitionByRange(4, "cell_id")
    for write, read in ((S.write_store, S.read_store), (S.consolidate, S.read_consolidated)):
        path = scratch_dir(spark, "test-dealt")
        write(dealt, path, dealt=True)
        back = read(spark, path)
        assert rows(back) == sorted(tuple(r[:10]) for r in data)
        cells = back.groupBy(F.input_file_name()).agg(F.count_distinct("cell_id").alias("n")).collect()
        assert [r.n for r in cells] == [2] * 4


@pytest.mark.parametrize("in_order_of", [None, S.WRITE_KEY])
def test_whole_store_shuffles_numbers_only(spark, monkeypatch, in_order_of):
    """Made-up files: the second landed later with a smaller message id; its cells win where both have the field."""
    paths = [f"in/hrmf.20260314.t00z.03km.core-v2.tile0000.f{k}.grib2" for k in (1, 2)]
    files = spark.createDataFrame([(paths[0], T1, 64), (paths[1], T2, 64)], SCHEMAS["forecast_files"])
    messages = spark.createDataFrame([(m, paths[m < 5], 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8, "surface", 0.0, "accum", "0-1", "g", {})
                                      for m in (1, 5, 6)], SCHEMAS["grib_messages"])
    step = {5: 1, 6: 2, 1: 1}
    cells = [(m, RUN, s, "tp", "surface", 0.0, "g", c, float(m)) for m, s in step.items() for c in range(4)]
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 4)
    for more, numbered in ([], True), ([(6, RUN, 3, "tp", "surface", 0.0, "g", 0, None)], False):  # one message with cells of two steps
        values = spark.createDataFrame(cells + more, SCHEMAS["field_values"])
        got = whole_store(files, messages, values, keep_provenance=True, in_order_of=in_order_of)
        assert got.select(*STORE_COLUMNS, *PROVENANCE).exceptAll(ingest_forecast_store(files, messages, values, keep_provenance=True)).isEmpty()
        assert got.count() == 8 + len(more) and ("field" in got.columns) == numbered
        if numbered:
            plan = spark._jvm.PythonSQLUtils.explainString(got.groupBy("field").count()._jdf.queryExecution(), "simple")
            shuffles = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
            assert len(shuffles) == 1 and "partitioning(field" in shuffles[0]


def test_series_store_shuffles_numbers_only(spark, monkeypatch):
    """Made-up files: the second landed later with a smaller message id and holds hour 1 again; both hours are one series."""
    paths = [f"in/hrmf.20260314.t00z.03km.core-v2.tile0000.f{k}.grib2" for k in (1, 2)]
    files = spark.createDataFrame([(paths[0], T1, 64), (paths[1], T2, 64)], SCHEMAS["forecast_files"])
    messages = spark.createDataFrame([(m, paths[m < 5], 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8, None, level, "accum", "0-1", "g", {})
                                      for m, level in ((1, 0.0), (5, -0.0), (6, 0.0), (7, 2.0))], SCHEMAS["grib_messages"])
    fields = {5: (1, -0.0), 6: (2, 0.0), 1: (1, 0.0), 7: (1, 2.0)}
    cells = [(m, RUN, step, "tp", None, level, "g", c, float(m)) for m, (step, level) in fields.items() for c in range(4)]
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 4)
    for more, numbered in ([], True), ([(6, RUN, 3, "tp", None, 0.0, "g", 0, None)], False):  # one message with cells of two steps
        values = spark.createDataFrame(cells + more, SCHEMAS["field_values"])
        store, names = series_store(files, messages, values)
        got = named_series(store.drop("step_type") if numbered else store, names)
        assert got.select(*STORE_COLUMNS).exceptAll(ingest_forecast_store(files, messages, values)).isEmpty()
        assert got.count() == 12 + len(more) and ("series" in store.columns) == numbered
        if numbered:
            plan = spark._jvm.PythonSQLUtils.explainString(store.groupBy("series", "cell_id").count()._jdf.queryExecution(), "simple")
            shuffles = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line and "cell_id" in line]
            assert len(shuffles) == 1 and "partitioning(series" in shuffles[0]


def test_new_fields_leave_the_files_of_a_partition_alone(spark):
    path = scratch_dir(spark, "test-add")
    first, second, fix = [cand("tp", 1, c, float(c)) for c in range(3)], [cand("tp", 2, c, 5.0, message=2) for c in range(3)], [cand("tp", 2, 1, 9.0, T2, 3)]
    files = []
    for batch in first, second, fix + [cand("tp", 3, 0, 1.0, T2, 4)]:
        R.add_to_store(spark, path, staging.materialise(spark.createDataFrame(batch, CAND_SCHEMA), "test-batch"), scratch_dir(spark, "test-add-work"))
        files.append(set(S.read_store(spark, path).inputFiles()))
    assert files[0] < files[1] and not files[1] & files[2]
    rebuilt = resolve_latest(spark.createDataFrame(first + second + fix + [cand("tp", 3, 0, 1.0)], CAND_SCHEMA))
    assert rows(S.read_store(spark, path)) == rows(rebuilt)
