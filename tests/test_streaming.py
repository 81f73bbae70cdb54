"""Incremental ingest on a feed of listing files built here: restart and replay give no repeats."""

import os

import pytest
from pyspark.sql import functions as F

from skyloom.operators.ingest import STORE_COLUMNS, ingest_forecast_store
from skyloom.session import scratch_dir
from skyloom.sources.tables import read_table
from skyloom.streaming.ingest import IncrementalIngest, listing_stream


def rows(df):
    return sorted(tuple(r) for r in df.select(*STORE_COLUMNS).collect())


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {t: read_table(spark, folder, t) for t in ("forecast_files", "grib_messages", "field_values")}


def test_restart_and_replay(spark, tables):
    run = scratch_dir(spark, "test-stream")
    feed, checkpoint = f"{run}/feed", f"{run}/checkpoint"
    files = tables["forecast_files"].orderBy("modification_time", "path").collect()
    # the listing arrives in three parts; the reissued files arrive last
    cut = [files[: len(files) // 3], files[len(files) // 3: 2 * len(files) // 3], files[2 * len(files) // 3:]]
    schema = tables["forecast_files"].schema
    ingest = IncrementalIngest(f"{run}/tables", lambda: tables["grib_messages"], lambda: tables["field_values"])

    spark.createDataFrame(cut[0], schema).coalesce(1).write.mode("append").parquet(feed)
    ingest.start(listing_stream(spark, feed), checkpoint).awaitTermination()
    after_first = ingest.landing(spark).count()
    assert after_first > 0

    # a restart with nothing new handles nothing again
    ingest.start(listing_stream(spark, feed), checkpoint).awaitTermination()
    assert ingest.landing(spark).count() == after_first

    for part in cut[1:]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed)
    ingest.start(listing_stream(spark, feed), checkpoint).awaitTermination()

    batch = ingest_forecast_store(tables["forecast_files"], tables["grib_messages"], tables["field_values"])
    assert rows(ingest.store(spark)) == rows(batch)

    # replaying a batch id rewrites that batch's rows instead of adding copies
    before = ingest.landing(spark).count()
    ingest.process(spark.createDataFrame(cut[0], schema), 0)
    assert ingest.landing(spark).count() == before

    # every grib file is handled once
    handled = spark.read.parquet(ingest.handled_path)
    assert handled.groupBy("path").count().filter("count > 1").count() == 0
    q = {r["path"]: r["reason"] for r in ingest.quarantine(spark).collect()}
    assert all(reason in ("truncated", "no_messages") for reason in q.values())


def test_landing_folder_stream(spark):
    """Files landing in a folder are ingested from a binaryFile stream, each once; a truncated one is held back."""
    import datetime as dt

    from skyloom.session import scratch_dir
    from skyloom.sources.files import write_named_files
    from skyloom.streaming.ingest import landing_stream

    run = scratch_dir(spark, "test-landing-stream")
    landing, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    names = ["hrmf.20260314.t00z.03km.core-v2.tile0000.f001m00.grib2",
             "hrmf.20260314.t00z.03km.core-v2.tile0000.f002m00.grib2"]
    # index and decoded cells of the two files, made up for the test; the second file is shorter
    # than its index says (truncated on landing), so it must be held back
    messages = spark.createDataFrame(
        [(1, f"{landing}/{names[0]}", 1, 0, 8, "tp", "Total precipitation", "kg m-2", 0, 1, 8,
          "surface", 0.0, "accum", "0-1", "g", {}),
         (2, f"{landing}/{names[1]}", 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8,
          "surface", 0.0, "accum", "0-2", "g", {})],
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "grib_messages").schema)
    t0 = dt.datetime(2026, 3, 14, 0, 0)
    values = spark.createDataFrame(
        [(1, t0, 1, "tp", "surface", 0.0, "g", c, float(c)) for c in range(3)]
        + [(2, t0, 2, "tp", "surface", 0.0, "g", c, 9.0) for c in range(3)],
        "message_id long, run_time timestamp_ntz, step_hours int, short_name string, type_of_level string, "
        "level double, grid_id string, cell_id long, value float")
    ingest = IncrementalIngest(f"{run}/tables", lambda: messages, lambda: values)

    def land(name):
        write_named_files(spark.createDataFrame([(name, b"G" * 16)], "name string, b binary"), landing, "name", "b")

    land(names[0])
    write_named_files(spark.createDataFrame([("notes.txt", b"x")], "name string, b binary"), landing, "name", "b")
    ingest.start(landing_stream(spark, landing), checkpoint).awaitTermination()
    land(names[1])
    ingest.start(landing_stream(spark, landing), checkpoint).awaitTermination()
    ingest.start(landing_stream(spark, landing), checkpoint).awaitTermination()   # nothing new

    got = sorted((r["cell_id"], r["value"]) for r in ingest.store(spark).collect())
    assert got == [(0, 0.0), (1, 1.0), (2, 2.0)]
    handled = spark.read.parquet(ingest.handled_path)
    assert sorted(r["path"].rsplit("/", 1)[1] for r in handled.collect()) == names
    q = {r["path"].rsplit("/", 1)[1]: r["reason"] for r in ingest.quarantine(spark).collect()}
    assert q == {names[1]: "truncated"}


def test_late_index_and_a_file_listed_again(spark):
    """Made-up files: one is indexed a batch after it landed, one is listed at full length only later."""
    import datetime as dt

    from skyloom.sources.tables import SCHEMAS

    t0 = dt.datetime(2026, 3, 14, 0, 0)
    a, b = (f"in/hrmf.20260314.t00z.03km.core-v2.tile0000.f00{h}m00.grib2" for h in (1, 2))
    index: list[tuple] = []
    values = spark.createDataFrame([(m, t0, m, "tp", "surface", 0.0, "g", c, float(m + c)) for m in (1, 2) for c in range(2)], SCHEMAS["field_values"])
    messages = lambda: spark.createDataFrame(index, SCHEMAS["grib_messages"])
    listing = lambda *rows: spark.createDataFrame(list(rows), SCHEMAS["forecast_files"])
    ingest = IncrementalIngest(f"{scratch_dir(spark, 'test-late-index')}/tables", messages, lambda: values)
    rejected = lambda: {r.path: r.reason for r in ingest.quarantine(spark).collect()}

    ingest.process(listing((a, t0, 64)), 0)
    assert rejected() == {a: "no_messages"}
    index += [(m, p, 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8, "surface", 0.0, "accum", "0-1", "g", {}) for m, p in ((1, a), (2, b))]
    ingest.process(listing((b, t0, 16)), 1)
    assert rejected() == {b: "truncated"}
    ingest.process(listing((b, t0, 64), (a, t0, 64)), 2)
    assert rejected() == {}
    batch = ingest_forecast_store(listing((a, t0, 64), (b, t0, 64)), messages(), values)
    assert rows(ingest.store(spark)) == rows(batch) and batch.count() == 4
    assert ingest.landing(spark).count() == 4


def test_late_cells_replays_and_the_size_of_the_store(spark):
    """Made-up files: cells of one land a batch later; a replayed merge repairs a lost partition."""
    import datetime as dt

    from skyloom.sources.tables import SCHEMAS

    t0 = dt.datetime(2026, 3, 14, 0, 0)
    paths = [f"in/hrmf.20260314.t00z.03km.core-v2.tile0000.f00{h}m00.grib2" for h in (1, 2, 3)]
    index = spark.createDataFrame([(m, p, 1, 0, 64, "tp", "Total precipitation", "kg m-2", 0, 1, 8, "surface", 0.0, "accum", "0-1", "g", {}) for m, p in enumerate(paths)], SCHEMAS["grib_messages"])
    cells = {m: [(m, t0, m + 1, "tp", "surface", 0.0, "g", c, float(m + c)) for c in range(2)] for m in range(3)}
    landed = [*cells[0]]
    ingest = IncrementalIngest(f"{scratch_dir(spark, 'test-late-cells')}/tables", lambda: index, lambda: spark.createDataFrame(landed, SCHEMAS["field_values"]))
    arrive = lambda batch, *names: ingest.process(spark.createDataFrame([(p, t0, 64) for p in names], SCHEMAS["forecast_files"]), batch)
    steps = lambda: sorted(r.step_hours for r in ingest.store(spark).collect())

    arrive(0, paths[0], paths[1])
    assert steps() == [1, 1]                      # the second file has no cells yet
    landed += cells[1] + cells[2]
    arrive(1, paths[2])
    assert steps() == [1, 1, 2, 2, 3, 3]          # they have landed since
    arrive(2, paths[0])
    assert steps() == [1, 1, 2, 2, 3, 3] and ingest.landing(spark).count() == 6

    # As if a merge had stopped after removing what it was to replace.
    from skyloom.sources.store import write_store
    write_store(ingest.landing(spark).filter("step_hours = 1"), ingest.store_path)
    assert steps() == [1, 1]
    arrive(1, paths[2])
    assert steps() == [1, 1, 2, 2, 3, 3]
