"""Streams and incremental runs over landing files written by the test, stopped and resumed."""

import datetime as dt
import glob
import json
import io
import os
import zipfile

from pyspark.sql import functions as F

from transitprep.operators import feeds as feed_ops
from transitprep.operators import ridership as ops
from transitprep.sources.archives import unpack_members, with_archive_keys
from transitprep.streaming import feeds as feed_stream
from transitprep.streaming import incremental
from transitprep.streaming import ridership as apc_stream
from transitprep.streaming import weather as weather_stream

APC = ("transit_date date, agency string, route_id int, trip_id long, direction_id int, vehicle_id int, "
       "stop_id string, stop_sequence int, arrival_time timestamp_ntz, departure_time timestamp_ntz, ons int, "
       "offs int, load int, overload_id int, disrupted boolean, remark string, ingested_at timestamp")


def land(df, landing, name):
    """Write ``df`` as one Parquet file named ``name`` in the landing folder, as an upstream writer would."""
    staging = f"{os.path.dirname(landing)}/staging-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    os.makedirs(landing, exist_ok=True)
    os.rename(part, f"{landing}/{name}.parquet")


def rows(day, ingested, n, agency="a"):
    out = []
    for i in range(n):
        out.append((day, agency, 1 + i % 2, 100 + i % 3, 0, 7, "S", i, None, None, 2, 1, 5, 0 if i % 5 else 1,
                    i == 7, None, ingested))
    return out


def _apc_batches(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    first = rows(d1, dt.datetime(2024, 1, 2, 3), 10) + rows(d1, dt.datetime(2024, 1, 2, 3), 3)
    second = rows(d2, dt.datetime(2024, 1, 3, 3), 10) + rows(d1, dt.datetime(2024, 1, 4, 5), 2, "b")
    third = rows(d1, dt.datetime(2024, 1, 9, 3), 4, "c") + rows(d2, dt.datetime(2024, 1, 12, 3), 4)
    return [spark.createDataFrame(b, APC) for b in (first, second, third)]


def test_dedupe_stream_resumes_without_loss_or_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    batches = _apc_batches(spark)
    land(batches[0], landing, "a1")
    land(batches[1], landing, "a2")
    src = apc_stream.apc_stream(spark, landing, max_files_per_trigger=1)
    apc_stream.start_dedupe_stream(src, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    land(batches[2], landing, "a3")
    apc_stream.start_dedupe_stream(apc_stream.apc_stream(spark, landing, max_files_per_trigger=1),
                                   f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/sink").select(*ops.APC_COLUMNS).collect()), key=repr)
    union = batches[0].unionByName(batches[1]).unionByName(batches[2]).distinct()
    assert got == sorted(map(tuple, union.collect()), key=repr)


def test_daily_boardings_stream_closes_days_once(spark, scratch):
    landing = f"{scratch}/landing"
    batches = _apc_batches(spark)
    for i, b in enumerate(batches):
        land(b, landing, f"a{i}")
    src = apc_stream.apc_stream(spark, landing, max_files_per_trigger=1)
    apc_stream.start_daily_boardings_stream(src, f"{scratch}/sink", f"{scratch}/ckpt").awaitTermination()
    got = sorted(map(tuple, apc_stream.read_daily_boardings(spark, f"{scratch}/sink", f"{scratch}/ckpt").collect()))
    all_rows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = (apc_stream.counted(all_rows).distinct().groupBy("agency", "transit_date", "route_id")
            .agg(F.sum("ons").cast("long").alias("boardings"), F.count(F.lit(1)).alias("records")))
    assert got == sorted(map(tuple, want.collect()))
    # Agency c's rows of 2024-01-01 arrived after the day closed (2024-01-05 00:00 UTC) and never count.
    assert not [r for r in got if r[0] == "c"]


def test_closed_days_are_emitted_once_and_leave_the_state(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    ingested = lambda n: dt.datetime(2024, 1, 2, 3) + dt.timedelta(n)

    def run(number, *batch):
        land(spark.createDataFrame([r for part in batch for r in part], APC), landing, f"a{number}")
        apc_stream.start_daily_boardings_stream(apc_stream.apc_stream(spark, landing), sink, ckpt).awaitTermination()
        dates = lambda df: sorted({r.transit_date for r in df.collect()})
        return dates(apc_stream.closed_days(spark, sink)), dates(apc_stream.open_days(spark, ckpt))

    first = rows(day(0), ingested(0), 6)
    assert run(0, first, rows(day(1), ingested(1), 6)) == ([], [day(0), day(1)])
    # Repeated records of an open day don't count again, late ones do.
    assert run(1, first, rows(day(0), ingested(2), 2, "late"), rows(day(4), ingested(4), 2)) == ([day(0)], [day(1), day(4)])
    assert run(2, rows(day(9), ingested(9), 2), rows(day(0), ingested(9), 2)) == ([day(0), day(1), day(4)], [day(9)])
    got = sorted((r.transit_date, r.agency, r.route_id, r.boardings, r.records)
                 for r in apc_stream.read_daily_boardings(spark, sink, ckpt).collect())
    assert got == [(day(0), "a", 1, 4, 2), (day(0), "a", 2, 4, 2), (day(0), "late", 2, 2, 1), (day(1), "a", 1, 4, 2), (day(1), "a", 2, 4, 2),
                   (day(4), "a", 2, 2, 1), (day(9), "a", 2, 2, 1)]


def _zip(start, end):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("calendar.txt", "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,"
                    f"start_date,end_date\nWK,1,1,1,1,1,0,0,{start},{end}\n")
    return buf.getvalue()


ARCH = "path string, modification_time timestamp, length long, content binary"


def _archives(spark, items):
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in items], ARCH)


def test_catalog_stream_and_incremental_runs_match_batch(spark, scratch):
    t = dt.datetime
    # Made-up archives: the second landing rewrites one archive with bytes that are not a zip.
    first = [("/data/gtfs/x/20230101.zip", t(2023, 1, 2), _zip("20230101", "20230630")),
             ("/data/gtfs/x/20230301.zip", t(2023, 3, 2), _zip("20230301", "20231231"))]
    second = [("/data/gtfs/y/20230401.zip", t(2023, 4, 2), _zip("20230401", "20230930")),
              ("/data/gtfs/x/20230301.zip", t(2023, 4, 3), b"broken download")]
    landing = f"{scratch}/landing"
    land(_archives(spark, first), landing, "f1")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    feed_stream.start_catalog_stream(feed_stream.archive_stream(spark, landing), out, ckpt).awaitTermination()
    land(_archives(spark, second), landing, "f2")
    feed_stream.start_catalog_stream(feed_stream.archive_stream(spark, landing), out, ckpt).awaitTermination()
    # A rerun with nothing new changes nothing.
    feed_stream.start_catalog_stream(feed_stream.archive_stream(spark, landing), out, ckpt).awaitTermination()
    cat = sorted((r.series_id, r.gtfs_file) for r in feed_stream.read_stream_catalog(spark, out).collect())
    assert cat == [("x", "20230101.zip"), ("y", "20230401.zip")]
    rej = [(r.series_id, r.gtfs_file, r.reason) for r in feed_stream.read_stream_rejects(spark, out).collect()]
    assert rej == [("x", "20230301.zip", "unreadable")]

    store = f"{scratch}/store"
    incremental.update_feed_catalog(_archives(spark, first), store)
    incremental.update_feed_catalog(_archives(spark, first + second), store)
    assert incremental.update_feed_catalog(_archives(spark, first + second), store) == 2
    inc = sorted((r.series_id, r.gtfs_file) for r in incremental.read_versioned(spark, store, "catalog").collect())
    assert inc == cat
    rej2 = [tuple(r) for r in incremental.read_versioned(spark, store, "rejects").select(
        "series_id", "gtfs_file", "reason").collect()]
    assert rej2 == rej


def test_upsert_ridership_days_matches_full_clean(spark, scratch):
    batches = _apc_batches(spark)
    apc = batches[0].unionByName(batches[1]).unionByName(batches[2])
    store = f"{scratch}/store"
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 1, 2, 12))
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 1, 5))
    incremental.update_clean_ridership(apc, store)
    got = incremental.read_clean_ridership(spark, store).select(*ops.APC_COLUMNS, "year", "month", "day")
    want = ops.complete_trips(apc)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, want.select(*got.columns).collect()), key=repr)


RESP = ("response_id long, location_id string, start_date string, end_date string, units string, "
        "fetched_at timestamp, http_status int, body string")


def _body(*times):
    return json.dumps({"observations": [{"obs_name": "X/Y", "valid_time_gmt": t, "temp": 50} for t in times]})


def test_observation_stream_keeps_newest_response_per_month(spark, scratch):
    t = dt.datetime
    # Made-up responses for one station-month: a newer refetch replaces the first; an older one arriving
    # later and a failed fetch change nothing.
    batches = [
        [(1, "S:1:US", "20240101", "20240131", "e", t(2024, 2, 5), 200, _body(10, 20, 30)),
         (2, "S:1:US", "20240201", "20240229", "e", t(2024, 3, 5), 200, _body(40))],
        [(3, "S:1:US", "20240101", "20240131", "e", t(2024, 2, 9), 200, _body(11, 21))],
        [(4, "S:1:US", "20240101", "20240131", "e", t(2024, 2, 7), 200, _body(99)),
         (5, "S:1:US", "20240201", "20240229", "e", t(2024, 3, 9), 503, None)],
    ]
    landing = f"{scratch}/landing"
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    for i, b in enumerate(batches):
        land(spark.createDataFrame(b, RESP), landing, f"r{i}")
        weather_stream.start_observation_stream(weather_stream.response_stream(spark, landing), store, ckpt) \
            .awaitTermination()
    got = sorted((r.month_start, r.pos, r.response_id, r.valid_time_gmt)
                 for r in weather_stream.read_observations(spark, store).collect())
    assert got == [(dt.date(2024, 1, 1), 0, 3, 11), (dt.date(2024, 1, 1), 1, 3, 21), (dt.date(2024, 2, 1), 0, 2, 40)]
    rejects = [(r.response_id, r.reason) for r in spark.read.parquet(f"{store}/rejects").collect()]
    assert rejects == [(5, "http_error")]


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    batches = _apc_batches(spark)
    apc = batches[0].unionByName(batches[1]).unionByName(batches[2])
    store = f"{scratch}/store"
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 1, 3, 12))
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{store}/ridership/**/*.parquet", recursive=True)}
    # Only agency "c" rows of 2024-01-01 (and 2024-01-02 rows ingested later) arrive in the second run.
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 1, 9, 12))
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{store}/ridership/**/*.parquet", recursive=True)}
    untouched = [p for p in before if "day=2" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    assert any(p not in before for p in after if "day=1/" in p)


def test_upsert_empties_a_partition_when_a_late_row_disrupts_its_only_trip(spark, scratch):
    day = dt.date(2024, 2, 1)
    # Made-up trip whose disruption is logged only in a record that arrives a day later.
    first = [(day, "a", 9, 500, 0, 7, "S", i, None, None, 3, 1, 5, 0, False, None, dt.datetime(2024, 2, 2, 3))
             for i in range(3)]
    late = [(day, "a", 9, 500, 0, 7, "S", 3, None, None, 3, 1, 5, 0, True, None, dt.datetime(2024, 2, 3, 3))]
    other = [(day, "b", 8, 600, 0, 7, "S", 0, None, None, 1, 1, 5, 0, False, None, dt.datetime(2024, 2, 2, 3))]
    apc = spark.createDataFrame(first + late + other, APC)
    store = f"{scratch}/store"
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 2, 2, 12))
    assert incremental.read_clean_ridership(spark, store).where("route_id = 9").count() == 3
    incremental.update_clean_ridership(apc, store)
    got = incremental.read_clean_ridership(spark, store)
    assert got.where("route_id = 9").count() == 0
    assert sorted(map(tuple, got.select(*ops.APC_COLUMNS).collect())) == sorted(
        map(tuple, ops.complete_trips(apc).select(*ops.APC_COLUMNS).collect()))


def test_ridership_streams_do_not_depend_on_arrival_order(spark, scratch):
    batches = _apc_batches(spark)
    results = []
    for order in ((0, 1, 2), (2, 1, 0)):
        folder = f"{scratch}/{''.join(map(str, order))}"
        for position, batch in enumerate(order):
            land(batches[batch], f"{folder}/landing", f"a{position}")
        source = lambda: apc_stream.apc_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
        apc_stream.start_dedupe_stream(source(), f"{folder}/store", f"{folder}/c1").awaitTermination()
        apc_stream.start_daily_boardings_stream(source(), f"{folder}/daily", f"{folder}/c2").awaitTermination()
        records = spark.read.parquet(f"{folder}/store").select(*ops.APC_COLUMNS).collect()
        daily = apc_stream.read_daily_boardings(spark, f"{folder}/daily", f"{folder}/c2").collect()
        results.append((sorted(map(repr, records)), sorted(map(tuple, daily))))
    assert results[0] == results[1]


def test_upsert_finishes_a_run_that_stopped_between_removing_and_writing(spark, scratch, monkeypatch):
    batches = _apc_batches(spark)
    apc = batches[0].unionByName(batches[1]).unionByName(batches[2])
    store = f"{scratch}/store"
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 1, 3, 12))

    def stopped(staged, data):
        # Made up for the test: the affected partitions are emptied, then the run dies.
        incremental._clear_emptied_partitions(spark, data, staged.select(*ops.PARTITION_COLUMNS).distinct(), staged.limit(0))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "apc_ops", type("Ops", (), {**vars(ops), "write_partitioned": staticmethod(stopped)}))
        try:
            incremental.update_clean_ridership(apc.where("agency != 'none'"), store, until=dt.datetime(2024, 1, 5))
        except RuntimeError:
            pass
    assert incremental.committed(spark, f"{store}/_staging")[0] == 2
    assert incremental.committed(spark, store)[0] == 1
    incremental.update_clean_ridership(apc, store)
    got = incremental.read_clean_ridership(spark, store).select(*ops.APC_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, ops.complete_trips(apc).select(*got.columns).collect()))


def test_upsert_reads_only_the_stored_days_that_new_rows_touch(spark, scratch):
    row = lambda day, trip, ingested: (dt.date(2024, 2, day), "a", 9, trip, 0, 7, "S", 0, None, None, 3, 1, 5, 0, False, None, ingested)
    apc = spark.createDataFrame([row(1, 500, dt.datetime(2024, 2, 3, 3)), row(2, 600, dt.datetime(2024, 2, 3, 3)),
                                 row(2, 700, dt.datetime(2024, 2, 4, 3))], APC)
    store = f"{scratch}/store"
    incremental.update_clean_ridership(apc, store, until=dt.datetime(2024, 2, 3, 12))
    # Deliberately corrupted for the test: reading the day that gets no new rows would fail.
    for path in glob.glob(f"{store}/ridership/year=2024/month=2/day=1/**/*.parquet", recursive=True):
        with open(path, "wb") as file:
            file.write(b"not a table")
    incremental.update_clean_ridership(apc, store)
    got = incremental.read_clean_ridership(spark, store).where("day = 2")
    assert sorted(r.trip_id for r in got.collect()) == [600, 700]
