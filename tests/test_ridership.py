"""Trip cleaning on hand-made trips, and the approximate and sampled ridership jobs on sf0.01."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from transitprep.operators import ridership as ops
from transitprep.plans import ridership as jobs

SCHEMA = ("transit_date date, agency string, route_id int, trip_id long, direction_id int, vehicle_id int, "
          "stop_id string, stop_sequence int, arrival_time timestamp_ntz, departure_time timestamp_ntz, ons int, "
          "offs int, load int, overload_id int, disrupted boolean, remark string, ingested_at timestamp")


def _row(trip, seq, overload, disrupted, ons=1):
    return (dt.date(2023, 9, 12), "a", 18, trip, 0, 7, "S1 ", seq, None, None, ons, 0, 3, overload, disrupted, None,
            dt.datetime(2023, 9, 13, 2, 0))


def test_complete_trips(spark):
    rows = [_row(1, 1, 0, False), _row(1, 2, 0, False), _row(1, 2, 0, False),
            _row(2, 1, 0, False), _row(2, 2, 0, True), _row(2, 3, 0, False),
            _row(3, 1, 0, False), _row(3, 2, 1, True),
            _row(4, 1, None, False),
            _row(5, 1, 0, None)]
    got = sorted((r.trip_id, r.stop_sequence, r.year, r.month, r.day)
                 for r in ops.complete_trips(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(1, 1, 2023, 9, 12), (1, 2, 2023, 9, 12), (3, 1, 2023, 9, 12), (5, 1, 2023, 9, 12)]


def test_partitioned_store_and_slice(spark, scratch):
    rows = [_row(1, 1, 0, False), _row(1, 2, 0, False)]
    other = list(_row(9, 1, 0, False))
    other[0], other[2] = dt.date(2023, 9, 13), 19
    df = ops.complete_trips(spark.createDataFrame(rows + [tuple(other)], SCHEMA))
    ops.write_partitioned(df, f"{scratch}/r")
    sliced = ops.read_partitioned(spark, f"{scratch}/r", year=2023, month=9, day=12, route_id=18)
    assert sorted(r.trip_id for r in sliced.collect()) == [1, 1]
    assert {"year", "month", "day", "route_id"} <= set(sliced.columns)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "route_id" in plan


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_distinct_within_bounds(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    approx = {(r.agency, r.month): (r.trips, r.vehicles) for r in jobs.approx_distinct_trips(spark, d).collect()}
    exact = (jobs.apc(spark, d).groupBy("agency", F.trunc("transit_date", "MM").alias("month"))
             .agg(F.count_distinct("transit_date", "trip_id").alias("t"), F.count_distinct("vehicle_id").alias("v")))
    for r in exact.collect():
        for est, true in zip(approx[(r.agency, r.month)], (r.t, r.v)):
            tol = 0.05 if true < 100 else 0.02
            assert abs(est - true) <= tol * true


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_quantiles_within_rank_tolerance(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    trips = ops.trip_profile(jobs.clean(spark, d)).select("agency", "route_id", "boardings").collect()
    groups = {}
    for r in trips:
        groups.setdefault((r.agency, r.route_id), []).append(r.boardings)
    for r in jobs.approx_boardings_quantiles(spark, d).collect():
        values = sorted(groups[(r.agency, r.route_id)])
        n = len(values)
        assert r.trips == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_sample_keeps_whole_trips_reproducibly(spark, data_root):
    d = f"{data_root}/sf0.1"
    clean = jobs.clean(spark, d)
    trips = clean.select(*ops.TRIP).distinct()
    total = trips.count()
    sample = jobs.sample_trips(spark, d)
    kept = sample.select(*ops.TRIP).distinct()
    k = kept.count()
    assert abs(k - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99)
    whole = clean.join(kept, ops.TRIP, "left_semi").count()
    assert sample.count() == whole
    assert sorted(map(tuple, jobs.sample_trips(spark, d).collect())) == sorted(map(tuple, sample.collect()))
    hot = trips.groupBy("agency").count().orderBy(F.desc("count")).first().agency
    hot_total = trips.where(F.col("agency") == hot).count()
    hot_kept = kept.where(F.col("agency") == hot).count()
    assert abs(hot_kept / max(k, 1) - hot_total / total) * k <= 4 * math.sqrt(total * 0.01 * 0.99)


def test_full_rewrite_replaces_earlier_partitions(spark, scratch):
    first = ops.complete_trips(spark.createDataFrame([_row(1, 1, 0, False)], SCHEMA))
    later = list(_row(2, 1, 0, False))
    later[0] = dt.date(2023, 9, 14)
    second = ops.complete_trips(spark.createDataFrame([tuple(later)], SCHEMA))
    ops.write_partitioned(first, f"{scratch}/r")
    ops.write_partitioned(second, f"{scratch}/r", only_present=False)
    assert [r.trip_id for r in ops.read_partitioned(spark, f"{scratch}/r").collect()] == [2]
    ops.write_partitioned(first, f"{scratch}/r")
    assert sorted(r.trip_id for r in ops.read_partitioned(spark, f"{scratch}/r").collect()) == [1, 2]


def test_duplicate_counts_tell_null_positions_apart(spark):
    a = list(_row(1, 1, 0, False))
    b = list(_row(1, 1, 0, False))
    a[10], a[11] = 5, None
    b[10], b[11] = None, 5
    rows = [tuple(a), tuple(b), tuple(a), _row(2, 1, 0, False)]
    got = [(r.rows, r.distinct_rows, r.repeated) for r in ops.duplicate_counts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(4, 3, 1)]


def test_passing_and_failing_records_are_both_stored(spark, scratch):
    rows = [_row(1, 1, 0, False), _row(1, 1, 0, False), _row(2, 1, None, False), _row(3, 1, 0, False, ons=None)]
    noon = F.lit(dt.datetime(2023, 9, 12, 12)).cast("timestamp_ntz")
    records = spark.createDataFrame(rows, SCHEMA).withColumns({"arrival_time": noon, "departure_time": noon})
    passed, failed = jobs.store_validated(records, scratch)
    assert passed.columns == records.columns and [r.trip_id for r in passed.collect()] == [1, 1]
    assert {r.trip_id: r.problems for r in failed.collect()} == {2: "null_overload", 3: "missing_counts"}


def test_results_stay_readable_after_another_run(spark, data_root):
    first = jobs.validate_apc_rows(spark, f"{data_root}/sf0.001")
    second = jobs.validate_apc_rows(spark, f"{data_root}/sf0.001")
    assert first.count() == second.count() > 0


def test_slice_reads_an_existing_store(spark, scratch):
    rows = [_row(1, 1, 0, False), _row(2, 1, 0, False)]
    ops.write_partitioned(ops.complete_trips(spark.createDataFrame(rows, SCHEMA)), f"{scratch}/store", only_present=False)
    # The folder with raw counts does not exist, so only the store can be read.
    got = jobs.ridership_slice(spark, f"{scratch}/none", store=f"{scratch}/store")
    assert sorted(r.trip_id for r in got.collect()) == [1, 2]
    assert jobs.ridership_slice(spark, f"{scratch}/none", day=13, store=f"{scratch}/store").count() == 0


def test_store_holds_one_file_for_each_day_and_route_and_nothing_else(spark, scratch):
    rows = []
    for trip, (day, route) in enumerate([(12, 18), (12, 18), (12, 19), (13, 18)]):
        row = list(_row(trip, 1, 0, False))
        row[0], row[2] = dt.date(2023, 9, day), route
        rows.append(tuple(row))
    # Spread over several tasks, as a large table would be.
    ops.write_partitioned(ops.complete_trips(spark.createDataFrame(rows, SCHEMA)).repartition(4), f"{scratch}/r", only_present=False)
    files = [(os.path.relpath(folder, f"{scratch}/r"), name) for folder, _, names in os.walk(f"{scratch}/r") for name in names if "_SUCCESS" not in name]
    assert sorted(folder for folder, _ in files) == [f"year=2023/month=9/day={d}/route_id={r}" for d, r in ((12, 18), (12, 19), (13, 18))]
    assert all(name.endswith(".parquet") for _, name in files)


def test_a_store_without_records_gives_no_rows(spark, scratch):
    disrupted = ops.complete_trips(spark.createDataFrame([_row(1, 1, 0, True)], SCHEMA))
    ops.write_partitioned(disrupted, f"{scratch}/r", only_present=False)
    got = ops.read_partitioned(spark, f"{scratch}/r", year=2023, schema=disrupted.schema)
    assert got.columns == disrupted.columns and got.count() == 0


def test_every_stored_table_of_a_day_without_trips_is_empty(spark, scratch):
    spark.createDataFrame([_row(1, 1, 0, True)], SCHEMA).write.parquet(f"{scratch}/apc_events.parquet")
    assert jobs.clean_ridership(spark, scratch).count() == 0
    assert jobs.ridership_slice(spark, scratch).count() == 0
