"""Outputs kept at a place of their own, over several runs with different input."""

import glob

from transitprep.plans import ridership, weather
from transitprep.tables import load


def store_part(spark, source, folder, condition):
    load(spark, source, "apc_events").where(condition).write.parquet(f"{folder}/apc_events.parquet")
    return folder


def test_a_later_run_replaces_only_its_own_days(spark, data_root, scratch):
    source, store = f"{data_root}/sf0.001", f"{scratch}/store"
    both = store_part(spark, source, f"{scratch}/both", "year(transit_date) IN (2022, 2023)")
    newer = store_part(spark, source, f"{scratch}/newer", "year(transit_date) = 2023 AND ons > 0 OR year(transit_date) = 2024")
    rows = lambda df: sorted(map(repr, df.collect()))
    ridership.clean_ridership(spark, both, store)
    after = rows(ridership.clean_ridership(spark, newer, store))
    parts = ["year", "month", "day", "route_id"]
    first, second = (ridership.clean(spark, folder) for folder in (both, newer))
    expected = first.join(second.select(*parts).distinct(), parts, "left_anti").select(*first.columns).union(second)
    assert after == rows(expected.select(*ridership.ops.APC_COLUMNS, "year", "month", "day"))
    assert rows(ridership.clean_ridership(spark, newer, store)) == after


def test_a_slice_reads_one_partition_of_the_store(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    ridership.clean_ridership(spark, source, scratch)
    row = ridership.clean(spark, source).orderBy("transit_date", "route_id").first()
    of = dict(year=row.year, month=row.month, day=row.day, route_id=row.route_id)
    sliced = ridership.ridership_slice(spark, source, **of, store=scratch)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and not any(step in plan for step in ("Exchange", "Window", "apc_events"))
    assert sorted(map(repr, sliced.collect())) == sorted(map(repr, ridership.ridership_slice(spark, source, **of).collect())) != []


def test_exports_are_kept_or_replaced_as_asked(spark, data_root, scratch):
    export = lambda overwrite: weather.export_weather_csv(spark, f"{data_root}/sf0.01", overwrite=overwrite, store=scratch)
    files = lambda: sorted(glob.glob(f"{scratch}/export_name=*/*.csv"))
    names = {r.export_name for r in export(True).collect()}
    first = files()
    assert len({f.split("/")[-2] for f in first}) == len(names) > 0
    export(False)
    assert files() == first
    export(True)
    assert len(files()) == len(first) and not set(files()) & set(first)
