"""The study's one-shot run and the least-squares regression on the stored tables."""

from collections import defaultdict

import numpy as np

from transitprep.operators import ridership as apc_ops
from transitprep.plans import feeds, ridership, study
from transitprep.plans import weather as weather_jobs


def test_study_run_is_rerunnable(spark, data_root):
    d = f"{data_root}/sf0.001"
    first = dict(study.prepare_study_inputs(spark, d).collect())
    second = dict(study.prepare_study_inputs(spark, d).collect())
    assert first == second
    assert set(first) == {"weather_history", "build_download_manifest", "feed_timeline_oldest_first_raw",
                          "feed_timeline_oldest_first", "clean_ridership"}
    assert first["clean_ridership"] == apc_ops.complete_trips(
        spark.read.parquet(f"{d}/apc_events.parquet")).count()


def test_regression_matches_numpy(spark, data_root):
    d = f"{data_root}/sf0.1"
    days = weather_jobs.daily_regression_inputs(weather_jobs.boardings_with_weather(spark, d)).toPandas()
    want = {}
    for agency, g in days.groupby("agency"):
        if len(g) < 10:
            continue
        x = np.column_stack([np.ones(len(g)), g["temp"], g["wet"], g["weekend"]])
        if np.linalg.matrix_rank(x) < 4:
            continue
        beta, *_ = np.linalg.lstsq(x, g["y"].to_numpy(), rcond=None)
        resid = g["y"].to_numpy() - x @ beta
        r2 = 1 - (resid @ resid) / ((g["y"] - g["y"].mean()) ** 2).sum()
        want[agency] = (len(g), *beta, r2)
    got = {r.agency: (r.days, r.intercept, r.b_temp, r.b_wet, r.b_weekend, r.r2)
           for r in weather_jobs.boardings_weather_regression(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert np.allclose(got[k][1:], want[k][1:], rtol=1e-6, atol=1e-6)


def test_study_table_keeps_every_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    trip = lambda r: (r.agency, r.transit_date, r.trip_id)
    clean = ridership.clean(spark, d).select("agency", "transit_date", "trip_id", "direction_id").collect()
    directions = defaultdict(list)
    for r in clean:
        directions[trip(r)] += [r.direction_id] if r.direction_id is not None else []
    versions = {(r.agency, r.transit_date): (r.gtfs_file, r.in_service_span) for r in ridership.with_feed_version(spark, d).collect()}
    names = defaultdict(list)
    for r in feeds.unpack_routes(spark, d).collect():
        if r.route_long_name:
            names[r.series_id, r.gtfs_file, r.route_id.strip()].append(r.route_long_name)
    weather = {trip(r): (r.obs_time_gmt, r.tempf, r.precip, r.wx_phrase) for r in weather_jobs.boardings_with_weather(spark, d).collect()}
    expected = set()
    for r in ridership.trip_load_profile(spark, d).collect():
        version = versions[r.agency, r.transit_date]
        name = min(names[r.agency, version[0], str(r.route_id)], default=None)
        expected.add((*r[:4], min(directions[trip(r)], default=None), *r[4:], *version, name, *weather.get(trip(r), (None,) * 4)))
    got = study.build_study_table(spark, d, store=scratch)
    assert got.columns == study.STUDY_COLUMNS
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(expected) and set(rows) == expected
    assert all(any(r[i] is not None for r in rows) and any(r[i] is None for r in rows) for i in (10, 12, 13))
    assert study.build_study_table(spark, d, store=scratch).count() == len(rows)
