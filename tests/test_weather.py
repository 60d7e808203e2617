"""Month planning, local time, defaults and export names on requests and responses built in the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from transitprep.operators import weather as ops
from transitprep.sources.weather import with_observations

REQ_SCHEMA = ("request_id long, weather_station string, country_code string, number int, start_date string, "
              "end_date string, timezone string")
RESP_SCHEMA = ("response_id long, location_id string, start_date string, end_date string, units string, "
               "fetched_at timestamp, http_status int, body string")


def test_month_windows(spark):
    reqs = spark.createDataFrame([
        (1, "RJAA", "JP", 2, "20190201", "20190301", "US/Central"),
        (2, "RJAA", "JP", 2, "20200115", "20200310", "US/Central"),
        (3, "RJAA", "JP", 2, "20191231", "20200131", "US/Central"),
        (4, "RJAA", "JP", 2, "20190205", "20190220", "US/Central"),
        (5, "RJAA", "JP", 2, "20190501", "20190201", "US/Central"),
        (6, "RJAA", "JP", 2, "20190501", "2019-06-30", "US/Central"),
        (7, "RJAA", "JP", 2, "20190501", "20190630", None),
    ], REQ_SCHEMA)
    got = sorted((r.request_id, r.start_date, r.end_date) for r in ops.backfill_plan(ops.request_months(reqs)).collect())
    assert got == [(1, "20190201", "20190228"), (2, "20200101", "20200131"), (2, "20200201", "20200229"),
                   (3, "20191201", "20191231"), (3, "20200101", "20200131")]
    plan = ops.backfill_plan(ops.request_months(reqs)).select("location_id", "units").distinct().collect()
    assert [tuple(r) for r in plan] == [("RJAA:2:JP", "e")]
    reasons = {r.request_id: r.reason for r in ops.request_rejects(reqs).collect()}
    assert reasons == {4: "no_whole_month", 5: "reversed", 6: "bad_date", 7: "no_timezone"}


def _obs(t, **kw):
    base = {"obs_name": "Tokyo/Narita", "valid_time_gmt": t, "temp": 40, "dewPt": None, "rh": 30, "gust": None,
            "precip_total": None, "wspd": 5, "wdir_cardinal": "N", "pressure": 30, "wx_phrase": "Fair", "extra": 1}
    base.update(kw)
    return base


def test_history_local_time_defaults_and_export_name(spark):
    # Made-up station responses: two months, one failed refetch, one body that is not JSON.
    jan = {"metadata": {}, "observations": [_obs(1548979200, gust=23, precip_total=0.12, dewPt=30),
                                            _obs(1548979200 - 3600)]}
    feb = {"observations": [_obs(1552204800, obs_name="Tokyo/Narita Intl"), _obs(1572762600), _obs(1572766200)]}
    resps = spark.createDataFrame([
        (1, "RJAA:2:JP", "20190101", "20190131", "e", dt.datetime(2019, 2, 5), 200, json.dumps(jan)),
        (2, "RJAA:2:JP", "20190201", "20190228", "e", dt.datetime(2019, 3, 5), 200, json.dumps(feb)),
        (3, "RJAA:2:JP", "20190201", "20190228", "e", dt.datetime(2019, 3, 6), 500, None),
        (4, "RJAA:2:JP", "20190201", "20190228", "e", dt.datetime(2019, 3, 7), 200, '{"observations": [{"obs'),
        (5, "RJAA:2:JP", "20190301", "20190331", "e", dt.datetime(2019, 4, 7), 200, '{"observations": []}'),
        (6, "RJAA:2:JP", "20190301", "20190331", "e", dt.datetime(2019, 4, 8), 200, ""),
    ], RESP_SCHEMA)
    reasons = {r.response_id: r.reason for r in with_observations(resps).collect()}
    assert reasons == {1: None, 2: None, 3: "http_error", 4: "bad_json", 5: "empty", 6: "no_body"}
    reqs = spark.createDataFrame([(9, "rjaa", "JP", 2, "20190115", "20190301", "US/Central")], REQ_SCHEMA)
    months = ops.request_months(reqs)
    chosen = ops.chosen_month_responses(with_observations(resps))
    series = ops.history(months, chosen)
    rows = series.orderBy("seq").collect()
    assert [r.seq for r in rows] == [1, 2, 3, 4, 5]
    assert [r.valid_time_gmt for r in rows] == [1548979200 - 3600, 1548979200, 1552204800, 1572762600, 1572766200]
    assert rows[1].Time == dt.datetime(2019, 1, 31, 18, 0) and rows[1].utc_offset_s == -21600
    assert rows[2].Time == dt.datetime(2019, 3, 10, 3, 0) and rows[2].utc_offset_s == -18000
    assert rows[3].Time == dt.datetime(2019, 11, 3, 1, 30) and rows[3].utc_offset_s == -18000
    assert rows[4].Time == dt.datetime(2019, 11, 3, 1, 30) and rows[4].utc_offset_s == -21600
    assert (rows[1].gust, rows[1].precip, rows[1].dewPt) == (23.0, 0.12, 30.0)
    assert (rows[0].gust, rows[0].precip, rows[0].dewPt) == (0.0, 0.0, None)
    assert rows[0].weather_station == "rjaa"
    names = ops.export_names(months, chosen, series).collect()
    assert [(r.export_name, r.rows) for r in names] == [("Tokyo_Narita Intl_rjaa_JP_20190115_20190301.csv", 5)]
    text = ops.export_rows(series, ops.export_names(months, chosen, series)).orderBy("seq").first().Time
    assert text == "2019-01-31 17:00:00-06:00"


def test_hourly_marks_empty_hours(spark):
    series = spark.createDataFrame(
        [(1, 1, 7200 + 10, 50.0, 0.0, 3.0, "Fair", "UTC"), (1, 2, 7200 + 20, 51.0, 0.0, 3.0, "Rain", "UTC"),
         (1, 3, 3 * 3600 + 5, 52.0, 0.1, 4.0, "Fog", "UTC"), (1, 4, 5 * 3600, 53.0, 0.0, 5.0, None, "UTC")],
        "request_id long, seq int, valid_time_gmt long, tempf double, precip double, wspd double, wx_phrase string, "
        "timezone string")
    got = [(r.hour_gmt, r.wx_phrase, r.observed) for r in ops.hourly(series).orderBy("hour_gmt").collect()]
    assert got == [(7200, "Rain", True), (10800, "Fog", True), (14400, None, False), (18000, None, True)]


def test_csv_exports_written_and_kept(spark, scratch):
    import csv
    import glob

    from transitprep.plans.weather import write_exports

    series = spark.createDataFrame(
        [(1, 2, "S", 1552204800, dt.datetime(2019, 3, 10, 3, 0), -18000, 40.0, None, 30.0, "N", 5.0, 0.0, 30.1, 0.0,
          "Fair"),
         (1, 1, "S", 1548979200, dt.datetime(2019, 1, 31, 18, 0), -21600, 41.0, 20.0, 31.0, "S", 6.0, 2.0, 30.2, 0.1,
          "Rain")],
        "request_id long, seq int, weather_station string, valid_time_gmt long, Time timestamp_ntz, "
        "utc_offset_s int, tempf double, dewPt double, rh double, wdir_cardinal string, wspd double, gust double, "
        "pressure double, precip double, wx_phrase string")
    names = spark.createDataFrame([(1, "Tokyo_Narita_S_JP_20190101_20190331.csv", 2)],
                                  "request_id long, export_name string, rows long")
    write_exports(series, names, f"{scratch}/csv")
    files = glob.glob(f"{scratch}/csv/export_name=*/part-*.csv")
    assert len(files) == 1 and "Tokyo_Narita_S_JP_20190101_20190331.csv" in files[0]
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["Time", "tempf", "dewPt", "rh", "wdir_cardinal", "wspd", "gust", "pressure", "precip",
                       "wx_phrase"]
    assert [r[0] for r in rows[1:]] == ["2019-01-31 18:00:00-06:00", "2019-03-10 03:00:00-05:00"]
    # Keeping existing exports leaves the stored file alone even when the series changed.
    write_exports(series.withColumn("tempf", F.lit(0.0)), names, f"{scratch}/csv", overwrite=False)
    with open(glob.glob(f"{scratch}/csv/export_name=*/part-*.csv")[0]) as fh:
        assert list(csv.reader(fh))[1][1] == "41.0"
    write_exports(series.withColumn("tempf", F.lit(0.0)), names, f"{scratch}/csv", overwrite=True)
    with open(glob.glob(f"{scratch}/csv/export_name=*/part-*.csv")[0]) as fh:
        assert list(csv.reader(fh))[1][1] == "0.0"


def test_station_gaps_match_brute_force(spark, data_root):
    from transitprep.plans import weather as jobs

    d = f"{data_root}/sf0.1"
    obs = jobs.observations(spark, d).select("location_id", "month_start", "valid_time_gmt").collect()
    seen, months = {}, set()
    for r in obs:
        months.add((r.location_id, r.month_start))
        seen.setdefault((r.location_id, r.month_start), set()).add(r.valid_time_gmt // 3600 * 3600
                                                                    if r.valid_time_gmt is not None else None)
    want = set()
    for loc, m in months:
        start = int(dt.datetime(m.year, m.month, 1, tzinfo=dt.timezone.utc).timestamp())
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        end = int(dt.datetime(nxt.year, nxt.month, 1, tzinfo=dt.timezone.utc).timestamp())
        run = []
        for h in range(start, end, 3600):
            if h in seen[(loc, m)]:
                if run:
                    want.add((loc, m, run[0], run[-1], len(run)))
                run = []
            else:
                run.append(h)
        if run:
            want.add((loc, m, run[0], run[-1], len(run)))
    got = {tuple(r) for r in jobs.weather_station_gaps(spark, d).collect()}
    assert got == want


def test_hours_without_holes(spark):
    hour = 1_700_000_000 // 3600 * 3600
    at = lambda n, minute, pos, temp, rain, place="K:1:US": (place, dt.date(2023, 11, 1), pos, hour + n * 3600 + minute * 60, temp, rain)
    obs = [at(0, 5, 3, 50.0, 0.2), at(0, 50, 1, 40.0, None), at(1, 0, 2, 44.0, 0.3), at(1, 0, 4, 46.0, 0.6), at(4, 10, 5, 52.0, 0.0), at(5, 1, 6, None, 1.0),
           at(0, 0, 0, 30.0, 0.1, "L:1:US"), ("L:1:US", dt.date(2023, 11, 1), 1, None, 5.0, 5.0)]
    schema = "location_id string, month_start date, pos int, valid_time_gmt long, temp double, precip_total double"
    got = ops.hours_without_holes(spark.createDataFrame(obs, schema)).orderBy("location_id", "hour_gmt").collect()
    rounded = [(r.location_id[0], (r.hour_gmt - hour) // 3600, *(None if v is None else round(v, 6) for v in tuple(r)[2:])) for r in got]
    assert rounded == [("K", 0, 40.0, 0.0, 46.0, 0.6), ("K", 1, 46.0, 0.6, 43.0, 0.0), ("K", 2, None, None, 48.0, 0.4), ("K", 3, None, None, 50.0, 0.2),
                       ("K", 4, 52.0, 0.0, 46.0, 0.6), ("L", 0, 30.0, 0.1, None, None)]
