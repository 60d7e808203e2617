"""Spark jobs against SQL restatements run in DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from transitprep.operators import ridership as ops
from transitprep.plans import ridership as jobs
from transitprep.plans import ridership_sql as sql
from transitprep.plans import streams
from transitprep.plans import weather as weather_jobs
from transitprep.plans import weather_sql

TABLES = ["apc_events", "weather_requests", "weather_responses", "feed_sources"]

CASES = {
    "trip_load_profile": (jobs.trip_load_profile, sql.TRIP_LOAD_PROFILE_SQL),
    "daily_route_boardings": (jobs.daily_route_boardings, sql.DAILY_ROUTE_BOARDINGS_SQL),
    "route_boardings_rolling_7d": (jobs.route_boardings_rolling_7d, sql.ROUTE_BOARDINGS_ROLLING_7D_SQL),
    "top_routes_by_boardings": (jobs.top_routes_by_boardings, sql.TOP_ROUTES_BY_BOARDINGS_SQL),
    "stop_boardings_rank": (jobs.stop_boardings_rank, sql.STOP_BOARDINGS_RANK_SQL),
    "hourly_boardings_profile": (jobs.hourly_boardings_profile, sql.HOURLY_BOARDINGS_PROFILE_SQL),
    "boardings_rollup": (jobs.boardings_rollup, sql.BOARDINGS_ROLLUP_SQL),
    "boardings_anomalies": (jobs.boardings_anomalies, sql.BOARDINGS_ANOMALIES_SQL),
    "ridership_duplicates": (jobs.ridership_duplicates, sql.RIDERSHIP_DUPLICATES_SQL),
    "late_ridership_rows": (jobs.late_ridership_rows, sql.LATE_RIDERSHIP_ROWS_SQL),
    "disrupted_trip_share": (jobs.disrupted_trip_share, sql.DISRUPTED_TRIP_SHARE_SQL),
    "ridership_slice": (jobs.ridership_slice, sql.RIDERSHIP_SLICE_SQL),
    "ridership_stream_dedupe": (streams.ridership_stream_dedupe, sql.RIDERSHIP_STREAM_DEDUPE_SQL),
    "ridership_stream_daily_boardings": (streams.ridership_stream_daily_boardings,
                                         sql.RIDERSHIP_STREAM_DAILY_BOARDINGS_SQL),
    "plan_weather_backfill": (weather_jobs.plan_weather_backfill, weather_sql.PLAN_WEATHER_BACKFILL_SQL),
    "weather_request_rejects": (weather_jobs.weather_request_rejects, weather_sql.WEATHER_REQUEST_REJECTS_SQL),
    "pending_weather_fetches": (weather_jobs.pending_weather_fetches, weather_sql.PENDING_WEATHER_FETCHES_SQL),
    "parse_observations": (weather_jobs.parse_observations, weather_sql.PARSE_OBSERVATIONS_SQL),
    "weather_history": (weather_jobs.weather_history, weather_sql.WEATHER_HISTORY_SQL),
    "weather_daily_summary": (weather_jobs.weather_daily_summary, weather_sql.WEATHER_DAILY_SUMMARY_SQL),
    "weather_hourly": (weather_jobs.weather_hourly, weather_sql.WEATHER_HOURLY_SQL),
    "weather_coverage": (weather_jobs.weather_coverage, weather_sql.WEATHER_COVERAGE_SQL),
    "boardings_with_weather": (weather_jobs.boardings_with_weather, weather_sql.BOARDINGS_WITH_WEATHER_SQL),
    "boardings_by_weather_condition": (weather_jobs.boardings_by_weather_condition,
                                       weather_sql.BOARDINGS_BY_WEATHER_CONDITION_SQL),
    "rain_vs_dry_boardings": (weather_jobs.rain_vs_dry_boardings, weather_sql.RAIN_VS_DRY_BOARDINGS_SQL),
    "weather_response_rejects": (weather_jobs.weather_response_rejects, weather_sql.WEATHER_RESPONSE_REJECTS_SQL),
    "export_weather_csv": (weather_jobs.export_weather_csv, weather_sql.EXPORT_WEATHER_CSV_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _connect(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.fixture(scope="module")
def con(data_root):
    return _connect(f"{data_root}/sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_restatement(spark, con, data_root, name):
    job, text = CASES[name]
    df = job(spark, f"{data_root}/sf0.01")
    cols = df.columns
    got = _rows(df.collect())
    want = _rows(con.execute(f"SELECT {', '.join(cols)} FROM ({text})").fetchall())
    assert len(got) == len(want)
    assert got == want


def test_clean_ridership_matches_sql_restatement(spark, con, data_root):
    df = ops.complete_trips(jobs.apc(spark, f"{data_root}/sf0.01"))
    got = _rows(df.select("agency", "transit_date", "trip_id", "stop_sequence", "ons", "ingested_at").collect())
    want = _rows(con.execute(
        f"SELECT agency, transit_date, trip_id, stop_sequence, ons, ingested_at FROM ({sql.CLEAN_RIDERSHIP_SQL})"
    ).fetchall())
    assert got == want


def test_validation_matches_sql_restatement(spark, con, data_root):
    passed, failed = ops.validate(jobs.apc(spark, f"{data_root}/sf0.01"))
    got = _rows(failed.select("agency", "transit_date", "trip_id", "stop_sequence", "problems").collect())
    want = _rows(con.execute(sql.VALIDATE_APC_ROWS_SQL).fetchall())
    assert got == want
    assert passed.count() + failed.count() == jobs.apc(spark, f"{data_root}/sf0.01").count()


@pytest.mark.parametrize("name", ["plan_weather_backfill", "weather_request_rejects", "pending_weather_fetches",
                                  "parse_observations", "weather_history", "weather_daily_summary",
                                  "weather_hourly", "weather_coverage", "boardings_with_weather",
                                  "weather_response_rejects", "export_weather_csv"])
def test_weather_jobs_match_sql_restatement_on_sf01(spark, data_root, name):
    job, text = CASES[name]
    df = job(spark, f"{data_root}/sf0.1")
    got = _rows(df.collect())
    want = _rows(_connect(f"{data_root}/sf0.1").execute(f"SELECT {', '.join(df.columns)} FROM ({text})").fetchall())
    assert got == want
