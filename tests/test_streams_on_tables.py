"""Streaming and incremental jobs over the stored sf0.01 tables equal their batch definitions."""

import pytest
from pyspark.sql import functions as F

from transitprep.operators.ridership import APC_COLUMNS
from transitprep.plans import feeds, ridership, streams, weather
from transitprep.streaming.ridership import counted


def _rows(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=repr)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_catalog_stream_and_incremental_catalog(spark, folder):
    batch = _rows(feeds.catalog(spark, folder))
    assert _rows(streams.feed_catalog_stream(spark, folder)) == batch
    assert _rows(streams.incremental_feed_catalog(spark, folder)) == batch


def test_observation_stream(spark, folder):
    got = streams.weather_stream_observations(spark, folder)
    assert _rows(got) == _rows(weather.parse_observations(spark, folder), got.columns)


def test_ridership_streams(spark, folder):
    apc = ridership.apc(spark, folder)
    assert _rows(streams.ridership_stream_dedupe(spark, folder)) == _rows(apc.select(*APC_COLUMNS).distinct())
    daily = (counted(apc).select(*APC_COLUMNS).distinct().groupBy("agency", "transit_date", "route_id")
             .agg(F.coalesce(F.sum("ons"), F.lit(0)).cast("long").alias("boardings"),
                  F.count(F.lit(1)).alias("records")))
    got = streams.ridership_stream_daily_boardings(spark, folder)
    assert _rows(got) == _rows(daily, got.columns)


def test_upsert_matches_clean(spark, folder):
    got = streams.upsert_ridership_days(spark, folder)
    assert _rows(got) == _rows(ridership.clean(spark, folder), got.columns)
