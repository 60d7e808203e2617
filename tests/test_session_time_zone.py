"""Results that involve instants and local times do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitprep.plans import ridership as apc_jobs
from transitprep.plans import weather as weather_jobs

JOBS = {
    "weather_history": weather_jobs.weather_history,
    "weather_hourly": weather_jobs.weather_hourly,
    "boardings_with_weather": weather_jobs.boardings_with_weather,
    "late_ridership_rows": apc_jobs.late_ridership_rows,
    "hourly_boardings_profile": apc_jobs.hourly_boardings_profile,
}


def _collect(df):
    # Instants are compared as epoch microseconds so the comparison itself is zone-free.
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_two_session_zones(spark, data_root, name):
    d = f"{data_root}/sf0.01"
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _collect(JOBS[name](spark, d))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _collect(JOBS[name](spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other
