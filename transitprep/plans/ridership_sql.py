"""SQL (DuckDB dialect) restating the ridership jobs over the raw ``apc_events`` table.

Tests run these in DuckDB over the same Parquet files and compare with the
Spark jobs.  They are a second statement of each job's result, not how the
jobs run.
"""

CLEAN_RIDERSHIP_SQL = """
WITH normal AS (SELECT * FROM apc_events WHERE overload_id = 0),
flagged AS (
  SELECT *, bool_or(coalesce(disrupted, false)) OVER (PARTITION BY agency, transit_date, trip_id) AS trip_disrupted
  FROM normal)
SELECT DISTINCT transit_date, agency, route_id, trip_id, direction_id, vehicle_id, stop_id, stop_sequence,
       arrival_time, departure_time, ons, offs, load, overload_id, disrupted, remark, ingested_at,
       CAST(year(transit_date) AS INTEGER) AS year, CAST(month(transit_date) AS INTEGER) AS month,
       CAST(day(transit_date) AS INTEGER) AS day
FROM flagged WHERE NOT trip_disrupted
"""

_CLEAN = f"WITH clean AS ({CLEAN_RIDERSHIP_SQL})"

TRIP_LOAD_PROFILE_SQL = f"""{_CLEAN}
SELECT agency, transit_date, trip_id, min(route_id) AS route_id, count(*) AS stops,
       CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings, max(CASE WHEN load >= 0 THEN load END) AS max_load,
       min(arrival_time) AS first_arrival, max(departure_time) AS last_departure
FROM clean GROUP BY agency, transit_date, trip_id
"""

DAILY_ROUTE_BOARDINGS_SQL = f"""{_CLEAN}
SELECT agency, transit_date, route_id, count(DISTINCT trip_id) AS trips,
       CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings, CAST(coalesce(sum(offs), 0) AS BIGINT) AS alightings,
       count(*) AS records
FROM clean GROUP BY agency, transit_date, route_id
"""

ROUTE_BOARDINGS_ROLLING_7D_SQL = f"""{_CLEAN},
daily AS (SELECT agency, transit_date, route_id, CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings
          FROM clean GROUP BY agency, transit_date, route_id)
SELECT a.agency, a.route_id, a.transit_date, a.boardings, CAST(sum(b.boardings) AS BIGINT) AS rolling_7d,
       sum(b.boardings) / 7.0 AS rolling_avg, CAST(count(*) AS INTEGER) AS days_observed
FROM daily a JOIN daily b ON a.agency = b.agency AND a.route_id = b.route_id
     AND b.transit_date BETWEEN a.transit_date - 6 AND a.transit_date
GROUP BY a.agency, a.route_id, a.transit_date, a.boardings
"""

TOP_ROUTES_BY_BOARDINGS_SQL = f"""{_CLEAN},
totals AS (SELECT agency, route_id, CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings
           FROM clean GROUP BY agency, route_id),
ranked AS (SELECT agency, CAST(row_number() OVER (PARTITION BY agency ORDER BY boardings DESC, route_id) AS INTEGER)
                  AS rank, route_id, boardings FROM totals)
SELECT agency, rank, route_id, boardings FROM ranked WHERE rank <= 5
"""

STOP_BOARDINGS_RANK_SQL = f"""{_CLEAN},
totals AS (SELECT agency, regexp_replace(stop_id, '^\\s+|\\s+$', '', 'g') AS stop,
                  CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings, count(DISTINCT route_id) AS routes
           FROM clean GROUP BY agency, regexp_replace(stop_id, '^\\s+|\\s+$', '', 'g'))
SELECT agency, stop, boardings, routes,
       CAST(dense_rank() OVER (PARTITION BY agency ORDER BY boardings DESC) AS INTEGER) AS stop_rank
FROM totals
"""

HOURLY_BOARDINGS_PROFILE_SQL = f"""{_CLEAN}
SELECT agency, CAST(isodow(arrival_time) AS INTEGER) AS weekday, CAST(hour(arrival_time) AS INTEGER) AS hour,
       CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings, count(DISTINCT transit_date) AS service_days
FROM clean WHERE arrival_time IS NOT NULL GROUP BY ALL
"""

BOARDINGS_ROLLUP_SQL = f"""{_CLEAN}
SELECT CAST(CASE grouping(agency, route_id, date_trunc('month', transit_date)) WHEN 0 THEN 3 WHEN 1 THEN 2
            WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       agency, route_id, CAST(date_trunc('month', transit_date) AS DATE) AS month,
       CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings
FROM clean GROUP BY ROLLUP (agency, route_id, date_trunc('month', transit_date))
"""

BOARDINGS_ANOMALIES_SQL = f"""{_CLEAN},
daily AS (SELECT agency, transit_date, route_id, CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings
          FROM clean GROUP BY agency, transit_date, route_id),
stats AS (SELECT *, count(*) OVER w AS n, avg(boardings) OVER w AS mean, stddev_samp(boardings) OVER w AS sd
          FROM daily WINDOW w AS (PARTITION BY agency, route_id))
SELECT agency, route_id, transit_date, boardings, (boardings - mean) / sd AS z
FROM stats WHERE n >= 10 AND sd > 0 AND abs(boardings - mean) > 3 * sd
"""

RIDERSHIP_DUPLICATES_SQL = """
WITH per_row AS (
  SELECT agency, transit_date, count(*) AS copies FROM apc_events
  GROUP BY transit_date, agency, route_id, trip_id, direction_id, vehicle_id, stop_id, stop_sequence, arrival_time,
           departure_time, ons, offs, load, overload_id, disrupted, remark, ingested_at)
SELECT agency, transit_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) AS BIGINT) - count(*) AS repeated
FROM per_row GROUP BY agency, transit_date HAVING sum(copies) > count(*)
"""

LATE_RIDERSHIP_ROWS_SQL = """
WITH d AS (SELECT agency, transit_date,
                  CAST(floor(epoch(ingested_at) / 86400) AS INTEGER) - CAST(transit_date - DATE '1970-01-01' AS INTEGER)
                  AS delay_days FROM apc_events)
SELECT agency, CAST(date_trunc('month', transit_date) AS DATE) AS month, count(*) AS records,
       count(*) FILTER (WHERE delay_days > 2) AS late_records, CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d GROUP BY ALL
"""

DISRUPTED_TRIP_SHARE_SQL = """
WITH trips AS (
  SELECT agency, transit_date, trip_id, min(route_id) AS route_id,
         bool_or(coalesce(overload_id = 0, false)) AS has_normal,
         bool_or(coalesce(overload_id = 0 AND disrupted, false)) AS disrupted
  FROM apc_events GROUP BY agency, transit_date, trip_id)
SELECT agency, route_id, count(*) AS trips, count(*) FILTER (WHERE disrupted) AS disrupted_trips,
       count(*) FILTER (WHERE has_normal AND NOT disrupted) AS kept_trips,
       count(*) FILTER (WHERE has_normal AND NOT disrupted) / count(*) AS kept_share
FROM trips GROUP BY agency, route_id
"""

VALIDATE_APC_ROWS_SQL = """
WITH checked AS (
  SELECT agency, transit_date, trip_id, stop_sequence,
         concat_ws(',',
           CASE WHEN load < 0 THEN 'negative_load' END,
           CASE WHEN ons IS NULL OR offs IS NULL THEN 'missing_counts' END,
           CASE WHEN arrival_time IS NULL THEN 'missing_time' END,
           CASE WHEN departure_time < arrival_time THEN 'departs_before_arrival' END,
           CASE WHEN overload_id IS NULL THEN 'null_overload' END) AS problems
  FROM apc_events)
SELECT * FROM checked WHERE problems <> ''
"""

RIDERSHIP_SLICE_SQL = f"""{_CLEAN}
SELECT * FROM clean WHERE year = 2023 AND month = 9 AND day = 12 AND route_id = 18
"""

RIDERSHIP_STREAM_DEDUPE_SQL = """
SELECT DISTINCT transit_date, agency, route_id, trip_id, direction_id, vehicle_id, stop_id, stop_sequence,
       arrival_time, departure_time, ons, offs, load, overload_id, disrupted, remark, ingested_at
FROM apc_events
"""

RIDERSHIP_STREAM_DAILY_BOARDINGS_SQL = f"""
WITH counted AS (
  SELECT DISTINCT * FROM ({RIDERSHIP_STREAM_DEDUPE_SQL})
  WHERE overload_id = 0
    AND epoch(ingested_at) < CAST(transit_date - DATE '1970-01-01' AS BIGINT) * 86400 + 4 * 86400)
SELECT agency, transit_date, route_id, CAST(coalesce(sum(ons), 0) AS BIGINT) AS boardings, count(*) AS records
FROM counted GROUP BY agency, transit_date, route_id
"""
