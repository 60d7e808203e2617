"""SQL (DuckDB dialect) restating the weather jobs over the raw tables.

Tests run these in DuckDB over the same Parquet files and compare with the
Spark jobs.  ``usable`` below is the response test shared by several jobs:
status 200 and a JSON object whose ``observations`` is a non-empty array.
"""

from transitprep.plans.ridership_sql import TRIP_LOAD_PROFILE_SQL

_VALID_MONTHS = """
valid AS (
  SELECT *, CAST(strptime(start_date, '%Y%m%d') AS DATE) AS s, CAST(strptime(end_date, '%Y%m%d') AS DATE) AS e
  FROM weather_requests
  WHERE timezone IS NOT NULL AND regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
    AND try_strptime(start_date, '%Y%m%d') IS NOT NULL AND try_strptime(end_date, '%Y%m%d') IS NOT NULL),
months AS (
  SELECT request_id, weather_station, country_code, number, timezone, CAST(m AS DATE) AS m, e
  FROM (SELECT *, unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS m
        FROM valid WHERE s <= e)
  WHERE last_day(CAST(m AS DATE)) <= e)
"""

PLAN_WEATHER_BACKFILL_SQL = f"""
WITH {_VALID_MONTHS}
SELECT request_id, upper(weather_station) || ':' || CAST(number AS VARCHAR) || ':' || country_code AS location_id,
       strftime(m, '%Y%m%d') AS start_date, strftime(last_day(m), '%Y%m%d') AS end_date, 'e' AS units
FROM months
"""

WEATHER_REQUEST_REJECTS_SQL = """
WITH r AS (
  SELECT request_id, timezone,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}') THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}') THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END AS e
  FROM weather_requests)
SELECT request_id,
       CASE WHEN timezone IS NULL THEN 'no_timezone'
            WHEN s IS NULL OR e IS NULL THEN 'bad_date'
            WHEN s > e THEN 'reversed'
            WHEN last_day(s) > e THEN 'no_whole_month' END AS reason
FROM r
WHERE timezone IS NULL OR s IS NULL OR e IS NULL OR s > e OR last_day(s) > e
"""

_USABLE = """
usable AS (
  SELECT * FROM weather_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'
    AND json_array_length(body, '$.observations') > 0)
"""

PENDING_WEATHER_FETCHES_SQL = f"""
WITH {_VALID_MONTHS}, {_USABLE},
needed AS (
  SELECT DISTINCT upper(weather_station) || ':' || CAST(number AS VARCHAR) || ':' || country_code AS location_id,
         strftime(m, '%Y%m%d') AS start_date, strftime(last_day(m), '%Y%m%d') AS end_date
  FROM months)
SELECT * FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.location_id = n.location_id AND u.start_date = n.start_date
                  AND u.end_date = n.end_date)
"""

PARSE_OBSERVATIONS_SQL = f"""
WITH {_USABLE},
chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY location_id, start_date ORDER BY fetched_at DESC, response_id DESC) = 1),
typed AS (
  SELECT location_id, CAST(strptime(start_date, '%Y%m%d') AS DATE) AS month_start, response_id,
         json_transform(body, '{{"observations": [{{"obs_name": "VARCHAR", "valid_time_gmt": "BIGINT",
           "temp": "DOUBLE", "dewPt": "DOUBLE", "rh": "DOUBLE", "wdir_cardinal": "VARCHAR", "wspd": "DOUBLE",
           "gust": "DOUBLE", "pressure": "DOUBLE", "precip_total": "DOUBLE", "wx_phrase": "VARCHAR"}}]}}')
           .observations AS obs
  FROM chosen),
rows AS (
  SELECT location_id, month_start, response_id, unnest(obs) AS o,
         CAST(generate_subscripts(obs, 1) - 1 AS INTEGER) AS pos
  FROM typed)
SELECT location_id, month_start, pos, response_id, o.obs_name, o.valid_time_gmt, o.temp, o.dewPt, o.rh,
       o.wdir_cardinal, o.wspd, o.gust, o.pressure, o.precip_total, o.wx_phrase
FROM rows
"""

WEATHER_HISTORY_SQL = f"""
WITH {_VALID_MONTHS}, {_USABLE},
chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY location_id, start_date, end_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
typed AS (
  SELECT location_id, start_date, end_date,
         json_transform(body, '{{"observations": [{{"obs_name": "VARCHAR", "valid_time_gmt": "BIGINT",
           "temp": "DOUBLE", "dewPt": "DOUBLE", "rh": "DOUBLE", "wdir_cardinal": "VARCHAR", "wspd": "DOUBLE",
           "gust": "DOUBLE", "pressure": "DOUBLE", "precip_total": "DOUBLE", "wx_phrase": "VARCHAR"}}]}}')
           .observations AS obs
  FROM chosen),
joined AS (
  SELECT m.request_id, m.weather_station, m.timezone, m.m, t.obs
  FROM months m JOIN typed t
    ON t.location_id = upper(m.weather_station) || ':' || CAST(m.number AS VARCHAR) || ':' || m.country_code
   AND t.start_date = strftime(m.m, '%Y%m%d') AND t.end_date = strftime(last_day(m.m), '%Y%m%d')),
rows AS (
  SELECT request_id, weather_station, timezone, m, unnest(obs) AS o, generate_subscripts(obs, 1) - 1 AS pos
  FROM joined)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY m, o.valid_time_gmt, pos) AS INTEGER) AS seq,
       weather_station, o.valid_time_gmt,
       timezone(timezone, to_timestamp(o.valid_time_gmt)) AS "Time",
       CAST(epoch(timezone(timezone, to_timestamp(o.valid_time_gmt))) - o.valid_time_gmt AS INTEGER) AS utc_offset_s,
       o.temp AS tempf, o.dewPt, o.rh, o.wdir_cardinal, o.wspd, coalesce(o.gust, 0.0) AS gust, o.pressure,
       coalesce(o.precip_total, 0.0) AS precip, o.wx_phrase
FROM rows
"""

_HISTORY = f"history AS ({WEATHER_HISTORY_SQL})"

WEATHER_DAILY_SUMMARY_SQL = f"""
WITH {_HISTORY},
day AS (SELECT *, CAST("Time" AS DATE) AS local_date FROM history),
stats AS (
  SELECT request_id, local_date, count(*) AS reports, min(tempf) AS min_tempf, max(tempf) AS max_tempf,
         avg(wspd) AS mean_wspd, count(*) FILTER (WHERE precip > 0) AS wet_reports
  FROM day GROUP BY request_id, local_date),
phrases AS (
  SELECT request_id, local_date, wx_phrase, count(*) AS n FROM day WHERE wx_phrase IS NOT NULL GROUP BY ALL),
top AS (
  SELECT request_id, local_date, wx_phrase AS top_phrase FROM phrases
  QUALIFY row_number() OVER (PARTITION BY request_id, local_date ORDER BY n DESC, wx_phrase COLLATE "C") = 1)
SELECT s.*, t.top_phrase FROM stats s LEFT JOIN top t USING (request_id, local_date)
"""

WEATHER_HOURLY_SQL = f"""
WITH {_HISTORY},
tz AS (SELECT request_id, timezone FROM weather_requests),
h AS (SELECT *, (valid_time_gmt // 3600) * 3600 AS hour_gmt FROM history),
last AS (
  SELECT request_id, hour_gmt, tempf, precip, wspd, wx_phrase FROM h
  QUALIFY row_number() OVER (PARTITION BY request_id, hour_gmt ORDER BY valid_time_gmt DESC, seq DESC) = 1),
span AS (SELECT request_id, min(hour_gmt) AS lo, max(hour_gmt) AS hi FROM h GROUP BY request_id),
hours AS (SELECT request_id, unnest(range(lo, hi + 3600, 3600)) AS hour_gmt FROM span)
SELECT hours.request_id, hours.hour_gmt, timezone(tz.timezone, to_timestamp(hours.hour_gmt)) AS "Time",
       last.tempf, last.precip, last.wspd, last.wx_phrase, last.hour_gmt IS NOT NULL AS observed
FROM hours JOIN tz USING (request_id) LEFT JOIN last USING (request_id, hour_gmt)
"""

WEATHER_COVERAGE_SQL = f"""
WITH {_VALID_MONTHS}, {_USABLE},
chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY location_id, start_date, end_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
typed AS (
  SELECT location_id, start_date, end_date,
         json_transform(body, '{{"observations": [{{"valid_time_gmt": "BIGINT"}}]}}').observations AS obs
  FROM chosen),
joined AS (
  SELECT m.request_id, m.m, t.obs
  FROM months m JOIN typed t
    ON t.location_id = upper(m.weather_station) || ':' || CAST(m.number AS VARCHAR) || ':' || m.country_code
   AND t.start_date = strftime(m.m, '%Y%m%d') AND t.end_date = strftime(last_day(m.m), '%Y%m%d')),
per AS (
  SELECT request_id, m, count(*) AS reports,
         count(DISTINCT CASE WHEN o.valid_time_gmt >= epoch(m) AND o.valid_time_gmt < epoch(m + INTERVAL 1 MONTH)
                             THEN o.valid_time_gmt // 3600 END) AS hours_covered
  FROM (SELECT request_id, m, unnest(obs) AS o FROM joined) GROUP BY request_id, m)
SELECT months.request_id, strftime(months.m, '%Y%m%d') AS start_date, per.reports IS NOT NULL AS has_response,
       coalesce(per.reports, 0) AS reports, coalesce(per.hours_covered, 0) AS hours_covered,
       CAST(day(last_day(months.m)) * 24 AS INTEGER) AS hours_in_month
FROM months LEFT JOIN per USING (request_id, m)
"""

BOARDINGS_WITH_WEATHER_SQL = f"""
WITH trips AS ({TRIP_LOAD_PROFILE_SQL}),
obs AS ({PARSE_OBSERVATIONS_SQL}),
t AS (
  SELECT t.agency, t.transit_date, t.trip_id, t.route_id, t.boardings, upper(s.weather_station) AS station,
         s.country_code, CAST(epoch(timezone(s.timezone, t.first_arrival)) AS BIGINT) AS start_gmt
  FROM trips t LEFT JOIN feed_sources s ON s.company = t.agency
  WHERE t.first_arrival IS NOT NULL),
m AS (
  SELECT t.agency, t.transit_date, t.trip_id, o.valid_time_gmt, o.temp, o.precip_total, o.wx_phrase
  FROM t JOIN obs o
    ON starts_with(o.location_id, t.station || ':') AND ends_with(o.location_id, ':' || t.country_code)
   AND o.valid_time_gmt BETWEEN t.start_gmt - 7200 AND t.start_gmt
  QUALIFY row_number() OVER (PARTITION BY t.agency, t.transit_date, t.trip_id
                             ORDER BY o.valid_time_gmt DESC, o.month_start DESC, o.pos DESC) = 1)
SELECT t.agency, t.transit_date, t.trip_id, t.route_id, t.boardings, m.valid_time_gmt AS obs_time_gmt,
       m.temp AS tempf, CASE WHEN m.trip_id IS NOT NULL THEN coalesce(m.precip_total, 0.0) END AS precip,
       m.wx_phrase
FROM t LEFT JOIN m USING (agency, transit_date, trip_id)
"""

BOARDINGS_BY_WEATHER_CONDITION_SQL = f"""
WITH bw AS ({BOARDINGS_WITH_WEATHER_SQL})
SELECT agency, coalesce(lower(regexp_replace(wx_phrase, '^\\s+|\\s+$', '', 'g')), 'unknown') AS condition,
       count(*) AS trips, avg(boardings) AS mean_boardings
FROM bw GROUP BY ALL
"""

RAIN_VS_DRY_BOARDINGS_SQL = f"""
WITH bw AS ({BOARDINGS_WITH_WEATHER_SQL}),
agg AS (
  SELECT agency, route_id, count(*) FILTER (WHERE precip > 0) AS wet_trips,
         count(*) FILTER (WHERE NOT precip > 0) AS dry_trips,
         avg(boardings) FILTER (WHERE precip > 0) AS wet_mean, avg(boardings) FILTER (WHERE NOT precip > 0) AS dry_mean
  FROM bw WHERE obs_time_gmt IS NOT NULL GROUP BY agency, route_id)
SELECT *, CASE WHEN dry_mean <> 0 THEN wet_mean / dry_mean END AS ratio FROM agg
"""

WEATHER_RESPONSE_REJECTS_SQL = """
WITH r AS (
  SELECT response_id, location_id, start_date,
         CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
              WHEN body IS NULL OR body = '' THEN 'no_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT'
                   OR coalesce(json_type(body, '$.observations'), 'NULL') <> 'ARRAY' THEN 'bad_json'
              WHEN json_array_length(body, '$.observations') = 0 THEN 'empty' END AS reason
  FROM weather_responses)
SELECT * FROM r WHERE reason IS NOT NULL
"""

EXPORT_WEATHER_CSV_SQL = f"""
WITH {_VALID_MONTHS}, {_USABLE},
chosen AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY location_id, start_date, end_date
                             ORDER BY fetched_at DESC, response_id DESC) = 1),
firsts AS (
  SELECT m.request_id, m.m, json_extract_string(c.body, '$.observations[0].obs_name') AS obs_name
  FROM months m JOIN chosen c
    ON c.location_id = upper(m.weather_station) || ':' || CAST(m.number AS VARCHAR) || ':' || m.country_code
   AND c.start_date = strftime(m.m, '%Y%m%d') AND c.end_date = strftime(last_day(m.m), '%Y%m%d')),
last AS (SELECT request_id, arg_max(obs_name, m) AS obs_name FROM firsts GROUP BY request_id),
counts AS (SELECT request_id, count(*) AS rows FROM ({WEATHER_HISTORY_SQL}) GROUP BY request_id)
SELECT r.request_id,
       replace(l.obs_name, '/', '_') || '_' || r.weather_station || '_' || r.country_code || '_' || r.start_date
         || '_' || r.end_date || '.csv' AS export_name,
       c.rows
FROM weather_requests r JOIN last l USING (request_id) JOIN counts c USING (request_id)
"""
