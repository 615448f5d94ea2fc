"""DuckDB statements of some query results, keyed by query name.

Each statement reads the tables registered as views under their own names
(``vehicle_feed``, ``weather_feed``, ...) and states what the Spark job returns,
written independently in SQL: JSON kinds are checked with ``json_type``,
duplicates are resolved with window functions. Tests run each statement and
compare it with the Spark job.
"""

from __future__ import annotations

from transitflow.schemas import VEHICLE_FIELDS, WEATHER_FIELDS


def _text(blob: str) -> str:
    """UTF-8 text of a BLOB column when it is valid JSON, else NULL."""
    return f"CASE WHEN json_valid(try(decode({blob}))) THEN try(decode({blob})) END"


def _field(doc: str, path: str, dtype: str) -> str:
    """A JSON field read strictly by kind (text only for strings, integers only for int columns)."""
    kind = f"json_type({doc}, '{path}')"
    if dtype == "string":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"
    if dtype in ("int", "bigint"):
        target = "INTEGER" if dtype == "int" else "BIGINT"
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {target}) END"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"


def _vehicle_rows(extra: str = "") -> str:
    """Typed positions of every vehicle_feed row, with broker time, partition and offset."""
    message = "CASE WHEN json_type(env, '$.message') = 'VARCHAR' THEN json_extract_string(env, '$.message') END"
    fields = ",\n       ".join(f"{_field('msg', '$.VP.' + f, t)} AS {name}" for f, name, t in VEHICLE_FIELDS)
    return f"""
SELECT "timestamp" AS broker_ts, "partition", "offset"{extra},
       {fields}
FROM (SELECT *, CASE WHEN json_valid(m0) THEN m0 END AS msg
      FROM (SELECT *, {message} AS m0
            FROM (SELECT *, {_text('value')} AS env FROM vehicle_feed)))"""


VEHICLE_COLS = ", ".join(name for _, name, _ in VEHICLE_FIELDS)

VEHICLE_POSITIONS = f"SELECT {VEHICLE_COLS} FROM ({_vehicle_rows()})"

WEATHER_OBSERVATIONS = "SELECT " + ",\n       ".join(
    f"{_field('doc', path, t)} AS {name}" for path, name, t in WEATHER_FIELDS
) + f"\nFROM (SELECT {_text('value')} AS doc FROM weather_feed)"

LANDED_RECORD_DEDUP = """
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value
FROM (SELECT * FROM vehicle_feed UNION ALL SELECT * FROM weather_feed
      UNION ALL SELECT * FROM trip_update_feed UNION ALL SELECT * FROM alert_feed)
GROUP BY topic, "partition", "offset"
"""

CLEAN_POSITIONS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY operator, vehicle_id, timestamp
                               ORDER BY broker_ts, "partition", "offset") AS rn
  FROM ({_vehicle_rows()})
  WHERE operator IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1"""

VEHICLE_POSITION_DEDUP = f"SELECT {VEHICLE_COLS} FROM ({CLEAN_POSITIONS})"

VEHICLE_LATEST_STATE = f"""
SELECT operator, vehicle_id, timestamp, timestamp_int, latitude, longitude, speed, heading, delay, route_id, direction, occupancy
FROM (
  SELECT *, row_number() OVER (PARTITION BY operator, vehicle_id
                               ORDER BY timestamp_int DESC, timestamp DESC NULLS LAST, broker_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({_vehicle_rows()})
  WHERE operator IS NOT NULL AND vehicle_id IS NOT NULL AND timestamp_int IS NOT NULL)
WHERE rn = 1"""

FLEET_SUMMARY = f"""
SELECT operator, route_id, count(DISTINCT vehicle_id) AS vehicles, count(*) AS positions,
       to_timestamp(min(timestamp_int)) AS first_seen, to_timestamp(max(timestamp_int)) AS last_seen
FROM ({CLEAN_POSITIONS})
WHERE route_id IS NOT NULL AND timestamp_int IS NOT NULL
GROUP BY operator, route_id"""

ROUTE_PERFORMANCE = f"""
SELECT route_id, count(*) AS positions, avg(speed) AS mean_speed, avg(delay) AS mean_delay,
       CASE WHEN count(delay) > 0 THEN count(*) FILTER (WHERE delay BETWEEN -180 AND 60) / count(delay) END AS on_time_share
FROM ({CLEAN_POSITIONS})
WHERE route_id IS NOT NULL
GROUP BY route_id"""

OCCUPANCY_BY_ROUTE_HOUR = f"""
SELECT route_id, to_timestamp(timestamp_int - (timestamp_int % 3600)) AS hour, count(*) AS positions,
       avg(occupancy) AS mean_occupancy, max(occupancy) AS max_occupancy
FROM ({CLEAN_POSITIONS})
WHERE route_id IS NOT NULL AND timestamp_int IS NOT NULL AND occupancy IS NOT NULL
GROUP BY ALL"""

POSITION_HEATMAP = f"""
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       to_timestamp(timestamp_int - (timestamp_int % 3600)) AS hour, count(*) AS positions,
       count(DISTINCT (operator, vehicle_id)) AS vehicles, avg(speed) AS mean_speed
FROM ({CLEAN_POSITIONS})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_int IS NOT NULL
GROUP BY ALL"""

TOP_TALKER_VEHICLES = f"""
WITH ident AS (SELECT operator, vehicle_id FROM ({_vehicle_rows()}) WHERE operator IS NOT NULL AND vehicle_id IS NOT NULL),
counts AS (SELECT operator, vehicle_id, count(*) AS records FROM ident GROUP BY ALL),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY records DESC, operator, vehicle_id) AS INTEGER) AS rank, *,
                  records / (SELECT count(*) FROM ident) AS share FROM counts)
SELECT rank, operator, vehicle_id, records, share FROM ranked WHERE rank <= 10"""

MESSAGE_LATENESS = f"""
WITH rec AS (
  SELECT broker_ts, (epoch_us(broker_ts) - timestamp_int * 1000000) / 1e6 AS lag
  FROM ({_vehicle_rows()})
  WHERE timestamp_int IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY broker_ts) = 1)
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS day,
       CASE WHEN lag < -5 THEN 'ahead' WHEN lag < 5 THEN 'on_time' WHEN lag < 60 THEN 'delayed'
            WHEN lag < 3600 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS records, max(lag) AS max_lag_seconds
FROM rec GROUP BY ALL"""

_WEATHER_DEDUP_BASE = f"""
WITH rec AS (
  SELECT "timestamp" AS broker_ts, "partition", "offset", {_text('value')} AS doc FROM weather_feed
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1),
typed AS (
  SELECT broker_ts, "partition", "offset",
         {_field('doc', '$.id', 'int')} AS station_id, {_field('doc', '$.dt', 'bigint')} AS dt,
         {_field('doc', '$.name', 'string')} AS city_name, {_field('doc', '$.main.temp', 'double')} AS temperature,
         {_field('doc', '$.main.feels_like', 'double')} AS feels_like_temperature, {_field('doc', '$.main.pressure', 'int')} AS pressure,
         {_field('doc', '$.main.humidity', 'int')} AS humidity, {_field('doc', '$.visibility', 'int')} AS visibility,
         {_field('doc', '$.wind.speed', 'double')} AS wind_speed, {_field('doc', '$.wind.deg', 'int')} AS wind_direction,
         {_field('doc', '$.clouds.all', 'int')} AS cloud_coverage, {_field('doc', '$.weather[0].main', 'string')} AS weather_main
  FROM rec WHERE json_type(doc) = 'OBJECT'),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, dt ORDER BY broker_ts, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY station_id, dt) AS copies
  FROM typed WHERE station_id IS NOT NULL AND dt IS NOT NULL)"""

WEATHER_OBSERVATION_DEDUP = _WEATHER_DEDUP_BASE + """
SELECT station_id, to_timestamp(dt) AS observed_at, city_name, temperature, feels_like_temperature, pressure, humidity,
       visibility, wind_speed, wind_direction, cloud_coverage, weather_main, broker_ts AS first_seen, copies
FROM kept WHERE rn = 1"""

WEATHER_HOURLY_STATION = _WEATHER_DEDUP_BASE + """
SELECT station_id, to_timestamp(dt - (dt % 3600)) AS hour, count(*) AS observations, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(wind_speed) AS mean_wind_speed
FROM kept WHERE rn = 1 GROUP BY ALL"""

def _epoch_text(seconds: str) -> str:
    """Epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss`` text; NULL stays NULL."""
    return f"strftime(make_timestamp(CAST({seconds} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


TRIP_STOP_TIMES = f"""
WITH rec AS (SELECT {_text('value')} AS doc FROM trip_update_feed),
el AS (
  SELECT doc, unnest(json_extract(doc, '$.stop_time_updates[*]')) AS e
  FROM rec WHERE json_type(doc, '$.stop_time_updates') = 'ARRAY')
SELECT coalesce({_field('doc', '$.trip_id', 'string')}, 'N/A') AS "Trip ID",
       coalesce({_field('doc', '$.route_id', 'string')}, 'N/A') AS "Route ID",
       coalesce({_field('doc', '$.start_time', 'string')}, 'N/A') AS "Start Time",
       coalesce({_field('doc', '$.start_date', 'string')}, 'N/A') AS "Start Date",
       coalesce({_field('e', '$.stop_id', 'string')}, 'N/A') AS "Stop ID",
       coalesce({_epoch_text(_field('e', '$.arrival_time', 'bigint'))}, 'N/A') AS "Arrival Time",
       coalesce({_epoch_text(_field('e', '$.departure_time', 'bigint'))}, 'N/A') AS "Departure Time"
FROM el"""

SERVICE_ALERTS = f"""
WITH rec AS (SELECT {_text('value')} AS doc FROM alert_feed),
per AS (
  SELECT doc, unnest(json_extract(doc, '$.active_period[*]')) AS p
  FROM rec WHERE json_type(doc, '$.active_period') = 'ARRAY' AND json_type(doc, '$.informed_entity') = 'ARRAY'),
pairs AS (SELECT doc, p, unnest(json_extract(doc, '$.informed_entity[*]')) AS e FROM per)
SELECT {_epoch_text(_field('p', '$.start', 'bigint'))} AS active_start,
       {_epoch_text(_field('p', '$.end', 'bigint'))} AS active_end,
       coalesce({_field('e', '$.agency_id', 'string')}, 'N/A') AS agency_id,
       coalesce({_field('e', '$.route_id', 'string')}, 'N/A') AS route_id,
       coalesce({_field('e', '$.stop_id', 'string')}, 'N/A') AS stop_id,
       coalesce({_field('doc', '$.header_text', 'string')}, 'No Header') AS header_text,
       coalesce({_field('doc', '$.description_text', 'string')}, 'No Description') AS description_text
FROM pairs"""

STATION_LATEST_WEATHER = _WEATHER_DEDUP_BASE + """
SELECT station_id, to_timestamp(dt) AS observed_at, city_name, temperature, weather_main, wind_speed, broker_ts AS updated_at
FROM kept WHERE rn = 1
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dt DESC) = 1"""

WEATHER_DAILY_SUMMARY = _WEATHER_DEDUP_BASE + """,
obs AS (SELECT *, CAST(to_timestamp(dt - (dt % 86400)) AT TIME ZONE 'UTC' AS DATE) AS day FROM kept WHERE rn = 1),
modes AS (
  SELECT station_id, day, weather_main FROM (SELECT station_id, day, weather_main, count(*) AS n FROM obs
                                             WHERE weather_main IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY n DESC, weather_main) = 1),
base AS (
  SELECT station_id, day, arg_max(city_name, dt) AS city_name, count(*) AS observations, min(temperature) AS min_temperature,
         max(temperature) AS max_temperature, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity
  FROM obs GROUP BY station_id, day)
SELECT b.*, m.weather_main AS main_condition FROM base b LEFT JOIN modes m USING (station_id, day)"""

WEATHER_CONDITIONS_UNNESTED = _WEATHER_DEDUP_BASE + """,
docs AS (
  SELECT r.doc, k.station_id, k.dt FROM kept k JOIN rec r USING ("partition", "offset") WHERE k.rn = 1
    AND json_type(r.doc, '$.weather') = 'ARRAY'),
el AS (SELECT station_id, dt, unnest(json_extract(doc, '$.weather[*]')) AS c,
              generate_subscripts(json_extract(doc, '$.weather[*]'), 1) AS i FROM docs)
SELECT station_id, to_timestamp(dt) AS observed_at, CAST(i - 1 AS INTEGER) AS position,
       """ + f"""{_field('c', '$.id', 'int')} AS condition_id, {_field('c', '$.main', 'string')} AS main,
       {_field('c', '$.description', 'string')} AS description, {_field('c', '$.icon', 'string')} AS icon
FROM el"""

_TRIP_ELEMENTS = f"""
WITH rec AS (SELECT "timestamp" AS broker_ts, "partition", "offset", {_text('value')} AS doc FROM trip_update_feed),
el AS (
  SELECT broker_ts, "partition", "offset", doc,
         unnest(json_extract(doc, '$.stop_time_updates[*]')) AS e,
         generate_subscripts(json_extract(doc, '$.stop_time_updates[*]'), 1) AS i
  FROM rec WHERE json_type(doc, '$.stop_time_updates') = 'ARRAY'),
typed AS (
  SELECT broker_ts, "partition", "offset", i,
         {_field('doc', '$.trip_id', 'string')} AS trip_id, {_field('doc', '$.route_id', 'string')} AS route_id,
         {_field('doc', '$.start_date', 'string')} AS start_date, {_field('e', '$.stop_id', 'string')} AS stop_id,
         {_field('e', '$.arrival_time', 'bigint')} AS arrival_time, {_field('e', '$.departure_time', 'bigint')} AS departure_time
  FROM el),
latest AS (
  SELECT trip_id, stop_id, NULLIF(route_id, '') AS route_id, NULLIF(start_date, '') AS start_date,
         NULLIF(arrival_time, 0) AS arrival_time, NULLIF(departure_time, 0) AS departure_time, broker_ts AS updated_at
  FROM typed WHERE trip_id <> '' AND stop_id <> ''
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC, i DESC) = 1)"""

TRIP_LATEST_PREDICTIONS = _TRIP_ELEMENTS + "\nSELECT * FROM latest"

STOP_ARRIVALS_HOURLY = _TRIP_ELEMENTS + """
SELECT stop_id, to_timestamp(arrival_time - (arrival_time % 3600)) AS hour, count(*) AS arrivals, count(DISTINCT route_id) AS routes
FROM latest WHERE arrival_time IS NOT NULL GROUP BY ALL"""

CANCELLED_TRIPS = f"""
WITH rec AS (SELECT "timestamp" AS broker_ts, "partition", "offset", {_text('value')} AS doc FROM trip_update_feed),
trips AS (
  SELECT broker_ts, "partition", "offset", {_field('doc', '$.trip_id', 'string')} AS trip_id,
         {_field('doc', '$.route_id', 'string')} AS route_id, {_field('doc', '$.start_date', 'string')} AS start_date,
         {_field('doc', '$.start_time', 'string')} AS start_time, json_array_length(doc, '$.stop_time_updates') AS n
  FROM rec WHERE json_type(doc, '$.stop_time_updates') = 'ARRAY'),
named AS (SELECT *, count(DISTINCT ("partition", "offset")) OVER (PARTITION BY trip_id) AS updates FROM trips WHERE trip_id <> '')
SELECT trip_id, route_id, start_date, start_time, broker_ts AS seen_at, updates
FROM named
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY broker_ts DESC, "partition" DESC, "offset" DESC) = 1 AND n = 0"""

ORACLE_SQL: dict[str, str] = {
    "station_latest_weather": STATION_LATEST_WEATHER,
    "weather_daily_summary": WEATHER_DAILY_SUMMARY,
    "weather_conditions_unnested": WEATHER_CONDITIONS_UNNESTED,
    "trip_latest_predictions": TRIP_LATEST_PREDICTIONS,
    "stop_arrivals_hourly": STOP_ARRIVALS_HOURLY,
    "cancelled_trips": CANCELLED_TRIPS,
    "trip_stop_times": TRIP_STOP_TIMES,
    "service_alerts": SERVICE_ALERTS,
    "vehicle_positions": VEHICLE_POSITIONS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "landed_record_dedup": LANDED_RECORD_DEDUP,
    "vehicle_position_dedup": VEHICLE_POSITION_DEDUP,
    "vehicle_latest_state": VEHICLE_LATEST_STATE,
    "fleet_summary": FLEET_SUMMARY,
    "route_performance": ROUTE_PERFORMANCE,
    "occupancy_by_route_hour": OCCUPANCY_BY_ROUTE_HOUR,
    "position_heatmap": POSITION_HEATMAP,
    "top_talker_vehicles": TOP_TALKER_VEHICLES,
    "message_lateness": MESSAGE_LATENESS,
    "weather_observation_dedup": WEATHER_OBSERVATION_DEDUP,
    "weather_hourly_station": WEATHER_HOURLY_STATION,
}
