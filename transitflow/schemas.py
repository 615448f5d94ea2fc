"""Topic names, table names and output column layouts shared by the jobs."""

from __future__ import annotations

# Message topics the producers publish to.
VEHICLE_TOPIC = "mqtt-data"
WEATHER_TOPIC = "weather-data"
TRIP_TOPIC = "trip-updates"
ALERT_TOPIC = "service-alerts"

# Landed topic tables (one per topic) and capture tables, by file stem.
LANDED_TABLES = {
    VEHICLE_TOPIC: "vehicle_feed",
    WEATHER_TOPIC: "weather_feed",
    TRIP_TOPIC: "trip_update_feed",
    ALERT_TOPIC: "alert_feed",
}
MQTT_CAPTURES = "mqtt_captures"
GTFS_SNAPSHOTS = "gtfs_snapshots"
WEATHER_RESPONSES = "weather_responses"

# MQTT subscription of the vehicle bridge: ongoing vehicle positions, all levels below.
VEHICLE_TOPIC_PREFIX = "/hfp/v2/journey/ongoing/vp"

# Vehicle position message: wire field inside VP -> output column, with type, in output order.
VEHICLE_FIELDS = [
    ("desi", "destination", "string"),
    ("dir", "direction", "string"),
    ("oper", "operator", "int"),
    ("veh", "vehicle_id", "int"),
    ("tst", "timestamp", "string"),
    ("tsi", "timestamp_int", "bigint"),
    ("spd", "speed", "double"),
    ("hdg", "heading", "int"),
    ("lat", "latitude", "double"),
    ("long", "longitude", "double"),
    ("acc", "acceleration", "double"),
    ("dl", "delay", "int"),
    ("odo", "odometer", "double"),
    ("drst", "drst_status", "int"),
    ("oday", "operating_day", "string"),
    ("jrn", "journey_number", "int"),
    ("line", "line_number", "int"),
    ("start", "start_time", "string"),
    ("loc", "location_source", "string"),
    ("route", "route_id", "string"),
    ("occu", "occupancy", "int"),
]
VEHICLE_COLUMNS = [name for _, name, _ in VEHICLE_FIELDS]
# Read only where a job asks for it: the stop that the vehicle serves.
VEHICLE_STOP = ("stop", "stop_id", "bigint")

# Weather document: JSON path -> output column, with type, in output order.
# The two condition columns read the first element of the weather array.
WEATHER_FIELDS = [
    ("$.coord.lon", "longitude", "double"),
    ("$.coord.lat", "latitude", "double"),
    ("$.weather[0].main", "weather_main", "string"),
    ("$.weather[0].description", "weather_description", "string"),
    ("$.main.temp", "temperature", "double"),
    ("$.main.feels_like", "feels_like_temperature", "double"),
    ("$.main.pressure", "pressure", "int"),
    ("$.main.humidity", "humidity", "int"),
    ("$.visibility", "visibility", "int"),
    ("$.wind.speed", "wind_speed", "double"),
    ("$.wind.deg", "wind_direction", "int"),
    ("$.clouds.all", "cloud_coverage", "int"),
    ("$.dt", "timestamp", "bigint"),
    ("$.sys.country", "country", "string"),
    ("$.name", "city_name", "string"),
]
WEATHER_COLUMNS = [name for _, name, _ in WEATHER_FIELDS]

# Trip stop times: the seven text columns, NULL shown as N/A.
TRIP_STOP_COLUMNS = ["Trip ID", "Route ID", "Start Time", "Start Date", "Stop ID", "Arrival Time", "Departure Time"]

# Service alert rows and the labels that replace NULL texts.
ALERT_COLUMNS = ["active_start", "active_end", "agency_id", "route_id", "stop_id", "header_text", "description_text"]
MISSING = "N/A"
NO_HEADER = "No Header"
NO_DESCRIPTION = "No Description"

# Timestamp layout of formatted epoch seconds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Combined feed: weather columns, then the vehicle columns weather lacks.
COMBINED_COLUMNS = WEATHER_COLUMNS + [c for c in VEHICLE_COLUMNS if c not in WEATHER_COLUMNS]
