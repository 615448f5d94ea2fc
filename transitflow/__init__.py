"""transitflow: Spark jobs for real-time public-transport and weather feeds.

The library turns landed message topics (vehicle positions, GTFS-Realtime trip
updates and service alerts, weather observations) and raw captures (MQTT
messages, HTTP fetches) into typed tables, and builds analyses on top of them:
deduplication, state tables, sessions, journeys, stop networks, alerts and
weather context.

Every transform is a ``DataFrame -> DataFrame`` function that works the same on
batch tables and Structured Streaming sources. Jobs that read tables take the
folder that holds them as an argument.
"""

__version__ = "0.1.0"
