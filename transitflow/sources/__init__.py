"""Readers of landed topic tables and capture logs, live topic options, and the GTFS-Realtime decoder."""
