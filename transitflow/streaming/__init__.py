"""Structured Streaming runners: append sinks, upserted state tables, event-time windows and stateful change feeds."""
