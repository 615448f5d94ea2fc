"""Reusable DataFrame operators: unnesting, skew-safe ordered operations, as-of matching, exact and bounded statistics."""
