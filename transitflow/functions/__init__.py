"""Column-level functions: JSON reads, time, text and geography helpers."""
