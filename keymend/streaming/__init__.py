"""Streaming queries that keep output tables up to date. Each can be restarted without losing or duplicating rows."""
