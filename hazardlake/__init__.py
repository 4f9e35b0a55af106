"""hazardlake: earthquake and wildfire feed analytics on Spark.

The package turns raw hazard feeds (GeoJSON quake polls, fire detection CSV
rows, broker topic records and stream archive files) into typed, deduplicated
tables, alert streams and dashboard views. Every transformation is a plain
DataFrame function, so the same code runs on batch tables and on streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
