"""Reference SQL (DuckDB dialect) that states what some jobs return.

The statements read tables registered under their own names and are used
to test the Spark jobs; they are kept beside the jobs in `sql/`.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    """A shared CTE file without its leading comment lines."""
    return "\n".join(l for l in _text(name).splitlines() if not l.startswith("--"))


def statement(name: str, **params) -> str:
    parts = {"features": _body("_quake_features"), "fire_rows": _body("_fire_rows"), **params}
    text = _text(name)
    for key, value in parts.items():
        text = text.replace("{" + key + "}", value)
    return text.replace("{{", "{").replace("}}", "}")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL giving the same rows."""
    return {
        "quake_feed_rejects": statement("quake_feature_rejects"),
        "quake_feed_landing": statement("quake_feature_landing"),
        "quake_feed_publish": statement("first_valid_quakes"),
        "quake_feed_restart": statement("first_valid_quakes"),
        "quake_catalog_merge": statement("quake_catalog"),
        "region_magnitude_summary": statement("region_magnitude_summary"),
        "fire_feed_rejects": statement("fire_time_rejects"),
        "fire_first_sightings": statement("fire_first_sightings"),
        "fire_feed_landing": statement("fire_feed_landing"),
        "quake_country_counts": statement("quake_country_counts"),
        "hazard_daily_counts": statement("hazard_daily_counts"),
        "fire_country_geocode": statement("nearest_place_brute_force"),
        "quake_topic_compaction": statement("quake_topic_compaction"),
        "quake_topic_dedup_stream": statement("first_record_per_key", topic="earthquakes"),
        "fire_topic_dedup_stream": statement("first_record_per_key", topic="wildfires"),
    }
