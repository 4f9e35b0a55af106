"""Readers for feeds, topics, archives and stored tables."""

from hazardlake.sources.archive import read_archive_files, scan_archive, scan_fire_archive, scan_quake_archive
from hazardlake.sources.feeds import read_fire_feed, read_quake_feed
from hazardlake.sources.tables import read_table
from hazardlake.sources.topics import decode_fires, decode_quakes, read_topic, stream_topic

__all__ = ["read_archive_files", "scan_archive", "read_fire_feed", "read_quake_feed", "scan_fire_archive", "scan_quake_archive", "read_table", "decode_fires",
           "decode_quakes", "read_topic", "stream_topic"]
