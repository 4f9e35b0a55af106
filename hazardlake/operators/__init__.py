"""DataFrame operators: feeds, topics, geocoding, snapshots and dashboard views."""
