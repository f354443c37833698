"""Scans of the raw feeds and lookup, table sinks, and the batch log for incremental jobs."""

from cabflow.sources.feeds import (
    FHV,
    GREEN,
    YELLOW,
    ZONES,
    TripFeeds,
    feed_path,
    load_seed,
    load_zone_lookup,
    scan_declared,
    scan_fhv_trips,
    scan_green_trips,
    scan_yellow_trips,
)
from cabflow.sources.sinks import materialize_table, materialize_view, scan_model

__all__ = [
    "FHV",
    "GREEN",
    "YELLOW",
    "ZONES",
    "TripFeeds",
    "feed_path",
    "load_seed",
    "load_zone_lookup",
    "materialize_table",
    "materialize_view",
    "scan_declared",
    "scan_fhv_trips",
    "scan_green_trips",
    "scan_model",
    "scan_yellow_trips",
]
