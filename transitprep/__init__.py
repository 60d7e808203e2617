"""Spark jobs that prepare public-transit data for ridership studies.

The library decides which published GTFS schedule version is in force on each
day, catalogues and names schedule archives found on listing pages, turns
stored weather-service responses into typed local-time series, and cleans
automatic passenger counts (APC) before labelling them with the schedule
version that applied.  Every job is a DataFrame function keyed by agency or
station, so one run covers any number of them.
"""

__version__ = "0.1.0"
