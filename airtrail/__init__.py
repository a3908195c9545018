"""airtrail: aircraft-position and weather analytics on Spark.

Raw JSON poll snapshots are staged into typed pings and readings, grouped into
airport-zone visits, matched to the nearest weather reading and to an airline,
and summarised into hourly traffic, cargo share and feed-quality reports.
Every step is a DataFrame -> DataFrame function, so the same transforms serve
batch jobs, incremental loads and Structured Streaming queries.
"""

__version__ = "0.1.0"
