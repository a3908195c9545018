"""DuckDB statements of what the streaming and refresh jobs leave in their sinks.

A stream over the whole table must end equal to the batch report, so these
reuse the batch statements.
"""

from airtrail.plans.expected_sql import (
    ATTACH_AIRLINE_SQL,
    BUILD_VISITS_SQL,
    HOURLY_TRAFFIC_SQL,
    STAGE_PINGS_SQL,
    STAGE_READINGS_SQL,
)

STREAM_PINGS_SQL = STAGE_PINGS_SQL
STREAM_READINGS_SQL = STAGE_READINGS_SQL
REFRESH_VISITS_SQL = BUILD_VISITS_SQL
REFRESH_VISIT_FACTS_SQL = ATTACH_AIRLINE_SQL
REFRESH_HOURLY_TRAFFIC_SQL = HOURLY_TRAFFIC_SQL
