"""Stream and batch-merge queries, each returning its final published result."""

from __future__ import annotations

from tessera.plans.corpus import WORD_COUNT_SQL
from tessera.plans.patents import CITATION_COUNT_SQL
from tessera.plans.series import CLEAN_READINGS_CTE, HOURLY_WEB_TRAFFIC_SQL
from tessera.streaming.jobs import (citations_dedup_stream, hourly_web_traffic_stream,
                                    readings_hourly_stream, word_count_stream)

WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL
HOURLY_WEB_TRAFFIC_STREAM_SQL = HOURLY_WEB_TRAFFIC_SQL
CITATIONS_DEDUP_STREAM_SQL = "SELECT DISTINCT citing, cited FROM citations"
READINGS_HOURLY_STREAM_SQL = ("WITH" + CLEAN_READINGS_CTE.replace(
    "SELECT DISTINCT sensor_id, seq, value", "SELECT DISTINCT sensor_id, seq, ts, value") + """
SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, ts)::TIMESTAMP AS window_start,
       count(*)::BIGINT AS n, avg(value)::DOUBLE AS avg_value FROM r GROUP BY 1, 2
""")
CITATION_COUNT_UPSERT_SQL = CITATION_COUNT_SQL

__all__ = ["word_count_stream", "hourly_web_traffic_stream", "readings_hourly_stream",
           "citations_dedup_stream"]
