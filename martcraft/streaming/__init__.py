"""Structured Streaming jobs over the order feed."""

from martcraft.streaming.mart_stream import (
    STREAM_OUTPUTS,
    publish,
    report_table,
    run_mart_stream,
    start_mart_stream,
    stream_merger,
)
from martcraft.streaming.state_streams import (
    QUALITY_TABLE,
    RANKING_TABLE,
    await_query,
    run_to_end,
    start_quality_stream,
    start_region_ranking_stream,
)

__all__ = [
    "QUALITY_TABLE", "RANKING_TABLE", "STREAM_OUTPUTS", "await_query", "publish", "report_table", "run_mart_stream", "run_to_end",
    "start_mart_stream", "start_quality_stream", "start_region_ranking_stream", "stream_merger",
]
