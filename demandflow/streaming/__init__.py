"""Structured Streaming jobs."""

from demandflow.streaming.route_volume import read_panel, start_route_volume_stream, stream_weekly_route_volume

__all__ = ["read_panel", "start_route_volume_stream", "stream_weekly_route_volume"]
