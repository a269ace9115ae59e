"""Writing labelled results: one folder per status value."""

from tidemark.sinks.routing import route_stream, write_by_status

__all__ = ["write_by_status", "route_stream"]
