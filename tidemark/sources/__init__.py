"""Readers for the shop's feeds and parsers for their text-line forms."""

from tidemark.sources.tables import (
    FEED_SCHEMAS,
    access_lines,
    ad_clicks,
    behavior_events,
    logins,
    market_events,
    order_events,
    read_feed,
    receipts,
)
from tidemark.sources.ingest import (
    parse_access_log,
    parse_ad_clicks,
    parse_logins,
    parse_orders,
    parse_receipts,
    parse_user_behavior,
    rejected_lines,
)

__all__ = [
    "FEED_SCHEMAS", "read_feed", "behavior_events", "access_lines", "ad_clicks",
    "market_events", "logins", "order_events", "receipts",
    "parse_user_behavior", "parse_ad_clicks", "parse_logins", "parse_orders",
    "parse_receipts", "parse_access_log", "rejected_lines",
]
