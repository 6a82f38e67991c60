"""Sources: the trade tables, the decoded message feed and the message stream."""

from tradelake.sources.messages import decode_messages, feed_fields, infer_feed_schema
from tradelake.sources.tables import TradeTables

__all__ = ["TradeTables", "decode_messages", "feed_fields", "infer_feed_schema"]
