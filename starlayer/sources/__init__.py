"""Where data comes from and goes to: declared schemas, raw feed readers and
the versioned warehouse store that publishes complete runs only."""

from starlayer.sources.feeds import FEED_NAMES, read_feed, read_feeds
from starlayer.sources.schemas import BRONZE_SCHEMAS
from starlayer.sources.warehouse import Warehouse

__all__ = ["BRONZE_SCHEMAS", "FEED_NAMES", "Warehouse", "read_feed", "read_feeds"]
