"""Default settings of an ingestion deployment.

Each is only a default: every function that uses one takes it as a
parameter.
"""

# Topic that carries the post records.
TOPIC = "feed_posts"

# Prefix put before a permalink to make the absolute post URL.
BASE_URL = "https://www.feeds.example"

# Text stored as the author of a post whose account was deleted.
AUTHOR_PLACEHOLDER = "None"

# Listing entries taken per feed and run when the feed sets no fetch_limit.
DEFAULT_FETCH_LIMIT = 1000

# Cursor of a feed that has never committed one.
INITIAL_CURSOR = 0.0

# Largest number of rows this library broadcasts to every executor.  Beyond
# it, joins fall back to a shuffle.
MAX_BROADCAST_ROWS = 2_000_000
