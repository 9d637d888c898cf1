SELECT f.subreddit, coalesce(max(c.last_processed), 0.0) AS last_processed
FROM feeds f LEFT JOIN cursors c ON lower(c.subreddit) = lower(f.subreddit)
GROUP BY f.subreddit
