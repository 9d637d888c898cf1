SELECT s.* FROM submissions s
WHERE lower(s.subreddit) IN (SELECT lower(subreddit) FROM feeds WHERE enabled)
