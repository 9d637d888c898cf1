WITH enabled AS (
  SELECT subreddit AS feed, lower(subreddit) AS k, coalesce(fetch_limit, 1000) AS n
  FROM feeds WHERE enabled
),
entries AS (
  SELECT DISTINCT s.*, e.feed, e.n
  FROM submissions s JOIN enabled e ON lower(s.subreddit) = e.k
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY hot_rank, id) AS pos FROM entries
  ) WHERE pos <= n
)
SELECT fetch_id, subreddit, hot_rank, id FROM top
