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
),
per_fetch AS (
  SELECT feed, fetch_id, fetched_at, max(created_utc) AS fetch_max FROM top GROUP BY feed, fetch_id, fetched_at
),
carried AS (
  SELECT fetch_id,
         greatest(0.0, coalesce(max(fetch_max) OVER (PARTITION BY feed ORDER BY fetched_at, fetch_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS cursor_before
  FROM per_fetch
)
SELECT fetch_id, id, subreddit, created_utc, cursor_before FROM (
  SELECT t.*, c.cursor_before, row_number() OVER (PARTITION BY t.fetch_id, t.id ORDER BY t.hot_rank) AS r1
  FROM top t JOIN carried c ON c.fetch_id = t.fetch_id
  WHERE t.created_utc > c.cursor_before
) WHERE r1 = 1
