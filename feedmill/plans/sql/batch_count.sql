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
cur AS (
  SELECT f.subreddit AS feed, coalesce(max(c.last_processed), 0.0) AS cursor
  FROM feeds f LEFT JOIN cursors c ON lower(c.subreddit) = lower(f.subreddit)
  GROUP BY f.subreddit
),
latest AS (
  SELECT feed, fetch_id FROM (
    SELECT feed, fetch_id, row_number() OVER (PARTITION BY feed ORDER BY fetched_at DESC, fetch_id DESC) AS r
    FROM (SELECT DISTINCT feed, fetch_id, fetched_at FROM entries)
  ) WHERE r = 1
),
listing AS (
  SELECT t.*, c.cursor FROM top t JOIN latest l ON t.fetch_id = l.fetch_id JOIN cur c ON c.feed = t.feed
),
fresh AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, id ORDER BY hot_rank) AS r1
    FROM listing WHERE created_utc > cursor
  ) WHERE r1 = 1
),
records AS (
  SELECT feed, id, title AS text, coalesce(author, 'None') AS author, subreddit, score AS upvotes,
         0 AS downvotes, num_comments, created_utc,
         'https://www.feeds.example' || permalink AS url,
         coalesce(nullif(regexp_extract(selftext, 'https?://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 0), ''), url) AS source_url
  FROM fresh
)
SELECT e.feed AS subreddit, count(r.id) AS posts
FROM enabled e LEFT JOIN records r ON r.feed = e.feed
GROUP BY e.feed
