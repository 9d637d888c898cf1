WITH latest AS (
  SELECT id, fetched_at, fetch_id, score, num_comments FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, hot_rank ASC) AS r
    FROM submissions
  ) WHERE r = 1
)
SELECT s.id, s.upvotes AS stored_upvotes, l.score AS listed_score, s.num_comments AS stored_comments,
       l.num_comments AS listed_comments, l.fetch_id, l.fetched_at AS listed_at
FROM stored_posts s JOIN latest l ON l.id = s.id
WHERE (l.score IS NOT NULL AND s.upvotes IS DISTINCT FROM l.score)
   OR (l.num_comments IS NOT NULL AND s.num_comments IS DISTINCT FROM l.num_comments)
