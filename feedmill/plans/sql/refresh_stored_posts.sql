WITH scores AS (
    SELECT DISTINCT ON (id) id, score FROM submissions WHERE score IS NOT NULL ORDER BY id, fetched_at DESC, fetch_id DESC, hot_rank
), comments AS (
    SELECT DISTINCT ON (id) id, num_comments FROM submissions WHERE num_comments IS NOT NULL ORDER BY id, fetched_at DESC, fetch_id DESC, hot_rank
)
SELECT p.id, text, author, subreddit, coalesce(s.score, p.upvotes) AS upvotes, downvotes,
       coalesce(c.num_comments, p.num_comments) AS num_comments, created_utc, url, source_url
FROM stored_posts p LEFT JOIN scores s ON s.id = p.id LEFT JOIN comments c ON c.id = p.id
