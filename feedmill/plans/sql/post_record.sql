SELECT fetch_id, hot_rank, id, title AS text, coalesce(author, 'None') AS author, subreddit,
       score AS upvotes, 0 AS downvotes, num_comments, created_utc,
       'https://www.feeds.example' || permalink AS url,
       coalesce(nullif(regexp_extract(selftext, 'https?://[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 0), ''), url) AS source_url
FROM submissions
