WITH fetched AS (
    SELECT lower(subreddit) AS feed, epoch_us(fetched_at) // 86400000000 AS day, max(fetched_at) AS latest FROM submissions GROUP BY ALL
), due AS (
    SELECT subreddit, lower(subreddit) AS feed,
           unnest(range(greatest((SELECT min(day) FROM fetched), epoch_us(added_at) // 86400000000), (SELECT max(day) FROM fetched) + 1)) AS day
    FROM feeds WHERE enabled
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY subreddit ORDER BY day) AS stretch
    FROM due WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.feed = due.feed AND f.day = due.day)
), stretches AS (
    SELECT subreddit, feed, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM missing GROUP BY subreddit, feed, stretch
)
SELECT subreddit, DATE '1970-01-01' + first_day::INT AS first_day, DATE '1970-01-01' + last_day::INT AS last_day, days,
       (SELECT max(latest) FROM fetched f WHERE f.feed = s.feed AND f.day < s.first_day) AS last_fetch
FROM stretches s
