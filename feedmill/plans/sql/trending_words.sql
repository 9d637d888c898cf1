WITH titles AS (
    SELECT id, date_trunc('week', created_utc)::DATE AS week, list_distinct(regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+')) AS words
    FROM stored_posts WHERE created_utc IS NOT NULL
), weeks AS (
    SELECT week, count(*) AS total FROM titles GROUP BY week
), counts AS (
    SELECT week, word, count(*) AS posts FROM (SELECT week, unnest(words) AS word FROM titles) GROUP BY ALL
), rises AS (
    SELECT c.week, c.word, c.posts, w.total, coalesce(b.posts, 0) AS before, p.total AS total_before,
           c.posts::HUGEINT * p.total - coalesce(b.posts, 0)::HUGEINT * w.total AS rise
    FROM counts c JOIN weeks w ON w.week = c.week JOIN weeks p ON p.week = c.week - 7
    LEFT JOIN counts b ON b.week = c.week - 7 AND b.word = c.word
), placed AS (
    SELECT *, rank() OVER (PARTITION BY week ORDER BY rise DESC) AS place FROM rises WHERE rise > 0
)
SELECT week, word, place, posts, posts / total AS share, before / total_before AS share_before FROM placed WHERE place <= 20
