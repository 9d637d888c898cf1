WITH hosts AS (
    SELECT regexp_replace(regexp_extract(source_url, '^(?i:https?)://([^/?#]*)', 1), '(?s)^.*@', '') AS host, upvotes
    FROM stored_posts WHERE source_url IS DISTINCT FROM url AND regexp_matches(source_url, '^(?i:https?)://')
), sites AS (
    SELECT lower(regexp_replace(regexp_replace(host, '[^\pL\p{Nd}]+\z', ''), ':\p{Nd}+\z', '')) AS site, upvotes FROM hosts
), counted AS (
    SELECT site, count(*) AS posts, coalesce(sum(upvotes), 0)::BIGINT AS upvotes FROM sites WHERE site <> '' GROUP BY site
)
SELECT site, posts, upvotes, rank() OVER (ORDER BY posts DESC, upvotes DESC) AS place FROM counted
