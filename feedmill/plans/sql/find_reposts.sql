WITH given AS (
    SELECT id, created_utc, regexp_replace(regexp_extract(source_url, '^(?i:https?)://([^#]*)', 1), '[^\pL\p{Nd}]+\z', '') AS link
    FROM stored_posts WHERE source_url IS DISTINCT FROM url AND regexp_matches(source_url, '^(?i:https?)://')
), links AS (
    SELECT id, created_utc, lower(regexp_extract(link, '^[^/?]*')) || substr(link, length(regexp_extract(link, '^[^/?]*')) + 1) AS link
    FROM given WHERE link <> ''
), placed AS (
    SELECT id, link, first_value(id) OVER posts AS first_id, row_number() OVER posts AS place
    FROM links WINDOW posts AS (PARTITION BY link ORDER BY created_utc NULLS FIRST, id)
)
SELECT * FROM placed WHERE place > 1
