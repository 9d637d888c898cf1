WITH known AS (
    SELECT id, fetch_id, arg_min(fetched_at, hot_rank) AS fetched_at, arg_min(score, hot_rank) AS score
    FROM submissions WHERE score IS NOT NULL GROUP BY id, fetch_id
), grown AS (
    SELECT *, score::BIGINT - lag(score) OVER listings AS gained,
           (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER listings)) / 3.6e9 AS hours
    FROM known WINDOW listings AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
SELECT id, fetch_id, fetched_at, score, gained, CASE WHEN hours > 0 THEN gained / hours END AS points_per_hour FROM grown
