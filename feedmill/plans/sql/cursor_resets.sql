SELECT subreddit, committed_at, last_processed, cursor_before FROM (
  SELECT *, max(last_processed) OVER (PARTITION BY lower(subreddit) ORDER BY committed_at, last_processed
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_before
  FROM cursors WHERE last_processed IS NOT NULL
) WHERE last_processed < cursor_before
