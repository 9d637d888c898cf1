SELECT fetch_id, hot_rank, id, coalesce(author, 'None') AS author FROM submissions
