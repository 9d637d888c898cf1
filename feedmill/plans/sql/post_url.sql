SELECT fetch_id, hot_rank, id, 'https://www.feeds.example' || permalink AS url FROM submissions
