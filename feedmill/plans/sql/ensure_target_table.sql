SELECT * FROM stored_posts
