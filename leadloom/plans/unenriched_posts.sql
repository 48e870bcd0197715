-- Posts whose enriched flag is FALSE.
SELECT id, post_url, post_name FROM posts WHERE enriched = FALSE
