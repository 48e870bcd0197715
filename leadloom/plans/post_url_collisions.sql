-- Posts whose URLs are equal before the first '?', with the group size.
WITH k AS (SELECT id, post_url, split_part(post_url, '?', 1) AS stripped_url FROM posts WHERE post_url IS NOT NULL)
SELECT id, post_url, stripped_url, count(*) OVER (PARTITION BY stripped_url) AS group_size
FROM k QUALIFY group_size >= 2
