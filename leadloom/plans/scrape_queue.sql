-- The first five due posts: never scraped first, then newest id.
SELECT CAST(row_number() OVER (ORDER BY last_scraped_at IS NOT NULL, id DESC) AS INTEGER) AS queue_rank,
       id, post_url, last_scraped_at, scrape_count, total_reactions
FROM posts
WHERE scrape_count < 5
  AND (last_scraped_at IS NULL OR last_scraped_at < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 2 DAY)
  AND NOT (total_reactions = 0 AND scrape_count >= 2)
ORDER BY last_scraped_at IS NOT NULL, id DESC
LIMIT 5
