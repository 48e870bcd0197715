-- Posts due for a reaction refresh at 2024-07-01 00:00:00 (SQL three-valued logic, no defaults).
SELECT id, post_url, scrape_count, last_scraped_at, total_reactions
FROM posts
WHERE scrape_count < 5
  AND (last_scraped_at IS NULL OR last_scraped_at < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 2 DAY)
  AND NOT (total_reactions = 0 AND scrape_count >= 2)
