-- Each post's refresh status at 2024-07-01 and when it next becomes due.
WITH s AS (
  SELECT id, post_url, last_scraped_at,
    CASE
      WHEN coalesce(scrape_count < 5
             AND (last_scraped_at IS NULL OR last_scraped_at < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 2 DAY)
             AND NOT (total_reactions = 0 AND scrape_count >= 2), FALSE) THEN 'due'
      WHEN scrape_count IS NULL OR scrape_count >= 5
           OR (scrape_count >= 2 AND (total_reactions IS NULL OR total_reactions = 0)) THEN 'done'
      ELSE 'cooling' END AS status
  FROM posts
)
SELECT id, post_url, status,
       CASE WHEN status <> 'done' AND last_scraped_at IS NOT NULL THEN last_scraped_at + INTERVAL 2 DAY END AS due_from
FROM s
