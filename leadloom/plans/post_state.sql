-- Per post: counter, reported total and number of engager rows on the same URL.
SELECT p.id, p.post_url, p.scrape_count, p.total_reactions,
       (SELECT count(*) FROM engagers e WHERE e.post_url = p.post_url) AS engagers
FROM posts p
