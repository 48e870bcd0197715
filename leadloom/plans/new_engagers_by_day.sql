-- Engager rows per date of the scrape that recorded them.
SELECT CAST(s.ran_at AS DATE) AS day, count(*) AS engagers, count(DISTINCT e.post_url) AS posts,
       count(DISTINCT e.scrape_id) AS scrapes
FROM engagers e LEFT JOIN scrapes s ON e.scrape_id = s.id
GROUP BY 1
