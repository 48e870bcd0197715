-- Summary over posts left-joined to engager rows (a post weighs once per engager row).
SELECT count(DISTINCT p.post_url) AS total_posts,
       avg(p.scrape_count)::DOUBLE AS avg_scrape_count,
       CAST(sum(p.total_reactions) AS BIGINT) AS total_reactions,
       count(DISTINCT e.linkedin_url) AS total_engagers
FROM posts p LEFT JOIN engagers e ON e.post_url = p.post_url
