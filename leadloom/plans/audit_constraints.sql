-- Primary-key, unique-key and foreign-key violations of posts, scrapes and engagers.
SELECT 'posts' AS table_name, 'pk_id' AS rule, coalesce(CAST(id AS VARCHAR), 'NULL') AS key_text, count(*) AS rows
FROM posts GROUP BY id HAVING id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'posts', 'unique_post_url', post_url, count(*) FROM posts WHERE post_url IS NOT NULL GROUP BY post_url HAVING count(*) >= 2
UNION ALL
SELECT 'scrapes', 'pk_id', coalesce(CAST(id AS VARCHAR), 'NULL'), count(*) FROM scrapes GROUP BY id HAVING id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'scrapes', 'fk_post_url', post_url, count(*) FROM scrapes s
WHERE post_url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_url = s.post_url) GROUP BY post_url
UNION ALL
SELECT 'engagers', 'pk_id', coalesce(CAST(id AS VARCHAR), 'NULL'), count(*) FROM engagers GROUP BY id HAVING id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'engagers', 'unique_url_post', linkedin_url || chr(9) || post_url, count(*) FROM engagers
WHERE linkedin_url IS NOT NULL AND post_url IS NOT NULL GROUP BY linkedin_url, post_url HAVING count(*) >= 2
UNION ALL
SELECT 'engagers', 'fk_scrape_id', CAST(scrape_id AS VARCHAR), count(*) FROM engagers e
WHERE scrape_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scrapes s WHERE s.id = e.scrape_id) GROUP BY scrape_id
