-- Per post: people whose earliest dated engagement it was, and people who had engaged elsewhere before.
WITH seen AS (
    SELECT lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, e.post_url, s.ran_at, e.id
    FROM engagers e JOIN scrapes s ON s.id = e.scrape_id
    WHERE contains(e.linkedin_url, '/in/') AND e.post_url IS NOT NULL AND s.ran_at IS NOT NULL
), ranked AS (
    SELECT url_key, post_url, row_number() OVER (PARTITION BY url_key ORDER BY ran_at, id) = 1 AS first FROM seen
), people AS (
    SELECT post_url, url_key, bool_or(first) AS new FROM ranked GROUP BY ALL
), crm AS (
    SELECT DISTINCT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key FROM contacts WHERE hs_linkedin_url IS NOT NULL
)
SELECT p.id, p.post_url, count(*) FILTER (new) AS new_people, count(*) FILTER (NOT new) AS returning_people,
       count(*) FILTER (new AND url_key IN (SELECT url_key FROM crm)) AS new_in_crm
FROM posts p JOIN people USING (post_url)
GROUP BY p.id, p.post_url
