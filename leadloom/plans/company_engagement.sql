-- Companies of the people who engaged, by the contact with the smallest vid for each profile.
WITH employers AS (
    SELECT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, lower(regexp_replace(company, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS company
    FROM contacts WHERE hs_linkedin_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url_key ORDER BY vid) = 1
)
SELECT c.company, count(DISTINCT c.url_key) AS people, count(DISTINCT e.post_url) AS posts, count(*) AS reactions,
       max(s.ran_at) AS last_engaged_at
FROM engagers e JOIN employers c ON c.url_key = lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
LEFT JOIN scrapes s ON s.id = e.scrape_id
WHERE contains(e.linkedin_url, '/in/') AND c.company <> ''
GROUP BY c.company
