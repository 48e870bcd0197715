-- Contacts whose latest enrichment update is old and who engaged after it.
WITH updated AS (
    SELECT vid, max(sent_at) AS last_patched_at FROM contact_patches
    WHERE status_code = 200
      AND len(list_intersect(map_keys(properties), ['company', 'jobtitle', 'engager_audience', 'engager_bucketed_position'])) > 0
    GROUP BY vid HAVING max(sent_at) < TIMESTAMP '2024-04-01 00:00:00'
), engaged AS (
    SELECT lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, e.post_url, s.ran_at FROM engagers e JOIN scrapes s ON s.id = e.scrape_id
)
SELECT c.vid, c.hs_linkedin_url, u.last_patched_at, max(e.ran_at) AS last_engaged_at, count(DISTINCT e.post_url) AS posts_since
FROM contacts c JOIN updated u USING (vid)
JOIN engaged e ON e.url_key = lower(regexp_replace(c.hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AND e.url_key <> '' AND e.ran_at > u.last_patched_at
GROUP BY c.vid, c.hs_linkedin_url, u.last_patched_at
