-- URL keys that new leads would create more than once.
WITH rolled AS (
  SELECT e.linkedin_url, e.name, e.headline
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE e.linkedin_url IS NOT NULL AND e.linkedin_url <> ''
  GROUP BY e.linkedin_url, e.name, e.headline
), keyed AS (SELECT *, lower(regexp_replace(linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key FROM rolled),
crm AS (SELECT DISTINCT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key FROM contacts WHERE hs_linkedin_url IS NOT NULL),
nl AS (SELECT * FROM keyed WHERE url_key NOT IN (SELECT url_key FROM crm) AND contains(linkedin_url, '/in/'))
SELECT url_key, count(*) AS leads, count(DISTINCT linkedin_url) AS raw_urls FROM nl GROUP BY 1 HAVING count(*) >= 2
