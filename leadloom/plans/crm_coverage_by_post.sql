-- Per post: distinct personal-profile engagers (URL keys) and how many the CRM holds.
WITH pp AS (
  SELECT DISTINCT p.id, p.post_url, lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE contains(e.linkedin_url, '/in/')
), crm AS (
  SELECT DISTINCT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key FROM contacts WHERE hs_linkedin_url IS NOT NULL
)
SELECT pp.id, pp.post_url, count(*) AS engagers, count(crm.url_key) AS in_crm,
       count(crm.url_key)::DOUBLE / count(*) AS share
FROM pp LEFT JOIN crm ON pp.url_key = crm.url_key
GROUP BY pp.id, pp.post_url
