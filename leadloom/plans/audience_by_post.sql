-- Distinct engaged people per post and CRM audience (smallest vid per key decides).
WITH pp AS (
  SELECT DISTINCT p.id, lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE contains(e.linkedin_url, '/in/')
), aud AS (
  SELECT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, (array_agg(engager_audience ORDER BY vid))[1] AS crm_audience, TRUE AS in_crm
  FROM contacts WHERE hs_linkedin_url IS NOT NULL GROUP BY 1
)
SELECT pp.id,
       CASE WHEN aud.in_crm IS NULL THEN 'Not in CRM'
            WHEN coalesce(aud.crm_audience, '') = '' THEN 'Unknown'
            ELSE aud.crm_audience END AS audience,
       count(*) AS people
FROM pp LEFT JOIN aud ON pp.url_key = aud.url_key
GROUP BY 1, 2
