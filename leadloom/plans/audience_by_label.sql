-- Distinct engaged people and posts per post label value and CRM audience.
WITH pp AS (
  SELECT DISTINCT p.id, lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE contains(e.linkedin_url, '/in/')
), aud AS (
  SELECT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, (array_agg(engager_audience ORDER BY vid))[1] AS crm_audience, TRUE AS in_crm
  FROM contacts WHERE hs_linkedin_url IS NOT NULL GROUP BY 1
), people AS (
  SELECT pp.id, pp.url_key,
         CASE WHEN aud.in_crm IS NULL THEN 'Not in CRM'
              WHEN coalesce(aud.crm_audience, '') = '' THEN 'Unknown'
              ELSE aud.crm_audience END AS audience
  FROM pp LEFT JOIN aud ON pp.url_key = aud.url_key
), labels AS (
  SELECT id, 'sentiment' AS label, sentiment AS value FROM posts
  UNION ALL SELECT id, 'target_audience', target_audience FROM posts
  UNION ALL SELECT id, 'video_type', video_type FROM posts
  UNION ALL SELECT id, 'post_type', post_type FROM posts
  UNION ALL SELECT id, 'sponsored', CAST(sponsored AS VARCHAR) FROM posts
)
SELECT l.label, l.value, people.audience, count(DISTINCT people.url_key) AS people, count(DISTINCT people.id) AS posts
FROM people JOIN labels l ON people.id = l.id
GROUP BY 1, 2, 3
