-- Per post: engager rows, personal-profile rows, distinct people, people in the CRM, people whose CRM
-- record is fully enriched, and people still to create.
WITH ws AS (SELECT '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
crm AS (
  SELECT lower(regexp_replace(hs_linkedin_url, '^' || ws.c || '+|' || ws.c || '+$', '', 'g')) AS url_key,
         bool_or(coalesce(company, '') <> '' AND coalesce(jobtitle, '') <> ''
                 AND coalesce(engager_audience, '') <> '' AND coalesce(engager_bucketed_position, '') <> '') AS enriched
  FROM contacts, ws WHERE hs_linkedin_url IS NOT NULL
  GROUP BY 1
), hits AS (
  SELECT p.id, e.linkedin_url, contains(e.linkedin_url, '/in/') AS personal,
         lower(regexp_replace(e.linkedin_url, '^' || ws.c || '+|' || ws.c || '+$', '', 'g')) AS url_key
  FROM engagers e JOIN posts p ON e.post_url = p.post_url, ws
), people AS (
  SELECT DISTINCT id, url_key FROM hits WHERE personal
)
SELECT p.id, p.post_url,
       (SELECT count(*) FROM hits h WHERE h.id = p.id) AS reactions,
       (SELECT count(*) FROM hits h WHERE h.id = p.id AND h.personal) AS personal_rows,
       (SELECT count(*) FROM people x WHERE x.id = p.id) AS people,
       (SELECT count(*) FROM people x JOIN crm USING (url_key) WHERE x.id = p.id) AS in_crm,
       (SELECT count(*) FROM people x JOIN crm USING (url_key) WHERE x.id = p.id AND crm.enriched) AS enriched,
       (SELECT count(*) FROM people x WHERE x.id = p.id)
         - (SELECT count(*) FROM people x JOIN crm USING (url_key) WHERE x.id = p.id) AS to_create
FROM posts p
WHERE p.post_url IS NOT NULL
