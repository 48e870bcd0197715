-- Leads whose URL key the CRM lacks, restricted to personal profiles.
WITH ws AS (SELECT '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
rolled AS (
  SELECT e.linkedin_url, e.name, e.headline, min(p.post_name) AS post_name
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE e.linkedin_url IS NOT NULL AND e.linkedin_url <> ''
  GROUP BY e.linkedin_url, e.name, e.headline
), keyed AS (
  SELECT r.*, lower(regexp_replace(linkedin_url, '^' || ws.c || '+|' || ws.c || '+$', '', 'g')) AS url_key,
         list_filter(regexp_split_to_array(coalesce(name, ''), ws.c || '+'), lambda t: t <> '') AS toks
  FROM rolled r, ws
), crm AS (
  SELECT DISTINCT lower(regexp_replace(hs_linkedin_url, '^' || ws.c || '+|' || ws.c || '+$', '', 'g')) AS url_key
  FROM contacts, ws WHERE hs_linkedin_url IS NOT NULL
)
SELECT linkedin_url, name, headline, post_name,
       coalesce(toks[1], '') AS firstname, coalesce(array_to_string(toks[2:], ' '), '') AS lastname, url_key
FROM keyed
WHERE url_key NOT IN (SELECT url_key FROM crm) AND contains(linkedin_url, '/in/')
