-- Classifier input text for each queued contact whose latest profile lookup succeeded.
WITH new_leads AS (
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
), candidate AS (
    SELECT 0 AS src, vid, hs_linkedin_url AS lookup_url, CAST(NULL AS VARCHAR) AS name,
           CAST(NULL AS VARCHAR) AS headline, company, jobtitle, engager_audience, engager_bucketed_position,
           CAST(NULL AS VARCHAR) AS o1, CAST(NULL AS VARCHAR) AS o2, CAST(NULL AS VARCHAR) AS o3
    FROM contacts
    WHERE coalesce(company, '') = '' OR coalesce(jobtitle, '') = ''
       OR coalesce(engager_audience, '') = '' OR coalesce(engager_bucketed_position, '') = ''
    UNION ALL
    SELECT 1, NULL, linkedin_url, name, headline, NULL, NULL, NULL, NULL, linkedin_url, name, headline
    FROM new_leads
), queue AS (
    SELECT CAST(row_number() OVER (ORDER BY src, vid, o1 NULLS FIRST, o2 NULLS FIRST, o3 NULLS FIRST) AS INTEGER) AS queue_pos,
           vid, lookup_url, name, headline, company, jobtitle, engager_audience, engager_bucketed_position
    FROM candidate
    QUALIFY queue_pos <= 100
), job AS (
    WITH f AS (
      SELECT requested_url, fetched_at, items[1] AS it FROM profiles WHERE status = 'SUCCEEDED'
    ), j AS (
      SELECT requested_url, fetched_at, it.basic_info.current_company AS cur,
             coalesce(list_filter(it.experience, lambda x: x.is_current)[1], it.experience[1]) AS job
      FROM f
    )
    SELECT requested_url, fetched_at,
           CASE WHEN (cur IS NULL OR cur = '') AND job IS NOT NULL THEN job.company ELSE cur END AS company,
           job.title AS title
    FROM j
), latest_lookup AS (
    SELECT requested_url, arg_max(status, fetched_at) AS status, max(fetched_at) AS fetched_at
    FROM profiles GROUP BY requested_url
), context AS (
    SELECT q.queue_pos, q.vid, j.company, j.title,
           'Company: ' || coalesce(j.company, 'None') || chr(10) || 'Title: ' || coalesce(j.title, 'None')
           || CASE WHEN coalesce(q.name, '') <> '' THEN chr(10) || 'Name: ' || q.name ELSE '' END
           || CASE WHEN coalesce(q.headline, '') <> '' THEN chr(10) || 'Headline: ' || q.headline ELSE '' END AS context,
           q.company AS cur_company, q.jobtitle AS cur_jobtitle,
           q.engager_audience AS cur_audience, q.engager_bucketed_position AS cur_position
    FROM queue q
    JOIN latest_lookup l ON l.requested_url = q.lookup_url AND l.status = 'SUCCEEDED'
    JOIN job j ON j.requested_url = l.requested_url AND j.fetched_at = l.fetched_at
    WHERE coalesce(q.lookup_url, '') <> ''
)
SELECT queue_pos, vid, company, title, context FROM context
