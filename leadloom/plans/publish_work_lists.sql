-- Requests to each outside service, numbered per service at each URL's earliest place.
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
), request AS (
    SELECT 'reactions' AS service, post_url AS url,
           row_number() OVER (ORDER BY last_scraped_at IS NOT NULL, id DESC) AS place
    FROM posts
    WHERE scrape_count < 5
      AND (last_scraped_at IS NULL OR last_scraped_at < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 2 DAY)
      AND NOT (total_reactions = 0 AND scrape_count >= 2)
    UNION ALL
    SELECT 'post_details', post_url, id FROM posts WHERE enriched = FALSE
    UNION ALL
    SELECT 'profiles', url, row_number() OVER (ORDER BY src, vid, url NULLS FIRST, name NULLS FIRST, headline NULLS FIRST)
    FROM (
        SELECT 0 AS src, vid, hs_linkedin_url AS url, NULL AS name, NULL AS headline FROM contacts
        WHERE coalesce(company, '') = '' OR coalesce(jobtitle, '') = ''
           OR coalesce(engager_audience, '') = '' OR coalesce(engager_bucketed_position, '') = ''
        UNION ALL
        SELECT 1, NULL, linkedin_url, name, headline FROM new_leads
    )
)
SELECT service, url, CAST(row_number() OVER (PARTITION BY service ORDER BY min(place), url) AS INTEGER) AS position
FROM request WHERE url <> '' GROUP BY service, url
