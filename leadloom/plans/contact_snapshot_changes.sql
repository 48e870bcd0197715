-- Contacts added, removed or changed between the first and the last CRM list snapshot.
WITH RECURSIVE landing AS (
    SELECT DISTINCT snapshot_id, page_number, status_code, body FROM contact_pages WHERE page_number >= 1
), page AS (
    -- identical copies count once; of differing copies a 200 landing is preferred
    SELECT *, body."vid-offset" IS NOT NULL AND coalesce(body."has-more", false) AS more
    FROM landing
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, page_number ORDER BY (status_code = 200) DESC) = 1
), walk AS (
    -- read pages 1, 2, ... while the previous page was fine and said there is more
    SELECT snapshot_id, page_number, status_code, more, body FROM page WHERE page_number = 1
    UNION ALL
    SELECT p.snapshot_id, p.page_number, p.status_code, p.more, p.body
    FROM walk w JOIN page p ON p.snapshot_id = w.snapshot_id AND p.page_number = w.page_number + 1
    WHERE w.status_code = 200 AND w.more
), kept AS (
    SELECT * FROM walk WHERE status_code = 200
), entry AS (
    SELECT snapshot_id, page_number, generate_subscripts(body.contacts, 1) - 1 AS item_pos, unnest(body.contacts) AS c
    FROM kept
), flat AS (
    SELECT snapshot_id, c.vid AS vid, page_number, item_pos,
           map_extract_value(c.properties, 'company').value AS company,
           map_extract_value(c.properties, 'engager_audience').value AS engager_audience,
           map_extract_value(c.properties, 'engager_bucketed_position').value AS engager_bucketed_position,
           map_extract_value(c.properties, 'hs_linkedin_url').value AS hs_linkedin_url,
           map_extract_value(c.properties, 'jobtitle').value AS jobtitle
    FROM entry
), latest AS (
    SELECT * FROM flat
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, vid ORDER BY page_number DESC, item_pos DESC) = 1
), a AS (
    SELECT * FROM latest WHERE snapshot_id = (SELECT min(snapshot_id) FROM contact_pages)
), b AS (
    SELECT * FROM latest WHERE snapshot_id = (SELECT max(snapshot_id) FROM contact_pages)
), diff AS (
    SELECT coalesce(a.vid, b.vid) AS vid, a.vid IS NOT NULL AS in_a, b.vid IS NOT NULL AS in_b,
           list_filter([
               CASE WHEN a.company IS DISTINCT FROM b.company THEN 'company' END,
               CASE WHEN a.engager_audience IS DISTINCT FROM b.engager_audience THEN 'engager_audience' END,
               CASE WHEN a.engager_bucketed_position IS DISTINCT FROM b.engager_bucketed_position THEN 'engager_bucketed_position' END,
               CASE WHEN a.hs_linkedin_url IS DISTINCT FROM b.hs_linkedin_url THEN 'hs_linkedin_url' END,
               CASE WHEN a.jobtitle IS DISTINCT FROM b.jobtitle THEN 'jobtitle' END
           ], lambda f: f IS NOT NULL) AS fields
    FROM a FULL OUTER JOIN b ON a.vid = b.vid
)
SELECT vid,
       CASE WHEN NOT in_a THEN 'added' WHEN NOT in_b THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_a AND in_b THEN fields ELSE [] END AS fields
FROM diff
WHERE NOT (in_a AND in_b) OR len(fields) > 0
