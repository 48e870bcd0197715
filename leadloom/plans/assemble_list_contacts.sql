-- Contacts of the kept pages of each offset-paged CRM snapshot, properties flattened.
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
)
SELECT snapshot_id, page_number, item_pos, c.vid AS vid,
       map_extract_value(c.properties, 'hs_linkedin_url').value AS hs_linkedin_url,
       map_extract_value(c.properties, 'company').value AS company,
       map_extract_value(c.properties, 'jobtitle').value AS jobtitle,
       map_extract_value(c.properties, 'engager_audience').value AS engager_audience,
       map_extract_value(c.properties, 'engager_bucketed_position').value AS engager_bucketed_position
FROM entry
