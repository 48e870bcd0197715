-- Contacts of each cursor-paged CRM snapshot, following next-page cursors from the first page.
WITH RECURSIVE landing AS (
    SELECT DISTINCT snapshot_id, request_after, status_code, body FROM cursor_contact_pages
), page AS (
    SELECT * FROM landing
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, request_after ORDER BY (status_code = 200) DESC) = 1
), chain AS (
    SELECT snapshot_id, request_after, 1 AS page_seq, body.paging."next"."after" AS nxt,
           [request_after] AS visited
    FROM page WHERE request_after IS NULL AND status_code = 200
    UNION ALL
    SELECT p.snapshot_id, p.request_after, c.page_seq + 1, p.body.paging."next"."after",
           list_append(c.visited, p.request_after)
    FROM chain c JOIN page p ON p.snapshot_id = c.snapshot_id AND p.request_after = c.nxt
    WHERE coalesce(c.nxt, '') <> '' AND p.status_code = 200 AND NOT list_contains(c.visited, p.request_after)
), entry AS (
    SELECT c.snapshot_id, c.page_seq, generate_subscripts(p.body.results, 1) - 1 AS item_pos,
           unnest(p.body.results) AS r
    FROM chain c JOIN page p ON p.snapshot_id = c.snapshot_id AND p.request_after IS NOT DISTINCT FROM c.request_after
)
SELECT snapshot_id, CAST(page_seq AS INTEGER) AS page_seq, item_pos, r.id AS id,
       map_extract_value(r.properties, 'hs_linkedin_url') AS hs_linkedin_url,
       map_extract_value(r.properties, 'company') AS company,
       map_extract_value(r.properties, 'jobtitle') AS jobtitle,
       map_extract_value(r.properties, 'engager_audience') AS engager_audience,
       map_extract_value(r.properties, 'engager_bucketed_position') AS engager_bucketed_position
FROM entry
