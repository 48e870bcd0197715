-- Per offset-paged CRM snapshot: kept pages, contacts on them, and whether a failure cut it short.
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
), last_read AS (
    SELECT snapshot_id, arg_max(status_code, page_number) AS status_code, arg_max(more, page_number) AS more
    FROM walk GROUP BY snapshot_id
), snapshot AS (
    SELECT DISTINCT snapshot_id FROM contact_pages
)
SELECT s.snapshot_id,
       CAST((SELECT count(*) FROM kept k WHERE k.snapshot_id = s.snapshot_id) AS INTEGER) AS pages_kept,
       CAST(coalesce((SELECT sum(len(coalesce(k.body.contacts, []))) FROM kept k WHERE k.snapshot_id = s.snapshot_id), 0) AS BIGINT) AS contacts,
       l.snapshot_id IS NULL OR l.status_code <> 200 OR l.more AS truncated,
       CASE WHEN l.status_code <> 200 THEN l.status_code END AS stop_status_code
FROM snapshot s LEFT JOIN last_read l USING (snapshot_id)
