-- One-row report of a full ingest.
-- Batches, stop pages and rejection follow one shared definition of a landed fetch batch.
WITH landing AS (
    SELECT batch_id, requested_url, page_number, status, coalesce(items, []) AS its
    FROM reaction_pages
), page AS (
    -- one row per landed page; copies with equal status and items are one landing
    SELECT batch_id, page_number,
           min(requested_url) AS requested_url,
           count(DISTINCT (status, its)) AS versions,
           bool_and(status = 'SUCCEEDED') AS ok,
           min(len(its)) AS n_items,
           bool_or(list_bool_or(list_transform(its, lambda x: x.reactor IS NULL))) AS null_reactor,
           min(its[1]._metadata.post_url) AS first_post_url,
           min(its[1]._metadata.total_reactions) AS first_total
    FROM landing
    GROUP BY batch_id, page_number
), stop AS (
    SELECT batch_id, min(page_number) FILTER (WHERE n_items < 100) AS n
    FROM page GROUP BY batch_id
), batch AS (
    SELECT p.batch_id, min(p.requested_url) AS requested_url, min(s.n) AS n,
           count(*) FILTER (WHERE p.page_number BETWEEN 1 AND s.n) AS present,
           coalesce(bool_or(NOT p.ok) FILTER (WHERE p.page_number BETWEEN 1 AND s.n), false) AS failed,
           coalesce(bool_or(p.versions > 1) FILTER (WHERE p.page_number BETWEEN 1 AND s.n), false) AS conflict,
           coalesce(bool_or(p.null_reactor) FILTER (WHERE p.page_number BETWEEN 1 AND s.n), false) AS null_reactor,
           coalesce(bool_or(p.n_items > 0) FILTER (WHERE p.page_number = 1 AND s.n >= 1), false) AS p1_nonempty,
           max(p.first_post_url) FILTER (WHERE p.page_number = 1) AS header_post_url,
           max(p.first_total) FILTER (WHERE p.page_number = 1) AS total_text,
           sum(p.n_items) FILTER (WHERE p.page_number BETWEEN 1 AND s.n) AS items
    FROM page p JOIN stop s USING (batch_id)
    GROUP BY p.batch_id
), checked AS (
    SELECT *,
           CASE WHEN n IS NULL THEN 'no_stop_page'
                WHEN present < n THEN 'missing_page'
                WHEN failed THEN 'failed_page'
                WHEN conflict THEN 'conflicting_landing'
                WHEN null_reactor THEN 'null_reactor'
                WHEN p1_nonempty AND NOT coalesce(regexp_full_match(total_text, '[0-9]+')
                                                  AND TRY_CAST(total_text AS INTEGER) IS NOT NULL, false)
                     THEN 'bad_total'
           END AS reason
    FROM batch
), outcome AS (
    SELECT batch_id, requested_url, n, reason,
           CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN NOT p1_nonempty THEN 'empty' ELSE 'logged' END AS outcome,
           header_post_url, TRY_CAST(total_text AS INTEGER) AS total_reactions, CAST(items AS INTEGER) AS items
    FROM checked
), kept_page AS (
    SELECT DISTINCT l.batch_id, l.page_number, l.its
    FROM landing l JOIN outcome o USING (batch_id)
    WHERE o.outcome = 'logged' AND l.page_number BETWEEN 1 AND o.n
), item AS (
    SELECT batch_id, page_number, generate_subscripts(its, 1) - 1 AS item_pos, unnest(its) AS it
    FROM kept_page
), scrape_log AS (
    SELECT (SELECT coalesce(max(id), 0) FROM scrapes) + row_number() OVER (ORDER BY batch_id) AS id,
           batch_id, header_post_url AS post_url,
           date_trunc('second', TIMESTAMP '2024-07-01 00:00:00') AS ran_at,
           total_reactions AS reactions_count, CAST(0.0 AS FLOAT) AS cost, 'success' AS status
    FROM outcome WHERE outcome = 'logged'
), sighting AS (
    SELECT i.batch_id, i.page_number, i.item_pos, o.header_post_url AS post_url,
           i.it.reactor.profile_url AS linkedin_url, i.it.reactor.name AS name,
           i.it.reactor.headline AS headline, i.it.reaction_type AS engagement_type
    FROM item i JOIN outcome o USING (batch_id)
    WHERE contains(i.it.reactor.profile_url, '/in/')
), first_sighting AS (
    SELECT * FROM sighting
    QUALIFY row_number() OVER (PARTITION BY linkedin_url, post_url ORDER BY batch_id, page_number, item_pos) = 1
), new_engager AS (
    SELECT (SELECT coalesce(max(id), 0) FROM engagers)
               + row_number() OVER (ORDER BY f.batch_id, f.page_number, f.item_pos) AS id,
           s.id AS scrape_id, f.linkedin_url, f.name, f.headline, f.engagement_type, f.post_url,
           false AS pushed_to_hubspot, f.batch_id
    FROM first_sighting f
    LEFT JOIN scrape_log s USING (batch_id)
    WHERE NOT EXISTS (SELECT 1 FROM engagers e WHERE e.linkedin_url = f.linkedin_url AND e.post_url = f.post_url)
), acting AS (
    SELECT batch_id,
           CASE WHEN outcome = 'logged' THEN header_post_url ELSE requested_url END AS url,
           CASE WHEN outcome = 'logged' THEN total_reactions ELSE 0 END AS total,
           outcome = 'logged' AS logged
    FROM outcome WHERE outcome IN ('logged', 'empty')
), touched AS (
    SELECT url, count(*) AS k, arg_max(total, batch_id) AS total, bool_or(logged) AS any_logged,
           min(batch_id) AS first_batch
    FROM acting GROUP BY url
), post_stats AS (
    SELECT p.id, p.post_url,
           CAST(CASE WHEN p.scrape_count IS NULL AND NOT t.any_logged THEN NULL
                     ELSE coalesce(p.scrape_count, 0) + t.k END AS INTEGER) AS scrape_count,
           CAST(t.total AS INTEGER) AS total_reactions,
           TIMESTAMP '2024-07-01 00:00:00' AS last_scraped_at, false AS is_new
    FROM touched t JOIN posts p ON p.post_url = t.url
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM posts) + row_number() OVER (ORDER BY t.first_batch),
           t.url, CAST(t.k AS INTEGER), CAST(t.total AS INTEGER),
           TIMESTAMP '2024-07-01 00:00:00', true
    FROM touched t
    WHERE t.any_logged AND NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_url = t.url)
)
SELECT (SELECT count(*) FROM outcome) AS batches,
       (SELECT count(*) FROM outcome WHERE outcome = 'logged') AS logged,
       (SELECT count(*) FROM outcome WHERE outcome = 'empty') AS empty,
       (SELECT count(*) FROM outcome WHERE outcome = 'rejected') AS rejected,
       (SELECT count(*) FROM item WHERE contains(it.reactor.profile_url, '/in/')) AS engagers_attempted,
       (SELECT count(*) FROM new_engager) AS engagers_inserted,
       (SELECT count(*) FROM post_stats WHERE is_new) AS posts_created
