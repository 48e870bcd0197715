-- New scrape-log rows for the logged fetches, ids continuing the log in batch order.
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
), scrape_log AS (
    SELECT (SELECT coalesce(max(id), 0) FROM scrapes) + row_number() OVER (ORDER BY batch_id) AS id,
           batch_id, header_post_url AS post_url,
           date_trunc('second', TIMESTAMP '2024-07-01 00:00:00') AS ran_at,
           total_reactions AS reactions_count, CAST(0.0 AS FLOAT) AS cost, 'success' AS status
    FROM outcome WHERE outcome = 'logged'
)
SELECT * FROM scrape_log
