-- Legacy engager rows whose URL was looked up, with the looked-up company and title.
WITH lookup AS (
    WITH urls AS (
      SELECT DISTINCT linkedin_url FROM legacy_engagers
      WHERE linkedin_url IS NOT NULL AND linkedin_url <> ''
        AND (coalesce(company, '') = '' OR coalesce(title, '') = '')
    ), latest AS (
      SELECT requested_url, arg_max(status, fetched_at) AS status, max(fetched_at) AS fetched_at
      FROM profiles GROUP BY requested_url
    ), jobs AS (
      SELECT requested_url, fetched_at, items[1] AS it FROM profiles WHERE status = 'SUCCEEDED'
    ), ext AS (
      SELECT requested_url, fetched_at, it.basic_info.current_company AS cur,
             coalesce(list_filter(it.experience, lambda x: x.is_current)[1], it.experience[1]) AS job
      FROM jobs
    )
    SELECT u.linkedin_url,
           CASE WHEN l.status = 'SUCCEEDED'
                THEN CASE WHEN (e.cur IS NULL OR e.cur = '') AND e.job IS NOT NULL THEN e.job.company ELSE e.cur END
                ELSE 'enrichment_failed' END AS company,
           CASE WHEN l.status = 'SUCCEEDED' THEN e.job.title ELSE 'enrichment_failed' END AS title,
           CASE WHEN l.status = 'SUCCEEDED' THEN 'found' ELSE 'failed' END AS outcome
    FROM urls u JOIN latest l ON l.requested_url = u.linkedin_url
    LEFT JOIN ext e ON e.requested_url = l.requested_url AND e.fetched_at = l.fetched_at
)
SELECT e.id, e.linkedin_url, l.company, l.title
FROM legacy_engagers e JOIN lookup l ON l.linkedin_url = e.linkedin_url
