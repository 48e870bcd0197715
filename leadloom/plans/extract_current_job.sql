-- Current company and title from the first item of each successful profile lookup.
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
