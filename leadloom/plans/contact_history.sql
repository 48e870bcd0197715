-- The four enrichment fields of each contact over time, one row per period without a change.
WITH sent AS (
    SELECT vid, sent_at, max(properties['company']) AS company, max(properties['jobtitle']) AS jobtitle, max(properties['engager_audience']) AS engager_audience, max(properties['engager_bucketed_position']) AS engager_bucketed_position
    FROM contact_patches WHERE status_code = 200
    GROUP BY vid, sent_at
), states AS (
    SELECT vid, sent_at, last_value(company IGNORE NULLS) OVER (PARTITION BY vid ORDER BY sent_at) AS company, last_value(jobtitle IGNORE NULLS) OVER (PARTITION BY vid ORDER BY sent_at) AS jobtitle, last_value(engager_audience IGNORE NULLS) OVER (PARTITION BY vid ORDER BY sent_at) AS engager_audience, last_value(engager_bucketed_position IGNORE NULLS) OVER (PARTITION BY vid ORDER BY sent_at) AS engager_bucketed_position
    FROM sent WHERE coalesce(company, jobtitle, engager_audience, engager_bucketed_position) IS NOT NULL
), changes AS (
    SELECT *, lag((company, jobtitle, engager_audience, engager_bucketed_position)) OVER (PARTITION BY vid ORDER BY sent_at) IS DISTINCT FROM (company, jobtitle, engager_audience, engager_bucketed_position) AS changed FROM states
)
SELECT vid, sent_at AS valid_from, lead(sent_at) OVER (PARTITION BY vid ORDER BY sent_at) AS valid_to, company, jobtitle, engager_audience, engager_bucketed_position
FROM changes WHERE changed
