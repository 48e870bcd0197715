-- Every engagement with a known post, and the audience that the CRM gave the person at its time.
WITH history AS (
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
), post AS (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_url ORDER BY id) = 1
), crm AS (
    SELECT lower(regexp_replace(hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, min(vid) AS vid FROM contacts GROUP BY ALL
)
SELECT e.id, lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, c.vid, p.id AS post_id, s.ran_at AS engaged_at, e.engagement_type,
       h.engager_audience AS audience, p.post_type, p.sponsored, p.sentiment, p.target_audience, p.video_type
FROM engagers e JOIN post p ON p.post_url = e.post_url
LEFT JOIN scrapes s ON s.id = e.scrape_id
LEFT JOIN crm c ON c.url_key = lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
LEFT JOIN history h ON h.vid = c.vid AND h.valid_from <= s.ran_at AND (h.valid_to > s.ran_at OR h.valid_to IS NULL)
WHERE contains(e.linkedin_url, '/in/')
