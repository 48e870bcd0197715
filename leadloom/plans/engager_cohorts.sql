-- People active in each month after the month of their first dated engagement.
WITH seen AS (
    SELECT lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, e.post_url, s.ran_at, e.id
    FROM engagers e JOIN scrapes s ON s.id = e.scrape_id
    WHERE contains(e.linkedin_url, '/in/') AND e.post_url IS NOT NULL AND s.ran_at IS NOT NULL
), active AS (
    SELECT DISTINCT url_key, CAST(date_trunc('month', ran_at) AS DATE) AS month FROM seen
), cohorts AS (
    SELECT url_key, month, min(month) OVER (PARTITION BY url_key) AS cohort_month FROM active
), sizes AS (
    SELECT cohort_month, count(DISTINCT url_key) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS people, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM cohorts JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
