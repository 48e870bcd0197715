-- Distinct engagers, distinct engagers flagged as pushed, posts with engagers.
SELECT count(DISTINCT linkedin_url) AS total_engagers,
       count(DISTINCT CASE WHEN pushed_to_hubspot THEN linkedin_url END) AS pushed_to_hubspot_count,
       count(DISTINCT post_url) AS total_posts_with_engagers
FROM engagers
