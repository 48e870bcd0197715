-- The legacy engager table in the current engager shape.
SELECT id, CAST(NULL AS BIGINT) AS scrape_id, linkedin_url, name, headline, engagement_type, post_url,
       false AS pushed_to_hubspot
FROM legacy_engagers
