-- Engager rows per post and reaction type, with their share of the post's rows.
SELECT p.id, p.post_url, e.engagement_type, count(*) AS engagers,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY p.id) AS share
FROM engagers e JOIN posts p ON e.post_url = p.post_url
GROUP BY p.id, p.post_url, e.engagement_type
