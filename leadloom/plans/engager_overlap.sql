-- Pairs of posts sharing at least 25 people (brute-force self-join of membership).
WITH m AS (
  SELECT DISTINCT p.id AS post, lower(regexp_replace(e.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE contains(e.linkedin_url, '/in/')
), sizes AS (SELECT post, count(*) AS size FROM m GROUP BY post),
pairs AS (
  SELECT a.post AS post_a, b.post AS post_b, count(*) AS shared
  FROM m a JOIN m b ON a.url_key = b.url_key AND a.post < b.post
  GROUP BY 1, 2 HAVING count(*) >= 25
)
SELECT pairs.post_a, pairs.post_b, shared, sa.size AS size_a, sb.size AS size_b,
       shared::DOUBLE / (sa.size + sb.size - shared) AS jaccard
FROM pairs JOIN sizes sa ON sa.post = pairs.post_a JOIN sizes sb ON sb.post = pairs.post_b
