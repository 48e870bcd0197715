-- The 100 people with the most distinct posts, then most reactions, then URL key.
WITH per AS (
  SELECT lower(regexp_replace(linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS url_key, count(DISTINCT post_url) AS posts, count(*) AS reactions
  FROM engagers WHERE contains(linkedin_url, '/in/') GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, reactions DESC, url_key) AS INTEGER) AS rank,
       url_key, posts, reactions
FROM per ORDER BY posts DESC, reactions DESC, url_key LIMIT 100
