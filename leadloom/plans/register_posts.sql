-- Posts after hand-entered submissions: new posts added with defaults, labels of known posts refreshed.
WITH ws AS (SELECT '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]' AS c),
submitted AS (
  SELECT regexp_replace(s.post_url, '^' || ws.c || '+|' || ws.c || '+$', '', 'g') AS url, s.*
  FROM post_submissions s, ws
), latest AS (
  SELECT url, min(submitted_at) AS first_at,
         first(post_name ORDER BY submitted_at DESC, post_name DESC) FILTER (WHERE post_name IS NOT NULL) AS post_name,
         first(sponsored ORDER BY submitted_at DESC, sponsored DESC) FILTER (WHERE sponsored IS NOT NULL) AS sponsored,
         first(time_to_create ORDER BY submitted_at DESC, time_to_create DESC) FILTER (WHERE time_to_create IS NOT NULL) AS time_to_create,
         first(sentiment ORDER BY submitted_at DESC, sentiment DESC) FILTER (WHERE sentiment IS NOT NULL) AS sentiment,
         first(target_audience ORDER BY submitted_at DESC, target_audience DESC) FILTER (WHERE target_audience IS NOT NULL) AS target_audience,
         first(video_type ORDER BY submitted_at DESC, video_type DESC) FILTER (WHERE video_type IS NOT NULL) AS video_type
  FROM submitted
  WHERE url IS NOT NULL AND url <> ''
  GROUP BY url
)
SELECT p.id, l.url AS post_url,
       coalesce(l.post_name, p.post_name) AS post_name,
       CAST(coalesce(l.sponsored, p.sponsored) AS INTEGER) AS sponsored,
       CAST(coalesce(l.time_to_create, p.time_to_create) AS INTEGER) AS time_to_create,
       coalesce(l.sentiment, p.sentiment) AS sentiment,
       coalesce(l.target_audience, p.target_audience) AS target_audience,
       coalesce(l.video_type, p.video_type) AS video_type,
       p.scrape_count, p.total_reactions, p.enriched, false AS is_new
FROM latest l JOIN posts p ON p.post_url = l.url
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM posts) + row_number() OVER (ORDER BY l.first_at, l.url),
       l.url, l.post_name, CAST(l.sponsored AS INTEGER), CAST(l.time_to_create AS INTEGER), l.sentiment,
       l.target_audience, l.video_type, 0, 0, false, true
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.post_url = l.url)
