-- Reactions, comments and reposts of scraped posts by each value of each hand-typed label.
WITH typed AS (
    SELECT total_reactions, comments, reposts,
           unnest([{'label': 'post_type', 'typed': post_type}, {'label': 'media_type', 'typed': media_type},
                   {'label': 'sentiment', 'typed': sentiment}, {'label': 'target_audience', 'typed': target_audience},
                   {'label': 'video_type', 'typed': video_type}, {'label': 'sponsored', 'typed': CAST(sponsored AS VARCHAR)}], recursive := true)
    FROM posts WHERE scrape_count >= 1 AND total_reactions IS NOT NULL
)
SELECT label,
       nullif(lower(regexp_replace(typed, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS value,
       count(*) AS posts, avg(total_reactions) AS mean_reactions, median(total_reactions) AS median_reactions,
       avg(comments) AS mean_comments, avg(reposts) AS mean_reposts
FROM typed GROUP BY ALL
