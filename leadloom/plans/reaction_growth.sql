-- Change in reported totals between consecutive scrapes of a post, ordered by time then id.
SELECT id, post_url, ran_at, reactions_count,
       CASE WHEN post_url IS NOT NULL THEN lag(reactions_count) OVER w END AS prev_reactions_count,
       CASE WHEN post_url IS NOT NULL THEN reactions_count - lag(reactions_count) OVER w END AS delta,
       CASE WHEN post_url IS NOT NULL AND lag(id) OVER w IS NOT NULL
            THEN (epoch_us(ran_at) - epoch_us(lag(ran_at) OVER w)) / 3600000000.0 END AS hours_since_prev
FROM scrapes
WINDOW w AS (PARTITION BY post_url ORDER BY ran_at, id)
