-- Contacts labelled 'Other' that an accepted update once gave a specific audience.
WITH specific AS (
    SELECT DISTINCT vid, sent_at, properties['engager_audience'] AS audience, properties['engager_bucketed_position'] AS position
    FROM contact_patches
    WHERE status_code = 200
      AND properties['engager_audience'] IN ('Venture Capital Related', 'Venture Capital Backed Startup', 'Marketing Agency')
)
SELECT vid, audience, position, sent_at AS set_at
FROM specific JOIN contacts USING (vid)
WHERE engager_audience = 'Other'
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY sent_at DESC, audience DESC, position DESC NULLS LAST) = 1
