-- CRM fields each matched legacy row would overwrite (non-NULL legacy values that differ).
WITH matched AS (
    WITH rds AS (
      SELECT DISTINCT linkedin_url, company, title, engager_audience, engager_bucketed_position
      FROM legacy_engagers
      WHERE linkedin_url IS NOT NULL AND linkedin_url <> ''
        AND (company IS NOT NULL OR title IS NOT NULL OR engager_audience IS NOT NULL)
    )
    SELECT c.vid, c.hs_linkedin_url, c.company AS company_hs, c.jobtitle,
           c.engager_audience AS engager_audience_hs, c.engager_bucketed_position AS engager_bucketed_position_hs,
           r.linkedin_url, r.company AS company_rds, r.title,
           r.engager_audience AS engager_audience_rds, r.engager_bucketed_position AS engager_bucketed_position_rds
    FROM contacts c JOIN rds r ON lower(regexp_replace(c.hs_linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = lower(regexp_replace(r.linkedin_url, '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
), entries AS (
    SELECT *, list_filter([
        CASE WHEN company_rds IS NOT NULL AND company_rds IS DISTINCT FROM company_hs
             THEN {'k': 'company', 'v': company_rds} END,
        CASE WHEN title IS NOT NULL AND title IS DISTINCT FROM jobtitle
             THEN {'k': 'jobtitle', 'v': title} END,
        CASE WHEN engager_audience_rds IS NOT NULL AND engager_audience_rds IS DISTINCT FROM engager_audience_hs
             THEN {'k': 'engager_audience', 'v': engager_audience_rds} END,
        CASE WHEN engager_bucketed_position_rds IS NOT NULL
                  AND engager_bucketed_position_rds IS DISTINCT FROM engager_bucketed_position_hs
             THEN {'k': 'engager_bucketed_position', 'v': engager_bucketed_position_rds} END
    ], lambda e: e IS NOT NULL) AS changed
    FROM matched
    WHERE vid IS NOT NULL AND vid <> 0
), diff AS (
    SELECT vid, linkedin_url, company_rds, title, engager_audience_rds, engager_bucketed_position_rds,
           changed, map_from_entries(changed) AS changes
    FROM entries WHERE len(changed) > 0
)
SELECT vid, linkedin_url, company_rds, title, engager_audience_rds, engager_bucketed_position_rds, changes
FROM diff
