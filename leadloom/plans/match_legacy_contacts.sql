-- Contacts paired with enriched legacy rows of the same URL key.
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
