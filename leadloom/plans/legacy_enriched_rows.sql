-- Distinct enriched legacy tuples with a URL.
SELECT DISTINCT linkedin_url, company, title, engager_audience, engager_bucketed_position
FROM legacy_engagers
WHERE linkedin_url IS NOT NULL AND linkedin_url <> ''
  AND (company IS NOT NULL OR title IS NOT NULL OR engager_audience IS NOT NULL)
