-- Distinct raw legacy URLs whose row lacks a company or title.
SELECT DISTINCT linkedin_url FROM legacy_engagers
WHERE linkedin_url IS NOT NULL AND linkedin_url <> ''
  AND (coalesce(company, '') = '' OR coalesce(title, '') = '')
