-- Distinct URL keys (Python-stripped, lower-cased) of the CRM's profile URLs.
SELECT DISTINCT lower(regexp_replace(hs_linkedin_url,
  '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
  '', 'g')) AS url_key
FROM contacts WHERE hs_linkedin_url IS NOT NULL
