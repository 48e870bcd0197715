-- Contacts sharing a non-empty URL key with another contact.
WITH k AS (
  SELECT vid, lower(regexp_replace(hs_linkedin_url,
    '^[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g')) AS url_key
  FROM contacts WHERE hs_linkedin_url IS NOT NULL
)
SELECT vid, url_key, count(*) OVER (PARTITION BY url_key) AS group_size FROM k
WHERE url_key <> '' QUALIFY group_size >= 2
