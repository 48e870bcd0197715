-- Engagers on known posts rolled up by raw (URL, name, headline); names split on Python whitespace.
WITH rolled AS (
  SELECT e.linkedin_url, e.name, e.headline, min(p.post_name) AS post_name
  FROM engagers e JOIN posts p ON e.post_url = p.post_url
  WHERE e.linkedin_url IS NOT NULL AND e.linkedin_url <> ''
  GROUP BY e.linkedin_url, e.name, e.headline
), tokens AS (
  SELECT *, list_filter(regexp_split_to_array(coalesce(name, ''),
      '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
      lambda t: t <> '') AS toks
  FROM rolled
)
SELECT linkedin_url, name, headline, post_name,
       coalesce(toks[1], '') AS firstname,
       coalesce(array_to_string(toks[2:], ' '), '') AS lastname
FROM tokens
