-- Contacts missing any enriched field (NULL or exactly '').
SELECT vid, hs_linkedin_url, company, jobtitle, engager_audience, engager_bucketed_position
FROM contacts
WHERE coalesce(company, '') = '' OR coalesce(jobtitle, '') = ''
   OR coalesce(engager_audience, '') = '' OR coalesce(engager_bucketed_position, '') = ''
