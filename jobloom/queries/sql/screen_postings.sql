WITH adverts AS (
    SELECT ingest_seq, tidied.job_title AS title, lower(coalesce(tidied.location, 'Cambodia')) AS place, strict_location
    FROM raw_jobs
    LEFT JOIN source_profiles USING (source_name)
    JOIN {{tidy_sightings}} tidied USING (ingest_seq)
)
SELECT ingest_seq, CASE
    WHEN title IS NULL OR length(title) NOT BETWEEN 4 AND 120 THEN 'title_length'
    WHEN regexp_matches(lower(title), 'login|register|privacy policy|terms|contact us|download|follow|job seeker'
                                      || '|employer|search|home|about us|useful information') THEN 'title_navigation'
    WHEN NOT regexp_matches(title, '[A-Za-z\x{1780}-\x{17FF}]') THEN 'title_script'
    WHEN EXISTS (FROM match_rules WHERE rule_set = 'location_deny' AND contains(place, lower(term)))
        THEN 'location_denied'
    WHEN strict_location AND NOT EXISTS (FROM match_rules WHERE rule_set = 'location_allow' AND contains(place, lower(term)))
        THEN 'location_unlisted'
    ELSE 'accepted' END AS verdict
FROM adverts
