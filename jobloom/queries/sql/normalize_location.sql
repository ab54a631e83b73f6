WITH texts AS (SELECT ingest_seq, lower(location) AS text FROM {{tidy_sightings}})
SELECT ingest_seq, CASE
    WHEN contains(text, 'remote') THEN 'Remote, Cambodia'
    WHEN contains(text, 'multiple provinces') THEN 'Multiple provinces, Cambodia'
    ELSE coalesce(first(maps_to ORDER BY instr(text, lower(term)), rule_id), 'Cambodia')
    END AS location
FROM texts
LEFT JOIN (FROM match_rules WHERE rule_set = 'place') ON contains(text, lower(term))
GROUP BY ingest_seq, text
