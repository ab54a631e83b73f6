WITH texts AS (
    SELECT ingest_seq,
           nullif(raw.job_category, 'Not specified') AS supplied,
           lower(' ' || titles.job_title || ' ' || tidied.job_description || ' ') AS text
    FROM {{tidy_sightings}} raw
    JOIN {{normalize_title}} titles USING (ingest_seq)
    JOIN {{normalize_text}} tidied USING (ingest_seq)
)
SELECT ingest_seq, coalesce(supplied, arg_min(maps_to, rule_id), 'Other') AS job_category, supplied IS NULL AS inferred
FROM texts
LEFT JOIN (FROM match_rules WHERE rule_set = 'category') ON contains(text, lower(term))
GROUP BY ingest_seq, supplied
