SELECT run_date, coalesce(source_name, 'Unknown') AS source_name,
       count(*) AS rows_in,
       count(*) FILTER (outcome = 'same_id') AS removed_same_id,
       count(*) FILTER (outcome = 'same_listing') AS removed_same_listing,
       count(*) FILTER (outcome = 'same_posting') AS removed_same_posting,
       count(*) FILTER (outcome <> 'kept') AS duplicates_removed,
       count(*) FILTER (outcome = 'kept') AS rows_kept
FROM {{dedup_postings}} JOIN {{tidy_sightings}} USING (ingest_seq)
GROUP BY 1, 2
