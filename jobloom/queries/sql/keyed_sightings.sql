-- Every raw row with its id, its standard names and its duplicate key.
SELECT ingest_seq, run_date, coalesce(nullif(job_id, ''), posting_id) AS job_id,
       tidied.source_name, titles.job_title, tidied.company_name, places.location, tidied.source_url,
       array_to_string(list_transform(
           [titles.job_title, coalesce(tidied.company_name, ''), places.location],
           lambda piece: trim(regexp_replace(lower(piece), '[^a-z0-9\x{1780}-\x{17FF}]+', ' ', 'g'))), '|') AS duplicate_key
FROM raw_jobs
JOIN {{stable_posting_id}} USING (ingest_seq)
JOIN {{normalize_text}} tidied USING (ingest_seq)
JOIN {{normalize_title}} titles USING (ingest_seq)
JOIN {{normalize_location}} places USING (ingest_seq)
