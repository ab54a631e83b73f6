-- The raw table with white space collapsed, and null for blank text.
SELECT ingest_seq, run_date,
       nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (ingest_seq, run_date)), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' '), '')
FROM raw_jobs
