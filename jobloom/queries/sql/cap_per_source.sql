WITH capped AS (
    SELECT *, row_number() OVER (PARTITION BY run_date, source_name ORDER BY ingest_seq)::INTEGER AS source_position
    FROM raw_jobs JOIN source_profiles USING (source_name)
    QUALIFY source_position <= 50
)
SELECT ingest_seq, run_date, source_name, source_position,
       row_number() OVER (PARTITION BY run_date ORDER BY source_rank, source_name, ingest_seq)::INTEGER AS run_position,
       job_id, job_title
FROM capped
