WITH by_id AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY job_id) AS first_of_id FROM {{keyed_sightings}}
), by_listing AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY source_name, job_title, company_name, location, source_url) AS first_of_listing
    FROM by_id WHERE ingest_seq = first_of_id
), by_posting AS (
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY duplicate_key) AS first_of_posting
    FROM by_listing WHERE ingest_seq = first_of_listing
), removed AS (
    SELECT ingest_seq, 'same_id' AS outcome, first_of_id AS duplicate_of FROM by_id WHERE ingest_seq > first_of_id
    UNION ALL SELECT ingest_seq, 'same_listing', first_of_listing FROM by_listing WHERE ingest_seq > first_of_listing
    UNION ALL SELECT ingest_seq, 'same_posting', first_of_posting FROM by_posting WHERE ingest_seq > first_of_posting
)
SELECT ingest_seq, job_id, duplicate_key, coalesce(outcome, 'kept') AS outcome, duplicate_of
FROM by_id LEFT JOIN removed USING (ingest_seq)
