WITH pieces AS (
    SELECT ingest_seq, list_transform(
        list_filter([source_name, job_title, company_name, location, source_url], lambda piece: piece <> ''),
        lambda piece: lower(regexp_replace(piece, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))) AS kept
    FROM raw_jobs
)
SELECT ingest_seq, 'JOB-' || left(sha1(coalesce(array_to_string(kept, '|'), '')), 12) AS posting_id
FROM pieces
