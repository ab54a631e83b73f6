WITH split AS (
    SELECT ingest_seq,
           regexp_extract_all(trim(coalesce(job_title, 'Not specified'), ' -|'), '[\pL\pN_]+|[^\pL\pN_]+') AS words
    FROM {{tidy_sightings}}
), cased AS (
    SELECT ingest_seq, list_transform(words, lambda word: CASE
        WHEN upper(word) IN ('HR', 'IT', 'UI', 'UX', 'SEO', 'CFO', 'CEO') THEN upper(word)
        ELSE array_to_string(list_transform(
            regexp_extract_all(word, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])), '')
        END) AS words
    FROM split
)
SELECT ingest_seq, coalesce(nullif(array_to_string(words, ''), ''), 'Not specified') AS job_title
FROM cased
