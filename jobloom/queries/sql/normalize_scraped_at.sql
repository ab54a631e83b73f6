WITH parts AS (
    SELECT ingest_seq, unnest(regexp_extract(
        scraped_at, '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?)?$',
        ['calendar_day', 'clock', 'utc_offset']))
    FROM {{tidy_sightings}}
)
SELECT ingest_seq,
       try_cast(calendar_day || ' ' || coalesce(nullif(clock, ''), '00:00:00')
                || if(utc_offset IN ('', 'Z'), '+00:00', utc_offset) AS TIMESTAMPTZ) AS scraped_at
FROM parts
