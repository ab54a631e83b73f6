WITH texts AS (
    SELECT ingest_seq, run_date, upper(date_posted) AS text,
           translate(text, '០១២៣៤៥៦៧៨៩', '0123456789') AS plain,
           try_cast(regexp_extract(plain, '(\d+) DAY', 1) AS DOUBLE) AS days,
           try_cast(regexp_extract(plain, '(\d+) MONTH', 1) AS DOUBLE) AS months
    FROM {{tidy_sightings}}
)
SELECT ingest_seq, coalesce(
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?Z?)?') THEN try_cast(text AS TIMESTAMP)
         WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d')
             THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
         WHEN regexp_full_match(text, '\d{4}') THEN try_strptime(text, '%Y')
         WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
         WHEN regexp_full_match(text, '.*\D\d{4}') THEN coalesce(
             try(strptime(text, ['%d-%b-%Y', '%b %d, %Y', '%B %Y', '%m/%d/%Y'])), try(strptime(text, '%d/%m/%Y')))
    END::DATE,
    run_date - CASE WHEN days IS NOT NULL THEN if(days <= 9999, days, NULL)
                    WHEN months IS NOT NULL THEN if(months <= 9999, 30 * months, NULL)
                    WHEN regexp_matches(text, 'TODAY|JUST POSTED') THEN 0
                    WHEN contains(text, 'YESTERDAY') THEN 1 END::INTEGER) AS date_posted
FROM texts
