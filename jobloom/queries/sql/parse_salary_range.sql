-- Of the digits outside ASCII, this statement knows only the Khmer ones.
WITH texts AS (
    SELECT ingest_seq, translate(lower(salary), '០១២៣៤៥៦៧៨៩', '0123456789') AS text FROM {{tidy_sightings}}
), parsed AS (
    SELECT ingest_seq,
           CASE WHEN text IS NULL THEN 'Unknown'
                WHEN regexp_matches(text, '\$|usd') THEN 'USD'
                WHEN regexp_matches(text, 'khr|riel|៛') THEN 'KHR'
                ELSE 'USD' END AS salary_currency,
           if(salary_currency = 'KHR', 4100, 1) * if(regexp_matches(text, 'year|annual|annum'), 12, 1) AS divisor,
           list_filter(
               list_transform(regexp_extract_all(replace(text, ',', ''), '\d+(\.\d+)?( *k)?'),
                              lambda figure: rtrim(figure, ' k')::DOUBLE * if(suffix(figure, 'k'), 1000, 1)),
               lambda amount: amount >= 50) AS amounts
    FROM texts
)
SELECT ingest_seq,
       floor(list_min(amounts) * 100 / divisor + 0.5) / 100 AS salary_min,
       floor(list_max(amounts) * 100 / divisor + 0.5) / 100 AS salary_max,
       (salary_min + salary_max) / 2 AS salary_avg,
       salary_currency
FROM parsed
