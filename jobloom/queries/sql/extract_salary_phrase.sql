SELECT ingest_seq, coalesce(
    nullif(regexp_extract(job_description,
        '(?i)\$ ?\p{Nd}[\p{Nd},]*( ?[-+] ?(\$ ?)?\p{Nd}[\p{Nd},]*)?( ?(per month|/month|monthly))?'), ''),
    nullif(regexp_extract(job_description, '(?i)usd ?\p{Nd}[\p{Nd},]*( ?[-+] ?\p{Nd}[\p{Nd},]*)?'), ''),
    nullif(regexp_extract(job_description, '(?i)khr ?\p{Nd}[\p{Nd},]*( ?[-+] ?\p{Nd}[\p{Nd},]*)?'), '')
    ) AS salary_phrase
FROM {{tidy_sightings}}
