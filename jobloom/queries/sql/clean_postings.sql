SELECT job_id, source_name, job_title, job_category, company_name, location, salary, salary_min, salary_max,
       salary_avg, salary_currency, employment_type, experience_level, job_description, skills, date_posted,
       source_url, scraped_at
FROM {{dedup_postings}}
JOIN {{normalize_text}} USING (ingest_seq)
JOIN {{normalize_title}} USING (ingest_seq)
JOIN {{normalize_location}} USING (ingest_seq)
JOIN {{classify_category}} USING (ingest_seq)
JOIN {{classify_level_and_type}} USING (ingest_seq)
JOIN {{parse_salary_range}} USING (ingest_seq)
JOIN {{parse_posted_date}} USING (ingest_seq)
JOIN {{normalize_scraped_at}} USING (ingest_seq)
WHERE outcome = 'kept'
