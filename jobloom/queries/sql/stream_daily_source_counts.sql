WITH sighted AS (
    SELECT coalesce(source_name, 'Unknown') AS source_name, run_date, instants.scraped_at,
           timezone('UTC', instants.scraped_at)::DATE AS scrape_date
    FROM {{tidy_sightings}} JOIN {{normalize_scraped_at}} instants USING (ingest_seq)
)
SELECT source_name, scrape_date, count(*) AS sighting_count, count(*) FILTER (run_date > scrape_date) AS late_count,
       min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM sighted GROUP BY 1, 2
