WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY source_name) AS postings
    FROM (SELECT DISTINCT source_name, duplicate_key FROM {{keyed_sightings}})
)
SELECT a.source_name AS source_a, b.source_name AS source_b, count(*) AS shared_postings,
       a.postings AS postings_a, b.postings AS postings_b, count(*) / (a.postings + b.postings - count(*)) AS jaccard
FROM postings a JOIN postings b ON a.duplicate_key = b.duplicate_key AND a.source_name < b.source_name
GROUP BY a.source_name, b.source_name, a.postings, b.postings
