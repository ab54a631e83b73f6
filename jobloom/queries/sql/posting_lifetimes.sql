WITH sighted AS {{keyed_sightings}},
starts AS (
    SELECT duplicate_key, run_date, row_number() OVER (PARTITION BY duplicate_key ORDER BY run_date)::INTEGER AS spell_no
    FROM (SELECT DISTINCT duplicate_key, run_date FROM sighted) seen
    WHERE NOT EXISTS (FROM sighted WHERE duplicate_key = seen.duplicate_key AND seen.run_date - run_date BETWEEN 1 AND 7)
)
SELECT duplicate_key, spell_no, min(sighted.run_date) AS first_seen, max(sighted.run_date) AS last_seen,
       (last_seen - first_seen + 1)::INTEGER AS days_open, count(*) AS sighting_count,
       count(DISTINCT source_name) AS source_count
FROM sighted ASOF JOIN starts USING (duplicate_key, run_date)
GROUP BY 1, 2
