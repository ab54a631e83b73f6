WITH boards AS (
    SELECT source_name, source_rank,
           (SELECT count(*) FROM raw_jobs WHERE raw_jobs.source_name = source_profiles.source_name) AS live_count,
           ceil((SELECT greatest(12000, count(*)) FROM raw_jobs) / (SELECT count(*) FROM source_profiles))::BIGINT AS quota
    FROM source_profiles
)
SELECT source_name, live_count, quota, greatest(quota - live_count, 0) AS shortfall,
       if(live_count < quota, 1 + live_count + coalesce(sum(greatest(live_count, quota)) OVER earlier, 0), NULL)::BIGINT
           AS start_index
FROM boards
WINDOW earlier AS (ORDER BY source_rank, source_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
