FROM {{upsert_jobs}}
