WITH incoming AS {{incoming_jobs}}
FROM stored_jobs WHERE job_id NOT IN (SELECT job_id FROM incoming)
UNION ALL BY NAME
FROM incoming
