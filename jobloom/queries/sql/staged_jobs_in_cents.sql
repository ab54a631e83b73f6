-- The staged rows with amounts rounded from their shortest decimal form, and whether one does not fit.
SELECT * REPLACE (try_cast(salary_min::VARCHAR AS DECIMAL(38, 2)) AS salary_min,
                  try_cast(salary_max::VARCHAR AS DECIMAL(38, 2)) AS salary_max,
                  try_cast(salary_avg::VARCHAR AS DECIMAL(38, 2)) AS salary_avg),
       len(list_filter([salary_min, salary_max, salary_avg],
                       lambda amount: NOT isnan(amount) AND abs(amount) >= 9999999999.995)) > 0 AS out_of_range
FROM staged_jobs
