WITH cells AS (
    FROM (
        SELECT {'data_type': typeof(COLUMNS(* EXCLUDE (load_seq))), 'shown': COLUMNS(* EXCLUDE (load_seq))::VARCHAR}
        FROM staged_jobs
    ) UNPIVOT (cell FOR column_name IN (*))
)
SELECT column_name,
       CASE cell.data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(cell.data_type, ' ', 1)) END AS data_type,
       count(cell.shown) FILTER (NOT (cell.data_type = 'DOUBLE' AND cell.shown IN ('nan', '-nan'))) AS non_null_count,
       count(*) - non_null_count AS null_count
FROM cells
GROUP BY 1, 2
