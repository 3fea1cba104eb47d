SELECT 'accidents' AS table_name, state, year(start_time)::INT AS year, count(*) AS row_count
FROM accidents
GROUP BY ALL
UNION ALL
SELECT 'accidents_raw', NULL, NULL, count(*) FROM {{parse_accident_csv}}
