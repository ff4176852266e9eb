SELECT '2022_2023' AS release_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE raw_2022_2023))::INT AS column_count
FROM raw_2022_2023
UNION ALL
SELECT '2023_2024', count(*), (SELECT count(*) FROM (DESCRIBE raw_2023_2024))::INT FROM raw_2023_2024
UNION ALL
SELECT '2024_2025', count(*), (SELECT count(*) FROM (DESCRIBE raw_2024_2025))::INT FROM raw_2024_2025
