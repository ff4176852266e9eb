WITH layouts AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
           replace(lower(data_type), 'varchar', 'string') AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('raw_2022_2023', 'raw_2023_2024', 'raw_2024_2025')
), null_counts AS (
    FROM (
        SELECT 'raw_2022_2023' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_2022_2023
        UNION ALL BY NAME
        SELECT 'raw_2023_2024' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_2023_2024
        UNION ALL BY NAME
        SELECT 'raw_2024_2025' AS table_name, count(*) - count(COLUMNS(*)) FROM raw_2024_2025
    ) UNPIVOT INCLUDE NULLS (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, column_position, data_type, null_rows,
       CASE WHEN count(data_type) OVER same_column < 3 THEN 'missing'
            WHEN count(DISTINCT data_type) OVER same_column > 1 THEN 'retyped'
            WHEN count(DISTINCT column_position) OVER same_column > 1 THEN 'moved'
            ELSE 'none' END AS drift
FROM null_counts LEFT JOIN layouts USING (table_name, column_name)
WINDOW same_column AS (PARTITION BY column_name)
