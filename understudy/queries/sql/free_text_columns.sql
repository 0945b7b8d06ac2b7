WITH cells AS {{string_cells}}
SELECT table_name, column_name,
       count(data_type) > 0 AS by_type,
       max(length(value))::INT AS longest,
       count(*) FILTER (length(value) > 50) AS long_cells,
       count(*) FILTER (length(value) > 50) > 0 AS by_length
FROM cells
LEFT JOIN (SELECT * FROM column_catalog WHERE table_schema = 'public' AND data_type = 'text')
    USING (table_name, column_name)
GROUP BY table_name, column_name
