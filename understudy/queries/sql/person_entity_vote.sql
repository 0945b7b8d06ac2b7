SELECT table_name, column_name,
       count(sample_rank) AS n_values,
       count(*) FILTER (mentions_person) AS person_values
FROM (SELECT DISTINCT table_name, column_name FROM {{string_cells}})
LEFT JOIN {{votes}} USING (table_name, column_name)
GROUP BY table_name, column_name
