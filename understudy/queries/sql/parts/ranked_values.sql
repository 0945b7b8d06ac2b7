-- Each column's distinct values, in the order in which a sample takes them.
SELECT *,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY sha256(value))::INT
           AS sample_rank
FROM (SELECT DISTINCT * FROM {{string_cells}} WHERE value IS NOT NULL)
