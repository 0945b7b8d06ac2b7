SELECT table_name, column_name, sample_rank, value AS sample_value
FROM {{ranked_values}}
WHERE sample_rank <= 100
